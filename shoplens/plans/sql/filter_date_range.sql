-- Visit actions logged between two dates, both included, compared as text.
SELECT * FROM visit_action WHERE date BETWEEN '2026-10-03' AND '2026-10-28'
