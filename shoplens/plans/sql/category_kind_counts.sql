-- Occurrences per category and kind.
WITH src AS (SELECT * FROM visit_action),
{occurrences}
SELECT category_id, kind, count(*) AS n FROM occ GROUP BY ALL
