-- Search keywords with lower-case vowels mapped to upper case.
SELECT search_keyword, translate(search_keyword, 'aeiou', 'AEIOU') AS recoded
FROM visit_action WHERE search_keyword IS NOT NULL
