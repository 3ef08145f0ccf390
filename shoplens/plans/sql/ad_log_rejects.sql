-- Ad-log messages that cannot be parsed, with the reason.
WITH parts AS (SELECT kafka_partition, kafka_offset, value, string_split(value, ' ') AS f FROM ad_log),
r AS (SELECT *, CASE WHEN len(f) < 5 THEN 'too_few_fields'
                     WHEN f[1] = '' OR f[2] = '' OR f[3] = '' OR f[4] = '' OR f[5] = '' THEN 'empty_field'
                     WHEN NOT regexp_full_match(f[1], '[0-9]+') THEN 'bad_ts' END AS reason FROM parts)
SELECT kafka_partition, kafka_offset, value, reason FROM r WHERE reason IS NOT NULL
