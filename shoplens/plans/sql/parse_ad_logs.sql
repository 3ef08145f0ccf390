-- Every ad-log message with its validity and typed fields.
WITH parts AS (SELECT kafka_partition, kafka_offset, string_split(value, ' ') AS f FROM ad_log),
v AS (SELECT *, len(f) >= 5 AND f[1] <> '' AND f[2] <> '' AND f[3] <> '' AND f[4] <> '' AND f[5] <> ''
                AND regexp_full_match(f[1], '[0-9]+') AS valid FROM parts)
SELECT kafka_partition, kafka_offset, valid,
  CASE WHEN valid THEN CAST(f[1] AS BIGINT) END AS ts,
  CASE WHEN valid THEN f[2] END AS area, CASE WHEN valid THEN f[3] END AS city,
  CASE WHEN valid THEN f[4] END AS user_id, CASE WHEN valid THEN f[5] END AS ads_id
FROM v
