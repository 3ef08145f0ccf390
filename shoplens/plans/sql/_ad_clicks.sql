-- Shared by the ad reports: valid ad-log messages as typed clicks with their UTC day.
parts AS (SELECT kafka_partition, kafka_offset, arrival_ts, value, string_split(value, ' ') AS f FROM ad_log),
ad_clicks AS (
  SELECT kafka_partition, kafka_offset, arrival_ts, CAST(f[1] AS BIGINT) AS ts,
    CAST(DATE '1970-01-01' + CAST(CAST(f[1] AS BIGINT) // 86400000 AS INTEGER) AS VARCHAR) AS day,
    f[2] AS area, f[3] AS city, f[4] AS user_id, f[5] AS ads_id,
    epoch_us(arrival_ts) // 5000000 AS batch
  FROM parts
  WHERE len(f) >= 5 AND f[1] <> '' AND f[2] <> '' AND f[3] <> '' AND f[4] <> '' AND f[5] <> ''
    AND regexp_full_match(f[1], '[0-9]+'))
