-- Each valid click's day in UTC and at UTC+08:00.
WITH {ad_clicks}
SELECT kafka_partition, kafka_offset, ts, day AS day_utc,
  CAST(DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER) AS VARCHAR) AS day_plus8
FROM ad_clicks
