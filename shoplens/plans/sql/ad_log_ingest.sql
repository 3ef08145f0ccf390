-- Every valid message as a typed click with its UTC day.
WITH {ad_clicks}
SELECT kafka_partition, kafka_offset, ts, day, area, city, user_id, ads_id FROM ad_clicks
