-- Every ad-log message once, unchanged.
SELECT kafka_partition, kafka_offset, arrival_ts, value FROM ad_log
