-- Every valid message the blacklist filter lets through.
WITH {ad_clicks}, {fraud}
SELECT kafka_partition, kafka_offset, batch, day, user_id, ads_id FROM accepted
