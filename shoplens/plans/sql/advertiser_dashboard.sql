-- Clicks, users and leading ad per day and advertiser.
WITH {ad_clicks},
c AS (SELECT day, coalesce(advertiser, '') AS advertiser, user_id, ad_clicks.ads_id, ad_name
      FROM ad_clicks LEFT JOIN ad_dim ON CAST(ad_dim.ads_id AS VARCHAR) = ad_clicks.ads_id),
t AS (SELECT day, advertiser, ads_id, any_value(ad_name) AS ad_name, count(*) AS n FROM c GROUP BY day, advertiser, ads_id),
u AS (SELECT day, advertiser, count(*) AS clicks, count(DISTINCT user_id) AS users FROM c GROUP BY ALL)
SELECT day, advertiser, clicks, users, ads_id AS top_ads_id, ad_name AS top_ad_name
FROM u JOIN t USING (day, advertiser) QUALIFY row_number() OVER (PARTITION BY day, advertiser ORDER BY n DESC, ads_id) = 1
