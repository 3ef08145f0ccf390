-- Hours whose clicks lie more than three spreads outside the ad's quartiles.
WITH {ad_clicks},
h AS (SELECT ads_id, strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H') AS hour, count(*) AS clicks FROM ad_clicks GROUP BY ALL),
q AS (SELECT ads_id, quantile_disc(clicks, 0.25) AS q1, quantile_disc(clicks, 0.75) AS q3 FROM h GROUP BY ads_id),
r AS (SELECT ads_id, q1 - 3 * greatest(q3 - q1, 1) AS low, q3 + 3 * greatest(q3 - q1, 1) AS high FROM q)
SELECT ads_id, hour, clicks, low, high FROM h JOIN r USING (ads_id) WHERE clicks < low OR clicks > high
