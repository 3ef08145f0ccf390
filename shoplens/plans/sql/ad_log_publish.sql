-- Valid clicks written back as topic lines.
WITH {ad_clicks}
SELECT CAST(ts AS VARCHAR) || ' ' || area || ' ' || city || ' ' || user_id || ' ' || ads_id AS value FROM ad_clicks
