-- Each address's clicks and distinct codes.
SELECT
    ip,
    count(*) AS clicks,
    count(DISTINCT channel) AS uniq_channel,
    count(DISTINCT app) AS uniq_app,
    count(DISTINCT device) AS uniq_device
FROM train_clicks
WHERE ip IS NOT NULL
GROUP BY ip
