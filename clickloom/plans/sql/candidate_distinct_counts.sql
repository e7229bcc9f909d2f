-- Distinct-count candidates, per click.
-- A sum of keys is null exactly when one of them is.
WITH clicks AS (
    SELECT
        *,
        day(click_time)::INT AS day,
        hour(click_time)::INT AS hour
    FROM (
        SELECT 'train' AS split, 0 AS part, * FROM train_clicks
        UNION ALL BY NAME
        SELECT 'valid' AS split, 1 AS part, * FROM valid_clicks
    )
)
SELECT
    split, click_id,
    CASE WHEN ip IS NOT NULL THEN
        count(DISTINCT channel) OVER (PARTITION BY ip)
    END AS uniq_channel_by_ip,
    CASE WHEN ip IS NOT NULL THEN
        count(DISTINCT app) OVER (PARTITION BY ip)
    END AS uniq_app_by_ip,
    CASE WHEN ip IS NOT NULL THEN
        count(DISTINCT device) OVER (PARTITION BY ip)
    END AS uniq_device_by_ip,
    CASE WHEN ip IS NOT NULL THEN
        count(DISTINCT hour) OVER (PARTITION BY ip)
    END AS uniq_hour_by_ip,
    CASE WHEN app IS NOT NULL THEN
        count(DISTINCT channel) OVER (PARTITION BY app)
    END AS uniq_channel_by_app,
    CASE WHEN app IS NOT NULL THEN
        count(DISTINCT os) OVER (PARTITION BY app)
    END AS uniq_os_by_app,
    CASE WHEN app IS NOT NULL THEN
        count(DISTINCT device) OVER (PARTITION BY app)
    END AS uniq_device_by_app,
    CASE WHEN os IS NOT NULL THEN
        count(DISTINCT device) OVER (PARTITION BY os)
    END AS uniq_device_by_os,
    CASE WHEN ip + day IS NOT NULL THEN
        count(DISTINCT hour) OVER (PARTITION BY ip, day)
    END AS uniq_hour_by_ip_day,
    CASE WHEN app + day IS NOT NULL THEN
        count(DISTINCT hour) OVER (PARTITION BY app, day)
    END AS uniq_hour_by_app_day,
    CASE WHEN device + day IS NOT NULL THEN
        count(DISTINCT hour) OVER (PARTITION BY device, day)
    END AS uniq_hour_by_device_day,
    CASE WHEN ip + app IS NOT NULL THEN
        count(DISTINCT os) OVER (PARTITION BY ip, app)
    END AS uniq_os_by_ip_app,
    CASE WHEN ip + app IS NOT NULL THEN
        count(DISTINCT channel) OVER (PARTITION BY ip, app)
    END AS uniq_channel_by_ip_app,
    CASE WHEN ip + app IS NOT NULL THEN
        count(DISTINCT device) OVER (PARTITION BY ip, app)
    END AS uniq_device_by_ip_app,
    CASE WHEN app + os IS NOT NULL THEN
        count(DISTINCT channel) OVER (PARTITION BY app, os)
    END AS uniq_channel_by_app_os,
    CASE WHEN app + os IS NOT NULL THEN
        count(DISTINCT device) OVER (PARTITION BY app, os)
    END AS uniq_device_by_app_os,
    CASE WHEN os + device IS NOT NULL THEN
        count(DISTINCT channel) OVER (PARTITION BY os, device)
    END AS uniq_channel_by_os_device,
    CASE WHEN os + day IS NOT NULL THEN
        count(DISTINCT hour) OVER (PARTITION BY os, day)
    END AS uniq_hour_by_os_day,
    CASE WHEN channel + day IS NOT NULL THEN
        count(DISTINCT hour) OVER (PARTITION BY channel, day)
    END AS uniq_hour_by_channel_day,
    CASE WHEN ip + device + os IS NOT NULL THEN
        count(DISTINCT app) OVER (PARTITION BY ip, device, os)
    END AS uniq_app_by_ip_device_os
FROM clicks
