-- Group statistics and click gaps, per click.
-- A sum of keys is null exactly when one of them is.
WITH clicks AS (
    SELECT
        *,
        epoch(click_time)::BIGINT AS t,
        day(click_time)::INT AS day,
        hour(click_time)::INT AS hour
    FROM (
        SELECT 'train' AS split, 0 AS part, * FROM train_clicks
        UNION ALL BY NAME
        SELECT 'valid' AS split, 1 AS part, * FROM valid_clicks
        UNION ALL BY NAME
        SELECT 'test' AS split, 2 AS part, * FROM test_clicks
    )
)
SELECT
    split, click_id, is_attributed, app, device, os, channel, hour,
    CASE WHEN ip IS NOT NULL THEN
        count(DISTINCT channel) OVER (PARTITION BY ip)
    END AS uniq_channel_by_ip,
    CASE WHEN ip IS NOT NULL THEN
        count(DISTINCT app) OVER (PARTITION BY ip)
    END AS uniq_app_by_ip,
    CASE WHEN ip IS NOT NULL THEN
        count(DISTINCT device) OVER (PARTITION BY ip)
    END AS uniq_device_by_ip,
    CASE WHEN ip + day IS NOT NULL THEN
        count(DISTINCT hour) OVER (PARTITION BY ip, day)
    END AS uniq_hour_by_ip_day,
    CASE WHEN ip + app IS NOT NULL THEN
        count(DISTINCT os) OVER (PARTITION BY ip, app)
    END AS uniq_os_by_ip_app,
    CASE WHEN app IS NOT NULL THEN
        count(DISTINCT channel) OVER (PARTITION BY app)
    END AS uniq_channel_by_app,
    CASE WHEN ip + device + os IS NOT NULL THEN
        count(DISTINCT app) OVER (PARTITION BY ip, device, os)
    END AS uniq_app_by_ip_device_os,
    CASE WHEN ip IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip ORDER BY t, part, click_id) - 1
    END AS before_by_ip,
    CASE WHEN ip + device + os IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, device, os ORDER BY t, part, click_id) - 1
    END AS before_by_ip_device_os,
    CASE WHEN ip + day + hour IS NOT NULL THEN
        count(*) OVER (PARTITION BY ip, day, hour)
    END AS rows_by_ip_day_hour,
    CASE WHEN ip + app IS NOT NULL THEN
        count(*) OVER (PARTITION BY ip, app)
    END AS rows_by_ip_app,
    CASE WHEN ip + app + os IS NOT NULL THEN
        count(*) OVER (PARTITION BY ip, app, os)
    END AS rows_by_ip_app_os,
    CASE WHEN ip + app + os IS NOT NULL THEN
        var_samp(hour) OVER (PARTITION BY ip, app, os)
    END AS var_hour_by_ip_app_os,
    CASE WHEN ip + app + channel IS NOT NULL THEN
        avg(hour) OVER (PARTITION BY ip, app, channel)
    END AS mean_hour_by_ip_app_channel,
    CASE WHEN ip + app + device + os + channel IS NOT NULL THEN
        (lead(t) OVER (PARTITION BY ip, app, device, os, channel ORDER BY t, part, click_id) - t) % 86400
    END AS next_by_ip_app_device_os_channel,
    CASE WHEN ip + os + device IS NOT NULL THEN
        (lead(t) OVER (PARTITION BY ip, os, device ORDER BY t, part, click_id) - t) % 86400
    END AS next_by_ip_os_device,
    CASE WHEN ip + os + device + app IS NOT NULL THEN
        (lead(t) OVER (PARTITION BY ip, os, device, app ORDER BY t, part, click_id) - t) % 86400
    END AS next_by_ip_os_device_app,
    CASE WHEN ip + channel IS NOT NULL THEN
        (t - lag(t) OVER (PARTITION BY ip, channel ORDER BY t, part, click_id)) % 86400
    END AS prev_by_ip_channel,
    CASE WHEN ip + os IS NOT NULL THEN
        (t - lag(t) OVER (PARTITION BY ip, os ORDER BY t, part, click_id)) % 86400
    END AS prev_by_ip_os
FROM clicks
