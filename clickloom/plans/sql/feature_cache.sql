-- Distinct and running counts, per click.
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
    split, click_id,
    CASE WHEN ip IS NOT NULL THEN
        count(DISTINCT channel) OVER (PARTITION BY ip)
    END AS uniq_channel_by_ip,
    CASE WHEN ip + device + os + app IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, device, os, app ORDER BY t, part, click_id) - 1
    END AS before_by_ip_device_os_app,
    CASE WHEN ip + day IS NOT NULL THEN
        count(DISTINCT hour) OVER (PARTITION BY ip, day)
    END AS uniq_hour_by_ip_day,
    CASE WHEN ip IS NOT NULL THEN
        count(DISTINCT app) OVER (PARTITION BY ip)
    END AS uniq_app_by_ip,
    CASE WHEN ip + app IS NOT NULL THEN
        count(DISTINCT os) OVER (PARTITION BY ip, app)
    END AS uniq_os_by_ip_app,
    CASE WHEN ip IS NOT NULL THEN
        count(DISTINCT device) OVER (PARTITION BY ip)
    END AS uniq_device_by_ip,
    CASE WHEN ip + os IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, os ORDER BY t, part, click_id) - 1
    END AS before_by_ip_os,
    CASE WHEN ip + device + os IS NOT NULL THEN
        count(DISTINCT app) OVER (PARTITION BY ip, device, os)
    END AS uniq_app_by_ip_device_os,
    CASE WHEN ip + app IS NOT NULL THEN
        count(DISTINCT channel) OVER (PARTITION BY ip, app)
    END AS uniq_channel_by_ip_app,
    CASE WHEN app + os IS NOT NULL THEN
        count(DISTINCT channel) OVER (PARTITION BY app, os)
    END AS uniq_channel_by_app_os,
    CASE WHEN ip + app IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, app ORDER BY t, part, click_id) - 1
    END AS before_by_ip_app,
    CASE WHEN ip + device IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, device ORDER BY t, part, click_id) - 1
    END AS before_by_ip_device,
    CASE WHEN ip + app + device IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, app, device ORDER BY t, part, click_id) - 1
    END AS before_by_ip_app_device,
    CASE WHEN ip + app IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, app ORDER BY t DESC, part DESC, click_id DESC) - 1
    END AS after_by_ip_app,
    CASE WHEN ip + app + device IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, app, device ORDER BY t DESC, part DESC, click_id DESC) - 1
    END AS after_by_ip_app_device
FROM clicks
