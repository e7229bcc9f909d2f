-- Counts down to the minute, per click.
-- A sum of keys is null exactly when one of them is.
WITH clicks AS (
    SELECT
        *,
        epoch(click_time)::BIGINT AS t,
        day(click_time)::INT AS day,
        hour(click_time)::INT AS hour,
        minute(click_time)::INT AS minute
    FROM (
        SELECT 'train' AS split, 0 AS part, * FROM train_clicks
        UNION ALL BY NAME
        SELECT 'valid' AS split, 1 AS part, * FROM valid_clicks
        UNION ALL BY NAME
        SELECT 'test' AS split, 2 AS part, * FROM test_clicks
    )
)
SELECT
    split, click_id, is_attributed, ip, app, device, os, channel, day, hour, minute,
    CASE WHEN ip + app + device + os IS NOT NULL THEN
        coalesce(lead(t) OVER (PARTITION BY ip, app, device, os ORDER BY t, part, click_id), 3000000000) - t
    END AS next_click,
    CASE WHEN ip IS NOT NULL THEN
        count(*) OVER (PARTITION BY ip)
    END AS rows_by_ip,
    CASE WHEN ip + day + hour + minute IS NOT NULL THEN
        count(*) OVER (PARTITION BY ip, day, hour, minute)
    END AS rows_by_ip_day_hour_minute,
    CASE WHEN os + device IS NOT NULL THEN
        count(*) OVER (PARTITION BY os, device)
    END AS rows_by_os_device,
    CASE WHEN os + app + channel IS NOT NULL THEN
        count(*) OVER (PARTITION BY os, app, channel)
    END AS rows_by_os_app_channel,
    CASE WHEN ip + day + hour IS NOT NULL THEN
        count(*) OVER (PARTITION BY ip, day, hour)
    END AS rows_by_ip_day_hour,
    CASE WHEN ip + app IS NOT NULL THEN
        count(*) OVER (PARTITION BY ip, app)
    END AS rows_by_ip_app,
    CASE WHEN ip + app + os IS NOT NULL THEN
        count(*) OVER (PARTITION BY ip, app, os)
    END AS rows_by_ip_app_os,
    CASE WHEN ip + device IS NOT NULL THEN
        count(*) OVER (PARTITION BY ip, device)
    END AS rows_by_ip_device,
    CASE WHEN app + channel IS NOT NULL THEN
        count(*) OVER (PARTITION BY app, channel)
    END AS rows_by_app_channel
FROM clicks
