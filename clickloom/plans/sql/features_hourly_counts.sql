-- Counts by weekday and hour, per click.
-- A sum of keys is null exactly when one of them is.
WITH clicks AS (
    SELECT
        *,
        epoch(click_time)::BIGINT AS t,
        hour(click_time)::INT AS hour,
        (isodow(click_time) - 1)::INT AS wday,
        CASE WHEN hour(click_time) IN (4, 5, 9, 10, 13, 14) THEN 1
             WHEN hour(click_time) IN (6, 11, 15) THEN 2 ELSE 3 END AS band
    FROM (
        SELECT 'train' AS split, 0 AS part, * FROM train_clicks
        UNION ALL BY NAME
        SELECT 'valid' AS split, 1 AS part, * FROM valid_clicks
        UNION ALL BY NAME
        SELECT 'test' AS split, 2 AS part, * FROM test_clicks
    )
)
SELECT
    split, click_id, is_attributed, app, device, os, channel, hour, wday, band,
    CASE WHEN ip + app + device + os IS NOT NULL THEN
        coalesce(lead(t) OVER (PARTITION BY ip, app, device, os ORDER BY t, part, click_id), 3000000000) - t
    END AS next_click,
    CASE WHEN ip IS NOT NULL THEN
        count(*) OVER (PARTITION BY ip)
    END AS rows_by_ip,
    CASE WHEN os + device IS NOT NULL THEN
        count(*) OVER (PARTITION BY os, device)
    END AS rows_by_os_device,
    CASE WHEN os + app + channel IS NOT NULL THEN
        count(*) OVER (PARTITION BY os, app, channel)
    END AS rows_by_os_app_channel,
    CASE WHEN ip + device IS NOT NULL THEN
        count(*) OVER (PARTITION BY ip, device)
    END AS rows_by_ip_device,
    CASE WHEN app + channel IS NOT NULL THEN
        count(*) OVER (PARTITION BY app, channel)
    END AS rows_by_app_channel,
    CASE WHEN ip + wday + band IS NOT NULL THEN
        count(*) OVER (PARTITION BY ip, wday, band)
    END AS rows_by_ip_wday_band,
    CASE WHEN ip + wday + hour IS NOT NULL THEN
        count(*) OVER (PARTITION BY ip, wday, hour)
    END AS rows_by_ip_wday_hour,
    CASE WHEN ip + os + wday + hour IS NOT NULL THEN
        count(*) OVER (PARTITION BY ip, os, wday, hour)
    END AS rows_by_ip_os_wday_hour,
    CASE WHEN ip + app + wday + hour IS NOT NULL THEN
        count(*) OVER (PARTITION BY ip, app, wday, hour)
    END AS rows_by_ip_app_wday_hour,
    CASE WHEN ip + device + wday + hour IS NOT NULL THEN
        count(*) OVER (PARTITION BY ip, device, wday, hour)
    END AS rows_by_ip_device_wday_hour,
    CASE WHEN ip + app + os IS NOT NULL THEN
        count(*) OVER (PARTITION BY ip, app, os)
    END AS rows_by_ip_app_os,
    CASE WHEN wday + hour + app IS NOT NULL THEN
        count(*) OVER (PARTITION BY wday, hour, app)
    END AS rows_by_wday_hour_app
FROM clicks
