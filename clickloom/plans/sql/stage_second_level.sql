-- The main predictors over valid and test clicks, with -1 for null.
-- A sum of keys is null exactly when one of them is.
WITH clicks AS (
    SELECT
        *,
        epoch(click_time)::BIGINT AS t,
        day(click_time)::INT AS day,
        hour(click_time)::INT AS hour,
        CASE WHEN hour(click_time) IN (4, 5, 9, 10, 13, 14) THEN 1
             WHEN hour(click_time) IN (6, 11, 15) THEN 2 ELSE 3 END AS band
    FROM (
        SELECT 'valid' AS split, 1 AS part, * FROM valid_clicks
        UNION ALL BY NAME
        SELECT 'test' AS split, 2 AS part, * FROM test_clicks
    )
),
features AS (
    SELECT
        split, click_id, is_attributed, app, device, os, channel, hour,
        CASE WHEN ip + day + band IS NOT NULL THEN
            count(channel) OVER (PARTITION BY ip, day, band)
        END AS count_channel_by_ip_day_band,
        CASE WHEN ip IS NOT NULL THEN
            (lead(t) OVER (PARTITION BY ip ORDER BY t, part, click_id) - t) % 86400
        END AS next_by_ip,
        CASE WHEN ip + app IS NOT NULL THEN
            (lead(t) OVER (PARTITION BY ip, app ORDER BY t, part, click_id) - t) % 86400
        END AS next_by_ip_app,
        CASE WHEN app IS NOT NULL THEN
            (lead(t) OVER (PARTITION BY app ORDER BY t, part, click_id) - t) % 86400
        END AS next_by_app,
        CASE WHEN ip + os IS NOT NULL THEN
            (lead(t) OVER (PARTITION BY ip, os ORDER BY t, part, click_id) - t) % 86400
        END AS next_by_ip_os,
        CASE WHEN ip + os + device + app IS NOT NULL THEN
            (lead(t) OVER (PARTITION BY ip, os, device, app ORDER BY t, part, click_id) - t) % 86400
        END AS next_by_ip_os_device_app,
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
        END AS after_by_ip_app_device,
        CASE WHEN ip + app + device + os IS NOT NULL THEN
            coalesce(lead(t) OVER (PARTITION BY ip, app, device, os ORDER BY t, part, click_id), 3000000000) - t
        END AS next_click,
        CASE WHEN ip + day + hour IS NOT NULL THEN
            count(channel) OVER (PARTITION BY ip, day, hour)
        END AS count_channel_by_ip_day_hour,
        CASE WHEN ip + app IS NOT NULL THEN
            count(channel) OVER (PARTITION BY ip, app)
        END AS count_channel_by_ip_app,
        CASE WHEN ip + app IS NOT NULL THEN
            var_samp(channel) OVER (PARTITION BY ip, app)
        END AS var_channel_by_ip_app,
        CASE WHEN ip + app + os IS NOT NULL THEN
            var_samp(hour) OVER (PARTITION BY ip, app, os)
        END AS var_hour_by_ip_app_os,
        CASE WHEN ip + app + channel IS NOT NULL THEN
            var_samp(day) OVER (PARTITION BY ip, app, channel)
        END AS var_day_by_ip_app_channel,
        CASE WHEN ip + app + channel IS NOT NULL THEN
            var_samp(hour) OVER (PARTITION BY ip, app, channel)
        END AS var_hour_by_ip_app_channel,
        CASE WHEN ip + day + channel IS NOT NULL THEN
            var_samp(hour) OVER (PARTITION BY ip, day, channel)
        END AS var_hour_by_ip_day_channel
    FROM clicks
)
SELECT split, coalesce(COLUMNS(* EXCLUDE (split)), -1)
FROM features
