-- The dense network's inputs.
-- A sum of keys is null exactly when one of them is.
WITH clicks AS (
    SELECT
        *,
        epoch(click_time)::BIGINT AS t,
        day(click_time)::INT AS day,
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
),
features AS (
    SELECT
        split, click_id, is_attributed, app, device, os, channel, hour, day, wday,
        CASE WHEN ip + day + hour IS NOT NULL THEN
            count(channel) OVER (PARTITION BY ip, day, hour)
        END AS count_channel_by_ip_day_hour,
        CASE WHEN ip + app IS NOT NULL THEN
            count(channel) OVER (PARTITION BY ip, app)
        END AS count_channel_by_ip_app,
        CASE WHEN ip + app + os IS NOT NULL THEN
            count(channel) OVER (PARTITION BY ip, app, os)
        END AS count_channel_by_ip_app_os,
        CASE WHEN ip + day + band IS NOT NULL THEN
            count(channel) OVER (PARTITION BY ip, day, band)
        END AS count_channel_by_ip_day_band,
        CASE WHEN ip IS NOT NULL THEN
            count(DISTINCT channel) OVER (PARTITION BY ip)
        END AS uniq_channel_by_ip,
        CASE WHEN ip + day IS NOT NULL THEN
            count(DISTINCT hour) OVER (PARTITION BY ip, day)
        END AS uniq_hour_by_ip_day,
        CASE WHEN ip + app + device + os IS NOT NULL THEN
            lead(t) OVER (PARTITION BY ip, app, device, os ORDER BY t, part, click_id) - t
        END AS next_gap
    FROM clicks
)
SELECT * REPLACE (
    count_channel_by_ip_day_hour / nullif(max(count_channel_by_ip_day_hour) OVER (), 0)
        AS count_channel_by_ip_day_hour,
    count_channel_by_ip_app / nullif(max(count_channel_by_ip_app) OVER (), 0)
        AS count_channel_by_ip_app,
    count_channel_by_ip_app_os / nullif(max(count_channel_by_ip_app_os) OVER (), 0)
        AS count_channel_by_ip_app_os,
    count_channel_by_ip_day_band / nullif(max(count_channel_by_ip_day_band) OVER (), 0)
        AS count_channel_by_ip_day_band,
    uniq_channel_by_ip / nullif(max(uniq_channel_by_ip) OVER (), 0)
        AS uniq_channel_by_ip,
    uniq_hour_by_ip_day / nullif(max(uniq_hour_by_ip_day) OVER (), 0)
        AS uniq_hour_by_ip_day,
    coalesce(next_gap, avg(next_gap) OVER ()) AS next_gap
)
FROM features
