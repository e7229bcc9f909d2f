-- Count, variance and mean candidates, per click.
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
    CASE WHEN app IS NOT NULL THEN
        count(channel) OVER (PARTITION BY app)
    END AS count_channel_by_app,
    CASE WHEN channel IS NOT NULL THEN
        count(app) OVER (PARTITION BY channel)
    END AS count_app_by_channel,
    CASE WHEN ip + app IS NOT NULL THEN
        count(channel) OVER (PARTITION BY ip, app)
    END AS count_channel_by_ip_app,
    CASE WHEN ip + app + os IS NOT NULL THEN
        count(channel) OVER (PARTITION BY ip, app, os)
    END AS count_channel_by_ip_app_os,
    CASE WHEN ip + day + hour IS NOT NULL THEN
        count(channel) OVER (PARTITION BY ip, day, hour)
    END AS count_channel_by_ip_day_hour,
    CASE WHEN ip + app + channel IS NOT NULL THEN
        count(hour) OVER (PARTITION BY ip, app, channel)
    END AS count_hour_by_ip_app_channel,
    CASE WHEN ip + app + day IS NOT NULL THEN
        count(hour) OVER (PARTITION BY ip, app, day)
    END AS count_hour_by_ip_app_day,
    CASE WHEN ip + day + hour IS NOT NULL THEN
        var_samp(channel) OVER (PARTITION BY ip, day, hour)
    END AS var_channel_by_ip_day_hour,
    CASE WHEN ip + app IS NOT NULL THEN
        var_samp(channel) OVER (PARTITION BY ip, app)
    END AS var_channel_by_ip_app,
    CASE WHEN ip + app + os IS NOT NULL THEN
        var_samp(channel) OVER (PARTITION BY ip, app, os)
    END AS var_channel_by_ip_app_os,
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
    END AS var_hour_by_ip_day_channel,
    CASE WHEN ip + day + hour IS NOT NULL THEN
        avg(channel) OVER (PARTITION BY ip, day, hour)
    END AS mean_channel_by_ip_day_hour,
    CASE WHEN ip + app IS NOT NULL THEN
        avg(channel) OVER (PARTITION BY ip, app)
    END AS mean_channel_by_ip_app,
    CASE WHEN ip + app + os IS NOT NULL THEN
        avg(channel) OVER (PARTITION BY ip, app, os)
    END AS mean_channel_by_ip_app_os,
    CASE WHEN ip + app + os IS NOT NULL THEN
        avg(hour) OVER (PARTITION BY ip, app, os)
    END AS mean_hour_by_ip_app_os,
    CASE WHEN ip + app + channel IS NOT NULL THEN
        avg(day) OVER (PARTITION BY ip, app, channel)
    END AS mean_day_by_ip_app_channel,
    CASE WHEN ip + app + channel IS NOT NULL THEN
        avg(hour) OVER (PARTITION BY ip, app, channel)
    END AS mean_hour_by_ip_app_channel
FROM clicks
