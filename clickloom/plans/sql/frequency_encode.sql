-- Each key's share of the log, per click.
-- A sum of keys is null exactly when one of them is.
WITH clicks AS (
    SELECT
        *,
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
        count(*) OVER (PARTITION BY ip) / count(*) OVER ()
    END AS freq_by_ip,
    CASE WHEN app IS NOT NULL THEN
        count(*) OVER (PARTITION BY app) / count(*) OVER ()
    END AS freq_by_app,
    CASE WHEN device IS NOT NULL THEN
        count(*) OVER (PARTITION BY device) / count(*) OVER ()
    END AS freq_by_device,
    CASE WHEN os IS NOT NULL THEN
        count(*) OVER (PARTITION BY os) / count(*) OVER ()
    END AS freq_by_os,
    CASE WHEN channel IS NOT NULL THEN
        count(*) OVER (PARTITION BY channel) / count(*) OVER ()
    END AS freq_by_channel,
    CASE WHEN hour IS NOT NULL THEN
        count(*) OVER (PARTITION BY hour) / count(*) OVER ()
    END AS freq_by_hour,
    CASE WHEN app + channel IS NOT NULL THEN
        count(*) OVER (PARTITION BY app, channel) / count(*) OVER ()
    END AS freq_by_app_channel,
    CASE WHEN app + os IS NOT NULL THEN
        count(*) OVER (PARTITION BY app, os) / count(*) OVER ()
    END AS freq_by_app_os,
    CASE WHEN app + device IS NOT NULL THEN
        count(*) OVER (PARTITION BY app, device) / count(*) OVER ()
    END AS freq_by_app_device,
    CASE WHEN channel + os IS NOT NULL THEN
        count(*) OVER (PARTITION BY channel, os) / count(*) OVER ()
    END AS freq_by_channel_os,
    CASE WHEN channel + device IS NOT NULL THEN
        count(*) OVER (PARTITION BY channel, device) / count(*) OVER ()
    END AS freq_by_channel_device,
    CASE WHEN os + device IS NOT NULL THEN
        count(*) OVER (PARTITION BY os, device) / count(*) OVER ()
    END AS freq_by_os_device,
    CASE WHEN app + hour IS NOT NULL THEN
        count(*) OVER (PARTITION BY app, hour) / count(*) OVER ()
    END AS freq_by_app_hour,
    CASE WHEN channel + hour IS NOT NULL THEN
        count(*) OVER (PARTITION BY channel, hour) / count(*) OVER ()
    END AS freq_by_channel_hour,
    CASE WHEN os + hour IS NOT NULL THEN
        count(*) OVER (PARTITION BY os, hour) / count(*) OVER ()
    END AS freq_by_os_hour
FROM clicks
