-- Running-count candidates, per click.
-- A sum of keys is null exactly when one of them is.
WITH clicks AS (
    SELECT
        *,
        epoch(click_time)::BIGINT AS t
    FROM (
        SELECT 'train' AS split, 0 AS part, * FROM train_clicks
        UNION ALL BY NAME
        SELECT 'valid' AS split, 1 AS part, * FROM valid_clicks
    )
)
SELECT
    split, click_id,
    CASE WHEN ip + app IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, app ORDER BY t, part, click_id) - 1
    END AS before_by_ip_app,
    CASE WHEN ip + os IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, os ORDER BY t, part, click_id) - 1
    END AS before_by_ip_os,
    CASE WHEN ip + device IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, device ORDER BY t, part, click_id) - 1
    END AS before_by_ip_device,
    CASE WHEN ip + channel IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, channel ORDER BY t, part, click_id) - 1
    END AS before_by_ip_channel,
    CASE WHEN ip + app + os IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, app, os ORDER BY t, part, click_id) - 1
    END AS before_by_ip_app_os,
    CASE WHEN ip + app + device IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, app, device ORDER BY t, part, click_id) - 1
    END AS before_by_ip_app_device,
    CASE WHEN ip + os + device IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, os, device ORDER BY t, part, click_id) - 1
    END AS before_by_ip_os_device,
    CASE WHEN ip + device + os + app + channel IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, device, os, app, channel ORDER BY t, part, click_id) - 1
    END AS before_by_ip_device_os_app_channel,
    CASE WHEN ip + app IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, app ORDER BY t DESC, part DESC, click_id DESC) - 1
    END AS after_by_ip_app,
    CASE WHEN ip + os IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, os ORDER BY t DESC, part DESC, click_id DESC) - 1
    END AS after_by_ip_os,
    CASE WHEN ip + device IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, device ORDER BY t DESC, part DESC, click_id DESC) - 1
    END AS after_by_ip_device,
    CASE WHEN ip + channel IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, channel ORDER BY t DESC, part DESC, click_id DESC) - 1
    END AS after_by_ip_channel,
    CASE WHEN ip + app + os IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, app, os ORDER BY t DESC, part DESC, click_id DESC) - 1
    END AS after_by_ip_app_os,
    CASE WHEN ip + app + device IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, app, device ORDER BY t DESC, part DESC, click_id DESC) - 1
    END AS after_by_ip_app_device,
    CASE WHEN ip + app + channel IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, app, channel ORDER BY t DESC, part DESC, click_id DESC) - 1
    END AS after_by_ip_app_channel,
    CASE WHEN ip + device + os + app IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, device, os, app ORDER BY t DESC, part DESC, click_id DESC) - 1
    END AS after_by_ip_device_os_app,
    CASE WHEN ip + device + os + app + channel IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, device, os, app, channel ORDER BY t DESC, part DESC, click_id DESC) - 1
    END AS after_by_ip_device_os_app_channel
FROM clicks
