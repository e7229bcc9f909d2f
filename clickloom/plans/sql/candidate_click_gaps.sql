-- Click-gap candidates, per click.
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
    CASE WHEN ip IS NOT NULL THEN
        lead(t) OVER (PARTITION BY ip ORDER BY t, part, click_id) - t
    END AS next_by_ip,
    CASE WHEN app IS NOT NULL THEN
        lead(t) OVER (PARTITION BY app ORDER BY t, part, click_id) - t
    END AS next_by_app,
    CASE WHEN device IS NOT NULL THEN
        lead(t) OVER (PARTITION BY device ORDER BY t, part, click_id) - t
    END AS next_by_device,
    CASE WHEN channel IS NOT NULL THEN
        lead(t) OVER (PARTITION BY channel ORDER BY t, part, click_id) - t
    END AS next_by_channel,
    CASE WHEN os IS NOT NULL THEN
        lead(t) OVER (PARTITION BY os ORDER BY t, part, click_id) - t
    END AS next_by_os,
    CASE WHEN ip + app IS NOT NULL THEN
        lead(t) OVER (PARTITION BY ip, app ORDER BY t, part, click_id) - t
    END AS next_by_ip_app,
    CASE WHEN ip + channel IS NOT NULL THEN
        lead(t) OVER (PARTITION BY ip, channel ORDER BY t, part, click_id) - t
    END AS next_by_ip_channel,
    CASE WHEN ip + os IS NOT NULL THEN
        lead(t) OVER (PARTITION BY ip, os ORDER BY t, part, click_id) - t
    END AS next_by_ip_os,
    CASE WHEN ip + os + device IS NOT NULL THEN
        lead(t) OVER (PARTITION BY ip, os, device ORDER BY t, part, click_id) - t
    END AS next_by_ip_os_device,
    CASE WHEN ip IS NOT NULL THEN
        t - lag(t) OVER (PARTITION BY ip ORDER BY t, part, click_id)
    END AS prev_by_ip,
    CASE WHEN app IS NOT NULL THEN
        t - lag(t) OVER (PARTITION BY app ORDER BY t, part, click_id)
    END AS prev_by_app,
    CASE WHEN device IS NOT NULL THEN
        t - lag(t) OVER (PARTITION BY device ORDER BY t, part, click_id)
    END AS prev_by_device,
    CASE WHEN channel IS NOT NULL THEN
        t - lag(t) OVER (PARTITION BY channel ORDER BY t, part, click_id)
    END AS prev_by_channel,
    CASE WHEN os IS NOT NULL THEN
        t - lag(t) OVER (PARTITION BY os ORDER BY t, part, click_id)
    END AS prev_by_os,
    CASE WHEN ip + app IS NOT NULL THEN
        t - lag(t) OVER (PARTITION BY ip, app ORDER BY t, part, click_id)
    END AS prev_by_ip_app,
    CASE WHEN ip + channel IS NOT NULL THEN
        t - lag(t) OVER (PARTITION BY ip, channel ORDER BY t, part, click_id)
    END AS prev_by_ip_channel,
    CASE WHEN ip + os IS NOT NULL THEN
        t - lag(t) OVER (PARTITION BY ip, os ORDER BY t, part, click_id)
    END AS prev_by_ip_os,
    CASE WHEN ip + os + device IS NOT NULL THEN
        t - lag(t) OVER (PARTITION BY ip, os, device ORDER BY t, part, click_id)
    END AS prev_by_ip_os_device
FROM clicks
