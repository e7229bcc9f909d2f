-- Running counts and the previous-click gap in arrival order.
-- A sum of keys is null exactly when one of them is.
SELECT
    click_id,
    CASE WHEN ip IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip ORDER BY click_id) - 1
    END AS before_by_ip,
    CASE WHEN ip + device + os IS NOT NULL THEN
        row_number() OVER (PARTITION BY ip, device, os ORDER BY click_id) - 1
    END AS before_by_ip_device_os,
    CASE WHEN ip + channel IS NOT NULL THEN
        date_diff('second', lag(click_time) OVER (PARTITION BY ip, channel ORDER BY click_id), click_time)
    END AS prev_by_ip_channel
FROM train_clicks
