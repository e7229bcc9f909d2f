-- Test clicks that have a copy, and a later copy.
SELECT
    click_id,
    count(*) OVER copies > 1 AS is_duplicate,
    max(click_id) OVER copies > click_id AS has_later_copy
FROM test_clicks
WINDOW copies AS (PARTITION BY ip, app, device, os, channel, click_time)
