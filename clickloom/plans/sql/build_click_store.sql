-- All clicks with their position and time fields.
WITH clicks AS (
    SELECT
        *,
        epoch(click_time)::BIGINT AS t,
        day(click_time)::INT AS day,
        hour(click_time)::INT AS hour,
        minute(click_time)::INT AS minute,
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
    split, click_id,
    row_number() OVER (ORDER BY part, click_id) - 1 AS row_pos,
    ip, app, device, os, channel, click_time, is_attributed,
    t AS epoch_seconds, day, hour, minute, wday, band
FROM clicks
