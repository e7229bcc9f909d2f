-- Dense codes of the categorical columns.
WITH clicks AS (
    SELECT
        *,
        day(click_time)::INT AS day,
        hour(click_time)::INT AS hour,
        (isodow(click_time) - 1)::INT AS wday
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
    CASE WHEN app IS NOT NULL THEN dense_rank() OVER (ORDER BY app NULLS LAST) - 1 END::INT
        AS app_code,
    CASE WHEN device IS NOT NULL THEN dense_rank() OVER (ORDER BY device NULLS LAST) - 1 END::INT
        AS device_code,
    CASE WHEN os IS NOT NULL THEN dense_rank() OVER (ORDER BY os NULLS LAST) - 1 END::INT
        AS os_code,
    CASE WHEN channel IS NOT NULL THEN dense_rank() OVER (ORDER BY channel NULLS LAST) - 1 END::INT
        AS channel_code,
    CASE WHEN hour IS NOT NULL THEN dense_rank() OVER (ORDER BY hour NULLS LAST) - 1 END::INT
        AS hour_code,
    CASE WHEN day IS NOT NULL THEN dense_rank() OVER (ORDER BY day NULLS LAST) - 1 END::INT
        AS day_code,
    CASE WHEN wday IS NOT NULL THEN dense_rank() OVER (ORDER BY wday NULLS LAST) - 1 END::INT
        AS wday_code
FROM clicks
