-- Each split's clicks per hour.
WITH clicks AS (
    SELECT
        *,
        hour(click_time)::INT AS hour,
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
    split, hour, band,
    count(*) AS clicks,
    count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM clicks
GROUP BY split, hour, band
