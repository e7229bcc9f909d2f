-- Seconds between the first and last click of an address on an app.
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
    CASE WHEN ip IS NOT NULL AND app IS NOT NULL THEN max(t) OVER usage - min(t) OVER usage END
        AS active_seconds_by_ip_app
FROM clicks
WINDOW usage AS (PARTITION BY ip, app)
