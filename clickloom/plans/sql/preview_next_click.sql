-- The first thirty clicks with gaps from the whole log.
-- A sum of keys is null exactly when one of them is.
WITH clicks AS (
    SELECT
        *,
        epoch(click_time)::BIGINT AS t
    FROM (
        SELECT 'train' AS split, 0 AS part, * FROM train_clicks
        UNION ALL BY NAME
        SELECT 'valid' AS split, 1 AS part, * FROM valid_clicks
        UNION ALL BY NAME
        SELECT 'test' AS split, 2 AS part, * FROM test_clicks
    )
)
SELECT
    split, click_id, ip, app, device, os, channel, click_time,
    CASE WHEN ip + app + device + os IS NOT NULL THEN
        lead(t) OVER (PARTITION BY ip, app, device, os ORDER BY t, part, click_id) - t
    END AS next_gap
FROM clicks
ORDER BY part, click_id
LIMIT 30
