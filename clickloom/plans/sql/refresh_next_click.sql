-- Next-click gaps over all batches, compared with those known after the click's own batch.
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
),
gaps AS (
    SELECT split, part, click_id, loaded, CASE WHEN ip + app + device + os IS NOT NULL THEN
        lead(t) OVER (PARTITION BY loaded, ip, app, device, os ORDER BY t, part, click_id) - t
    END AS next_gap
    FROM clicks JOIN range(3) batches(loaded) ON part <= loaded
)
SELECT split, click_id, latest.next_gap, latest.next_gap IS DISTINCT FROM own.next_gap AS revised
FROM (FROM gaps WHERE loaded = 2) latest JOIN (FROM gaps WHERE loaded = part) own USING (split, click_id)
