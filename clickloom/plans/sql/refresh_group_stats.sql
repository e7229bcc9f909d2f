-- Statistics per address and app over all batches at once.
WITH clicks AS (
    SELECT
        *,
        hour(click_time)::INT AS hour
    FROM (
        SELECT 'train' AS split, 0 AS part, * FROM train_clicks
        UNION ALL BY NAME
        SELECT 'valid' AS split, 1 AS part, * FROM valid_clicks
        UNION ALL BY NAME
        SELECT 'test' AS split, 2 AS part, * FROM test_clicks
    )
)
SELECT
    ip, app,
    count(*) AS clicks,
    count(channel) AS count_channel,
    count(DISTINCT os) AS uniq_os,
    count(DISTINCT channel) AS uniq_channel,
    var_samp(channel) AS var_channel,
    avg(hour) AS mean_hour
FROM clicks
WHERE ip IS NOT NULL AND app IS NOT NULL
GROUP BY ip, app
