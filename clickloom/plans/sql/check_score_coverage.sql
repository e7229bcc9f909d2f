-- How each model's scores differ from the clicks of each split.
WITH clicks AS (
    SELECT
        *
    FROM (
        SELECT 'valid' AS split, 1 AS part, * FROM valid_clicks
        UNION ALL BY NAME
        SELECT 'test' AS split, 2 AS part, * FROM test_clicks
    )
),
scores AS (
    SELECT 'valid' AS split, * FROM valid_scores
    UNION ALL
    SELECT 'test' AS split, * FROM test_scores
),
expected AS (
    SELECT split, model
    FROM (VALUES ('valid'), ('test')) splits(split),
        (SELECT model FROM base_models UNION SELECT model FROM scores)
),
found AS (
    SELECT
        split, model,
        count(s.click_id) AS score_rows,
        count(s.click_id) - count(score) AS null_scores,
        count(s.click_id) - count(c.click_id) AS unknown_clicks
    FROM expected LEFT JOIN scores s USING (split, model) LEFT JOIN clicks c USING (split, click_id)
    GROUP BY split, model
),
missing AS (
    SELECT split, model, count(*) AS clicks
    FROM expected JOIN clicks USING (split) ANTI JOIN scores USING (split, model, click_id)
    GROUP BY split, model
)
SELECT
    found.*,
    coalesce(missing.clicks, 0) AS missing_clicks,
    null_scores = 0 AND unknown_clicks = 0 AND missing_clicks = 0 AS complete
FROM found LEFT JOIN missing USING (split, model)
