-- Pearson and Spearman correlation of every two models.
WITH models AS (
    SELECT DISTINCT model FROM test_scores
),
model_pairs AS (
    SELECT a.model AS model_a, b.model AS model_b FROM models a JOIN models b ON a.model < b.model
),
shared AS (
    SELECT model_a, model_b, a.score AS x, b.score AS y
    FROM model_pairs
    JOIN test_scores a ON a.model = model_a
    JOIN test_scores b ON b.model = model_b AND b.click_id = a.click_id
    WHERE a.score IS NOT NULL AND b.score IS NOT NULL
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY model_a, model_b ORDER BY x)
            + (count(*) OVER (PARTITION BY model_a, model_b, x) - 1) / 2 AS rank_x,
        rank() OVER (PARTITION BY model_a, model_b ORDER BY y)
            + (count(*) OVER (PARTITION BY model_a, model_b, y) - 1) / 2 AS rank_y
    FROM shared
),
correlations AS (
    SELECT
        model_a, model_b,
        count(*) AS pairs,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) END AS spearman
    FROM ranked
    GROUP BY model_a, model_b
)
SELECT model_a, model_b, coalesce(pairs, 0) AS pairs, pearson, spearman
FROM model_pairs LEFT JOIN correlations USING (model_a, model_b)
