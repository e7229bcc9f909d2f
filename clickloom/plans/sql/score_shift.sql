-- Kolmogorov-Smirnov distance between each model's valid and test scores.
WITH scores AS (
    SELECT 'valid' AS split, * FROM valid_scores
    UNION ALL
    SELECT 'test' AS split, * FROM test_scores
),
shares AS (
    SELECT
        model,
        count(score) FILTER (split = 'valid') OVER whole AS valid_rows,
        count(score) FILTER (split = 'test') OVER whole AS test_rows,
        count(score) FILTER (split = 'valid') OVER up_to / nullif(valid_rows, 0)
            - count(score) FILTER (split = 'test') OVER up_to / nullif(test_rows, 0) AS gap
    FROM scores
    WINDOW whole AS (PARTITION BY model), up_to AS (whole ORDER BY score)
)
SELECT model, valid_rows, test_rows, max(abs(gap)) AS ks
FROM shares
GROUP BY ALL
