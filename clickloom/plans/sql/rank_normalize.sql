-- Each score's tie-averaged rank as a share of its model's rows in the split.
WITH scores AS (
    SELECT 'valid' AS split, * FROM valid_scores
    UNION ALL
    SELECT 'test' AS split, * FROM test_scores
)
SELECT
    split, model, click_id,
    CASE WHEN score IS NOT NULL THEN
        (rank() OVER (PARTITION BY split, model ORDER BY score NULLS LAST)
            + (count(*) OVER (PARTITION BY split, model, score) - 1) / 2)
        / count(*) OVER (PARTITION BY split, model)
    END AS rank_share
FROM scores
