-- Every score as it is written to a file.
WITH scores AS (
    SELECT 'valid' AS split, * FROM valid_scores
    UNION ALL
    SELECT 'test' AS split, * FROM test_scores
)
SELECT split, model, click_id, printf('%.8f', score) AS score_text
FROM scores
