-- The mean of all models' test scores per click.
SELECT click_id, CASE WHEN count(score) = count(*) THEN avg(score) END AS is_attributed
FROM test_scores
GROUP BY click_id
HAVING count(*) = (SELECT count(DISTINCT model) FROM test_scores)
