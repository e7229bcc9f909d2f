-- The mean score of the clicks that every active model scored.
SELECT click_id, avg(score) AS is_attributed
FROM test_scores JOIN base_models USING (model)
WHERE active
GROUP BY click_id
HAVING count(score) = (SELECT count(*) FROM base_models WHERE active)
