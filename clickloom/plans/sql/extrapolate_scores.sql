-- One model's test scores, pushed away from the prior submission.
SELECT click_id, s.score + 0.01 * (s.score - p.score) AS is_attributed
FROM test_scores s JOIN prior_submission p USING (click_id)
WHERE model = 'alder'
