-- The prior submission as scaled dense ranks.
SELECT
    click_id,
    CASE WHEN score IS NOT NULL THEN dense_rank() OVER (ORDER BY score NULLS LAST) / 100000000 END
        AS is_attributed
FROM prior_submission
