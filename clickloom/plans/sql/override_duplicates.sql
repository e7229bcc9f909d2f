-- The prior submission with 0.01 on every click that has a later copy.
WITH flags AS (
    SELECT
        click_id,
        max(click_id) OVER (PARTITION BY ip, app, device, os, channel, click_time) > click_id AS later
    FROM test_clicks
)
SELECT click_id, if(later, 0.01, score) AS is_attributed, coalesce(later, false) AS overridden
FROM prior_submission LEFT JOIN flags USING (click_id)
