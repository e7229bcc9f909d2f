-- Every set of two or more identical clicks.
SELECT min(click_id) AS first_click_id, max(click_id) AS last_click_id, count(*) AS copies
FROM train_clicks
GROUP BY ip, app, device, os, channel, click_time
HAVING count(*) > 1
