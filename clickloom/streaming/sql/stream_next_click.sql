-- Seconds to the visitor's next click.
-- A sum of keys is null exactly when one of them is.
SELECT click_id, CASE WHEN ip + app + device + os IS NOT NULL THEN
    date_diff('second', click_time, lead(click_time) OVER visitor)
END AS next_gap
FROM train_clicks
WINDOW visitor AS (PARTITION BY ip, app, device, os ORDER BY click_time, click_id)
