-- Each address's clicks per calendar minute and hour.
SELECT ip, 'minute' AS unit, date_trunc('minute', click_time) AS window_start, count(*) AS clicks
FROM train_clicks
WHERE ip IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT ip, 'hour' AS unit, date_trunc('hour', click_time) AS window_start, count(*) AS clicks
FROM train_clicks
WHERE ip IS NOT NULL
GROUP BY ALL
