-- Size, install rate and domain sizes per split and overall.
WITH clicks AS (
    SELECT
        *,
        day(click_time)::INT AS day,
        hour(click_time)::INT AS hour,
        (isodow(click_time) - 1)::INT AS wday
    FROM (
        SELECT 'train' AS split, 0 AS part, * FROM train_clicks
        UNION ALL BY NAME
        SELECT 'valid' AS split, 1 AS part, * FROM valid_clicks
        UNION ALL BY NAME
        SELECT 'test' AS split, 2 AS part, * FROM test_clicks
    )
)
SELECT
    name AS split,
    count(click_id) AS clicks,
    sum(is_attributed)::BIGINT AS installs,
    avg(is_attributed) AS install_rate,
    max(app)::BIGINT + 1 AS app_domain,
    max(device)::BIGINT + 1 AS device_domain,
    max(os)::BIGINT + 1 AS os_domain,
    max(channel)::BIGINT + 1 AS channel_domain,
    max(hour)::BIGINT + 1 AS hour_domain,
    max(day)::BIGINT + 1 AS day_domain,
    max(wday)::BIGINT + 1 AS wday_domain
FROM (VALUES ('train'), ('valid'), ('test'), ('all')) names(name)
LEFT JOIN clicks ON name IN (clicks.split, 'all')
GROUP BY name
