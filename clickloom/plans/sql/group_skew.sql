-- Bias-corrected skewness of each train click's groups, from central moments.
WITH clicks AS (
    SELECT
        *,
        hour(click_time)::INT AS hour
    FROM (
        SELECT 'train' AS split, 0 AS part, * FROM train_clicks
    )
),
a AS (
    SELECT ip, app, CASE
        WHEN count(d) < 3 THEN NULL
        WHEN min(d) = max(d) THEN 0
        ELSE sqrt(count(d) * (count(d) - 1)) / (count(d) - 2) * avg(d * d * d) / avg(d * d) ^ 1.5
    END AS skew
    FROM (SELECT ip, app, hour - avg(hour) OVER (PARTITION BY ip, app) AS d FROM clicks)
    GROUP BY ip, app
),
b AS (
    SELECT ip, CASE
        WHEN count(d) < 3 THEN NULL
        WHEN min(d) = max(d) THEN 0
        ELSE sqrt(count(d) * (count(d) - 1)) / (count(d) - 2) * avg(d * d * d) / avg(d * d) ^ 1.5
    END AS skew
    FROM (SELECT ip, channel - avg(channel) OVER (PARTITION BY ip) AS d FROM clicks)
    GROUP BY ip
),
c AS (
    SELECT device, CASE
        WHEN count(d) < 3 THEN NULL
        WHEN min(d) = max(d) THEN 0
        ELSE sqrt(count(d) * (count(d) - 1)) / (count(d) - 2) * avg(d * d * d) / avg(d * d) ^ 1.5
    END AS skew
    FROM (SELECT device, hour - avg(hour) OVER (PARTITION BY device) AS d FROM clicks)
    GROUP BY device
)
SELECT
    click_id,
    if(abs(a.skew) < 1e-9, 0, a.skew) AS skew_hour_by_ip_app,
    if(abs(b.skew) < 1e-9, 0, b.skew) AS skew_channel_by_ip,
    if(abs(c.skew) < 1e-9, 0, c.skew) AS skew_hour_by_device
FROM clicks
LEFT JOIN a USING (ip, app)
LEFT JOIN b USING (ip)
LEFT JOIN c USING (device)
