-- Every declared feature for every train and valid click.
WITH clicks AS (
    SELECT
        *,
        epoch(click_time)::BIGINT AS t,
        day(click_time)::INT AS day,
        hour(click_time)::INT AS hour
    FROM (
        SELECT 'train' AS split, 0 AS part, * FROM train_clicks
        UNION ALL BY NAME
        SELECT 'valid' AS split, 1 AS part, * FROM valid_clicks
    )
),
cells AS (
    SELECT
        split, part, click_id, t, is_attributed, feature, op, value_col,
        list_transform(group_cols, lambda name: fields[name]) AS grp,
        fields[value_col] AS x
    FROM feature_specs, (
        SELECT *, MAP {
            'ip': ip, 'app': app, 'device': device, 'os': os, 'channel': channel,
            'day': day, 'hour': hour
        } AS fields
        FROM clicks
    )
),
centred AS (
    SELECT *, count(x) OVER g AS n, x - avg(x) OVER g AS d
    FROM cells
    WINDOW g AS (PARTITION BY feature, grp)
),
raw AS (
    SELECT split, click_id, is_attributed, feature, op, CASE
        WHEN list_count(grp) < len(grp) THEN NULL
        WHEN op = 'freq' THEN count(*) OVER g / count(*) OVER (PARTITION BY feature)
        WHEN op = 'before' THEN row_number() OVER o - 1
        WHEN op = 'after' THEN count(*) OVER g - row_number() OVER o
        WHEN op = 'next' THEN lead(t) OVER o - t
        WHEN op = 'prev' THEN t - lag(t) OVER o
        WHEN value_col IS NULL THEN NULL
        WHEN op = 'count' THEN n
        WHEN op = 'uniq' THEN count(DISTINCT x) OVER g
        WHEN op = 'mean' THEN avg(x) OVER g
        WHEN op = 'var' THEN var_samp(x) OVER g
        WHEN n < 3 THEN NULL
        WHEN min(x) OVER g = max(x) OVER g THEN 0
        ELSE sqrt(n * (n - 1)) / (n - 2) * avg(d * d * d) OVER g / avg(d * d) OVER g ^ 1.5
    END AS value
    FROM centred
    WINDOW g AS (PARTITION BY feature, grp), o AS (g ORDER BY t, part, click_id)
),
features AS (
    SELECT * REPLACE (if(op = 'skew' AND abs(value) < 1e-9, 0, value) AS value) FROM raw
)
SELECT split, click_id, feature, value
FROM features
