-- Features scaled by their range in the fit fold.
-- A sum of keys is null exactly when one of them is.
WITH clicks AS (
    SELECT
        *,
        epoch(click_time)::BIGINT AS t
    FROM (
        SELECT 'valid' AS split, 1 AS part, * FROM valid_clicks
        UNION ALL BY NAME
        SELECT 'test' AS split, 2 AS part, * FROM test_clicks
    )
),
folds AS (
    SELECT *, CASE
        WHEN split = 'test' THEN 'test'
        WHEN row_number() OVER (PARTITION BY split ORDER BY click_id DESC)
            <= 33 * count(*) OVER (PARTITION BY split) // 100 THEN 'holdout'
        ELSE 'fit'
    END AS fold
    FROM clicks
),
features AS (
    SELECT
        fold, click_id,
        coalesce(CASE WHEN ip + app IS NOT NULL THEN
            count(channel) OVER (PARTITION BY ip, app)
        END, -1) AS count_channel_by_ip_app,
        coalesce(CASE WHEN ip IS NOT NULL THEN
            count(DISTINCT channel) OVER (PARTITION BY ip)
        END, -1) AS uniq_channel_by_ip,
        coalesce(CASE WHEN ip + app IS NOT NULL THEN
            var_samp(channel) OVER (PARTITION BY ip, app)
        END, -1) AS var_channel_by_ip_app,
        coalesce(CASE WHEN ip + app IS NOT NULL THEN
            row_number() OVER (PARTITION BY ip, app ORDER BY t, part, click_id) - 1
        END, -1) AS before_by_ip_app,
        coalesce(CASE WHEN ip + app IS NOT NULL THEN
            (lead(t) OVER (PARTITION BY ip, app ORDER BY t, part, click_id) - t) % 86400
        END, -1) AS next_by_ip_app
    FROM folds
),
lo AS (
    SELECT min(COLUMNS('_by_')) FROM features WHERE fold = 'fit'
),
hi AS (
    SELECT max(COLUMNS('_by_')) FROM features WHERE fold = 'fit'
)
SELECT
    fold, click_id,
    (f.count_channel_by_ip_app - lo.count_channel_by_ip_app)
        / coalesce(nullif(hi.count_channel_by_ip_app - lo.count_channel_by_ip_app, 0), 1)
        AS count_channel_by_ip_app,
    (f.uniq_channel_by_ip - lo.uniq_channel_by_ip)
        / coalesce(nullif(hi.uniq_channel_by_ip - lo.uniq_channel_by_ip, 0), 1)
        AS uniq_channel_by_ip,
    (f.var_channel_by_ip_app - lo.var_channel_by_ip_app)
        / coalesce(nullif(hi.var_channel_by_ip_app - lo.var_channel_by_ip_app, 0), 1)
        AS var_channel_by_ip_app,
    (f.before_by_ip_app - lo.before_by_ip_app)
        / coalesce(nullif(hi.before_by_ip_app - lo.before_by_ip_app, 0), 1)
        AS before_by_ip_app,
    (f.next_by_ip_app - lo.next_by_ip_app)
        / coalesce(nullif(hi.next_by_ip_app - lo.next_by_ip_app, 0), 1)
        AS next_by_ip_app
FROM features f, lo, hi
