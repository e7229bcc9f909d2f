-- Validation AUC of three blends of the active models.
WITH kept AS (
    SELECT click_id, model, score, is_attributed
    FROM valid_scores JOIN valid_clicks USING (click_id) JOIN base_models USING (model)
    WHERE active AND score IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY click_id) = (SELECT count(*) FROM base_models WHERE active)
),
model_ranks AS (
    SELECT
        *,
        rank() OVER (PARTITION BY model ORDER BY score)
            + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS model_rank
    FROM kept
),
scored AS (
    SELECT 'mean' AS blend, click_id, is_attributed, round(avg(score), 12) AS score FROM kept GROUP BY ALL
    UNION ALL
    SELECT 'median', click_id, is_attributed, round(median(score), 12) FROM kept GROUP BY ALL
    UNION ALL
    SELECT 'rank', click_id, is_attributed, sum(model_rank) FROM model_ranks GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY blend ORDER BY score)
            + (count(*) OVER (PARTITION BY blend, score) - 1) / 2 AS place
    FROM scored
),
measured AS (
    SELECT
        blend,
        count(*) FILTER (is_attributed = 1) AS installs,
        count(*) FILTER (is_attributed = 0) AS non_installs,
        (sum(place * is_attributed) - installs * (installs + 1) / 2)
            / nullif(installs * non_installs, 0) AS auc
    FROM ranked
    GROUP BY blend
)
SELECT blend, coalesce(installs + non_installs, 0) AS clicks, auc
FROM (VALUES ('mean'), ('median'), ('rank')) blends(blend)
LEFT JOIN measured USING (blend)
