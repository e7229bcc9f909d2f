-- Validation AUC per model and hour, from the installs' rank sum.
WITH scored AS (
    SELECT model, hour(click_time)::INT AS hour, score, is_attributed
    FROM valid_scores JOIN valid_clicks USING (click_id)
    WHERE score IS NOT NULL
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY model, hour ORDER BY score)
            + (count(*) OVER (PARTITION BY model, hour, score) - 1) / 2 AS place
    FROM scored
),
measured AS (
    SELECT
        model, hour,
        count(*) FILTER (is_attributed = 1) AS installs,
        count(*) FILTER (is_attributed = 0) AS non_installs,
        (sum(place * is_attributed) - installs * (installs + 1) / 2)
            / nullif(installs * non_installs, 0) AS auc
    FROM ranked
    GROUP BY model, hour
)
SELECT * FROM measured
