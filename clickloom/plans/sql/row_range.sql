-- A chunk of the train clicks by position, with its hold-out tail.
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (ORDER BY click_id) - 1 AS row_pos,
        count(*) OVER () - 75 * count(*) OVER () // 185 AS start,
        25 * count(*) OVER () // 185 AS size
    FROM train_clicks
)
SELECT * EXCLUDE (start, size), if(row_pos >= start + size - size // 10, 'holdout', 'fit') AS fold
FROM numbered
WHERE row_pos >= start AND row_pos < start + size
