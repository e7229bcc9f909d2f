-- The scores in the catalogued validation files, matched to clicks by position.
WITH texts AS (
    SELECT
        model,
        trim(line, ' ' || chr(13)) AS text,
        row_number() OVER (PARTITION BY model ORDER BY line_no) AS place
    FROM score_lines JOIN base_models ON file_name = val_path
    WHERE NOT contains(line, 'is_attributed') AND text <> ''
    QUALIFY count(*) OVER (PARTITION BY model) = (SELECT count(*) FROM valid_clicks)
),
clicks AS (
    SELECT *, row_number() OVER (ORDER BY click_id) AS place FROM valid_clicks
)
SELECT
    model, click_id,
    CASE WHEN regexp_full_match(text, '[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        AND try_cast(text AS DOUBLE) <= 1 THEN try_cast(text AS DOUBLE) END AS score,
    is_attributed
FROM texts JOIN clicks USING (place)
