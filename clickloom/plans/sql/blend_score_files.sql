-- The mean of the delivered files' scores and the other active models' loaded scores.
WITH texts AS (
    SELECT
        model,
        trim(split_part(line, ',', 1), ' ' || chr(13)) AS id,
        trim(split_part(line, ',', 2), ' ' || chr(13)) AS text
    FROM score_lines JOIN base_models ON file_name = test_path
    WHERE NOT contains(line, 'is_attributed') AND len(string_split(line, ',')) = 2
),
parsed AS (
    SELECT DISTINCT
        model,
        try_cast(id AS BIGINT) AS click_id,
        CASE WHEN regexp_full_match(text, '[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AND try_cast(text AS DOUBLE) <= 1 THEN try_cast(text AS DOUBLE) END AS score
    FROM texts
    WHERE regexp_full_match(id, '[0-9]{1,18}')
),
delivered AS (
    SELECT * FROM parsed QUALIFY count(*) OVER (PARTITION BY model, click_id) = 1
),
loaded AS (
    SELECT model FROM base_models WHERE active EXCEPT SELECT model FROM delivered
)
SELECT click_id, CASE WHEN count(score) = count(*) THEN avg(score) END AS is_attributed
FROM (FROM delivered UNION ALL BY NAME FROM test_scores JOIN loaded USING (model))
GROUP BY click_id
HAVING count(*) = (SELECT count(DISTINCT model) FROM delivered) + (SELECT count(*) FROM loaded)
