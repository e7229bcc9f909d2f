-- Test scores with a column per model.
SELECT
    click_id,
    alder.score AS alder,
    birch.score AS birch,
    cedar.score AS cedar,
    elm.score AS elm,
    fir.score AS fir,
    gorse.score AS gorse
FROM (FROM test_scores WHERE model = 'alder') alder
JOIN (FROM test_scores WHERE model = 'birch') birch USING (click_id)
JOIN (FROM test_scores WHERE model = 'cedar') cedar USING (click_id)
JOIN (FROM test_scores WHERE model = 'elm') elm USING (click_id)
JOIN (FROM test_scores WHERE model = 'fir') fir USING (click_id)
JOIN (FROM test_scores WHERE model = 'gorse') gorse USING (click_id)
