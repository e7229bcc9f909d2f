"""Check the number of click scans and shuffles in the physical plans of expensive jobs."""

from clickloom.operators.slices import SLICE_ROWS_SETTING
from clickloom.plans.features import features_main
from tests.support import physical_plan


def test_slicing_main_features_does_not_rescan_clicks(spark, odd_dir):
    sliced_session = spark.newSession()
    sliced_session.conf.set(SLICE_ROWS_SETTING, "5")
    sliced_session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    unsliced_plan, sliced_plan = (
        physical_plan(features_main(s, odd_dir)) for s in (spark, sliced_session)
    )
    assert unsliced_plan.count("Exchange hashpartitioning") == 2
    assert sliced_plan.count("REPARTITION_BY_COL") == 2
    assert sliced_plan.count("train_clicks") == 1
