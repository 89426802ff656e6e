"""Physical-plan properties that keep the jobs fast at scale."""

from cabflow.jobs import warehouse
from cabflow.jobs.warehouse import models


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plan_broadcasts_lookups_and_limits_before_shuffle(spark, sf_small):
    plan = _plan(models(spark, sf_small).fct_monthly_zone_revenue)
    assert plan.count("BroadcastHashJoin") == 3
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_staging_pushes_vendor_filter_into_scan(spark, sf_small):
    df = models(spark, sf_small).stg_yellow_tripdata
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(VendorID)]" in text


def test_reports_prune_columns(spark, sf_small):
    from cabflow.jobs import reports

    plan = _plan(reports.run_zero_fare_count(spark, sf_small))
    assert "ReadSchema: struct<fare_amount:double>" in plan
    assert "PushedFilters: [IsNotNull(fare_amount), EqualTo(fare_amount,0.0)]" in plan


def test_flagship_entry_shape(spark, sf_small):
    df = warehouse.run_monthly_zone_revenue(spark, sf_small)
    assert len(df.columns) == 14
