"""Build the warehouse: store every model in dependency order, then test it.

Each model is written once and read back, so later models and the data
tests read stored tables instead of recomputing the deduplication; the
written tables also cut the lineage a lost executor would have to replay.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.operators import quality, staging, trips
from cabflow.session import broadcast_if_small
from cabflow.sinks.catalog import Warehouse
from cabflow.sources.tables import RawTrips

log = logging.getLogger("cabflow")

MODEL_ORDER = [
    "stg_green_tripdata", "stg_yellow_tripdata", "stg_fhv_tripdata", "int_trips_unioned",
    "int_trips", "dim_zones", "dim_vendors", "fct_trips", "fct_monthly_zone_revenue",
    "taxi_zone_lookup", "payment_type_lookup",
]

# The declared data tests of the warehouse.
NOT_NULL_TESTS = [
    ("stg_green_tripdata", "vendor_id"), ("stg_green_tripdata", "pickup_datetime"),
    ("stg_yellow_tripdata", "vendor_id"), ("stg_yellow_tripdata", "pickup_datetime"),
    ("stg_fhv_tripdata", "dispatching_base_num"), ("stg_fhv_tripdata", "pickup_datetime"),
    ("int_trips", "trip_id"), ("int_trips", "vendor_id"), ("int_trips", "service_type"),
    ("int_trips", "pickup_datetime"), ("int_trips", "total_amount"),
    ("fct_trips", "trip_id"), ("fct_trips", "vendor_id"), ("fct_trips", "service_type"),
    ("fct_trips", "pickup_datetime"), ("fct_trips", "total_amount"),
    ("dim_zones", "location_id"), ("dim_vendors", "vendor_id"),
    ("fct_monthly_zone_revenue", "pickup_zone"), ("fct_monthly_zone_revenue", "revenue_month"),
    ("fct_monthly_zone_revenue", "service_type"),
    ("fct_monthly_zone_revenue", "revenue_monthly_total_amount"),
    ("fct_monthly_zone_revenue", "total_monthly_trips"),
    ("payment_type_lookup", "payment_type"),
]
UNIQUE_TESTS = [
    ("int_trips", "trip_id"), ("fct_trips", "trip_id"), ("dim_zones", "location_id"),
    ("dim_vendors", "vendor_id"), ("payment_type_lookup", "payment_type"),
]
ACCEPTED_SERVICE_TYPES = ["Green", "Yellow"]
ACCEPTED_VALUES_TESTS = [
    ("int_trips", "service_type"), ("fct_trips", "service_type"),
    ("fct_monthly_zone_revenue", "service_type"),
]
RELATIONSHIP_TESTS = [
    ("fct_trips", "pickup_location_id", "dim_zones", "location_id"),
    ("fct_trips", "dropoff_location_id", "dim_zones", "location_id"),
]
UNIQUE_COMBINATION_TESTS = [
    ("fct_monthly_zone_revenue", ["pickup_zone", "revenue_month", "service_type"]),
]


class DataTestFailure(RuntimeError):
    """At least one declared data test failed; ``report`` lists them all."""

    def __init__(self, report: DataFrame, failed: list[str]):
        super().__init__(f"{len(failed)} failed: {', '.join(failed)}")
        self.report = report
        self.failed = failed


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count per tested (model, column); one aggregation pass per model."""
    parts = []
    models = []
    for model, _ in NOT_NULL_TESTS:
        if model not in models:
            models.append(model)
    for model in models:
        cols = [c for m, c in NOT_NULL_TESTS if m == model]
        counts = quality.null_counts(tables[model], cols)
        parts.append(counts.select(F.lit(model).alias("model"), "column_name",
                                   F.col("failures").cast("bigint").alias("failures")))
    out = _union(parts)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every repeated non-NULL value of the tested key columns, as text."""
    parts = []
    for model, column in UNIQUE_TESTS:
        v = quality.check_unique(tables[model], column)
        parts.append(v.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                              F.col(column).cast("string").alias("value"), "occurrences"))
    return _union(parts)


def accepted_values_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """service_type values other than Green or Yellow, per model."""
    parts = []
    for model, column in ACCEPTED_VALUES_TESTS:
        v = quality.check_accepted_values(tables[model], column, ACCEPTED_SERVICE_TYPES)
        parts.append(v.select(F.lit(model).alias("model"),
                              F.col(column).cast("string").alias("value"), "occurrences"))
    return _union(parts)


def relationship_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact location ids missing from the zone dimension, per tested column."""
    parts = []
    for model, column, parent, key in RELATIONSHIP_TESTS:
        v = quality.check_relationship(tables[model], column, tables[parent], key)
        parts.append(v.select(F.lit(column).alias("column_name"),
                              F.col(column).cast("int").alias("location_id"), "occurrences"))
    return _union(parts)


def unique_combination_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated (zone, month, service) keys of the revenue mart."""
    model, columns = UNIQUE_COMBINATION_TESTS[0]
    return quality.check_unique_combination(tables[model], columns)


def _single_pass_tests(model: str, df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Not-null, accepted-values and relationship tests of one model in one scan.

    Relationship parents (dimensions) are joined by size-checked broadcast,
    so the model is read once and never shuffled for these tests.
    """
    names: list[str] = []
    aggs = []
    for m, column in NOT_NULL_TESTS:
        if m == model:
            names.append(f"not_null_{model}_{column}")
            aggs.append(F.count_if(F.col(column).isNull()))
    for m, column in ACCEPTED_VALUES_TESTS:
        if m == model:
            bad = F.col(column).isNotNull() & ~F.col(column).isin(ACCEPTED_SERVICE_TYPES)
            names.append(f"accepted_values_{model}_{column}")
            aggs.append(F.count_distinct(F.when(bad, F.col(column))))
    for i, (m, column, parent, key) in enumerate(RELATIONSHIP_TESTS):
        if m == model:
            flag = f"_has_parent_{i}"
            keys = broadcast_if_small(tables[parent].select(F.col(key).alias(f"_pk{i}")).distinct())
            df = (df.join(keys, F.col(column) == F.col(f"_pk{i}"), "left")
                    .withColumn(flag, F.col(f"_pk{i}").isNotNull()).drop(f"_pk{i}"))
            missing = F.col(column).isNotNull() & ~F.col(flag)
            names.append(f"relationships_{model}_{column}")
            aggs.append(F.count_distinct(F.when(missing, F.col(column))))
    counted = df.agg(*[a.alias(f"_t{i}") for i, a in enumerate(aggs)])
    pairs = ", ".join(f"'{n}', cast(_t{i} as bigint)" for i, n in enumerate(names))
    return counted.selectExpr(f"stack({len(names)}, {pairs}) as (test_name, failures)").select(
        "test_name", F.lit(model).alias("model"), "failures")


def model_tests(model: str, tables: dict[str, DataFrame]) -> DataFrame | None:
    """Failures of every test declared for one model; None if it has no tests.

    The model is scanned once for its not-null, accepted-values and relationship
    tests; uniqueness tests add one aggregation each. Failures count NULL rows for
    not-null tests and violating values or keys for the others.
    """
    def counted(name: str, violations: DataFrame) -> DataFrame:
        return violations.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(name).alias("test_name"), F.lit(model).alias("model"), "failures")

    parts = []
    if any(m == model for m, *_ in NOT_NULL_TESTS + ACCEPTED_VALUES_TESTS + RELATIONSHIP_TESTS):
        parts.append(_single_pass_tests(model, tables[model], tables))
    parts += [counted(f"unique_{m}_{column}", quality.check_unique(tables[m], column))
              for m, column in UNIQUE_TESTS if m == model]
    parts += [counted(f"unique_combination_{m}_{'_'.join(columns)}", quality.check_unique_combination(tables[m], columns))
              for m, columns in UNIQUE_COMBINATION_TESTS if m == model]
    return _union(parts) if parts else None


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared test: failures and pass/fail status."""
    reports = [model_tests(model, tables) for model in MODEL_ORDER]
    return _union([r for r in reports if r is not None]).withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


@dataclass
class BuiltWarehouse:
    warehouse: Warehouse
    tables: dict[str, DataFrame]

    def row_counts(self) -> DataFrame:
        return _union([self.tables[m].agg(F.count(F.lit(1)).alias("row_count"))
                                     .select(F.lit(m).alias("model"), "row_count")
                       for m in MODEL_ORDER])


def tested_models(tests: list[tuple]) -> set[str]:
    """The models that some declared tests read, parents of relationship tests included."""
    return {name for test in tests for name in test if isinstance(name, str) and name in MODEL_ORDER}


@dataclass(frozen=True)
class Model:
    """How one model is built, from the raw tables and the models it reads."""

    build: Callable[[RawTrips, dict[str, DataFrame], tuple | None], DataFrame]
    reads: tuple[str, ...] = ()
    is_view: bool = False


# Every model after those that it reads. Staging models are views, the fact is checked against its column contract.
MODELS = {
    "taxi_zone_lookup": Model(lambda raw, t, window: raw.zones),
    "payment_type_lookup": Model(lambda raw, t, window: raw.payments),
    "stg_green_tripdata": Model(lambda raw, t, window: staging.stage_green(raw.green, window), is_view=True),
    "stg_yellow_tripdata": Model(lambda raw, t, window: staging.stage_yellow(raw.yellow, window), is_view=True),
    "stg_fhv_tripdata": Model(lambda raw, t, window: staging.stage_fhv(raw.fhv, window), is_view=True),
    "int_trips_unioned": Model(
        lambda raw, t, window: staging.union_trips(t["stg_green_tripdata"], t["stg_yellow_tripdata"]),
        ("stg_green_tripdata", "stg_yellow_tripdata")),
    "int_trips": Model(lambda raw, t, window: trips.clean_trips(t["int_trips_unioned"], t["payment_type_lookup"]),
                       ("int_trips_unioned", "payment_type_lookup")),
    "dim_zones": Model(lambda raw, t, window: trips.dim_zones(t["taxi_zone_lookup"]), ("taxi_zone_lookup",)),
    "fct_trips": Model(
        lambda raw, t, window: quality.enforce_contract(trips.fact_trips(t["int_trips"], t["dim_zones"]), trips.FACT_TYPES),
        ("int_trips", "dim_zones")),
    "dim_vendors": Model(lambda raw, t, window: trips.dim_vendors(t["fct_trips"]), ("fct_trips",)),
    "fct_monthly_zone_revenue": Model(lambda raw, t, window: trips.monthly_zone_revenue(t["fct_trips"]), ("fct_trips",)),
}


def store_model(name: str, raw: RawTrips, tables: dict[str, DataFrame], wh: Warehouse,
                window: tuple | None = None) -> DataFrame:
    """Build one model from those in ``tables`` and store it, or publish it if it is a view."""
    model = MODELS[name]
    built = model.build(raw, tables, window)
    return wh.publish_view(built, name) if model.is_view else wh.replace(built, name)


def materialize(raw: RawTrips, wh: Warehouse, window: tuple | None = None,
                only: set[str] | None = None) -> BuiltWarehouse:
    """Store every model in dependency order in one namespace; return the stored tables.

    With ``only``, just those models are written; others stay unevaluated
    steps of the plans that need them.
    """
    tables: dict[str, DataFrame] = {}
    for name, model in MODELS.items():
        if only is None or name in only or model.is_view:
            tables[name] = store_model(name, raw, tables, wh, window)
        else:
            tables[name] = model.build(raw, tables, window)
    return BuiltWarehouse(wh, tables)


def gated_build(raw: RawTrips, wh: Warehouse, window: tuple | None = None, strict: bool = True) -> DataFrame:
    """Build model after model, test each at once, and build nothing on one that failed.

    Rows ``model``, ``status`` (passed, failed, skipped), ``failed_tests`` and
    ``row_count``, also stored as ``model_results``. A skipped model keeps the table
    it has from the last build. With ``strict``, failures are raised in the end.
    """
    tables: dict[str, DataFrame] = {}
    status: dict[str, str] = {}
    results = []
    for name, model in MODELS.items():
        if any(status[read] != "passed" for read in model.reads):
            status[name] = "skipped"
            results.append((name, "skipped", 0, None))
            continue
        tables[name] = store_model(name, raw, tables, wh, window)
        tests = model_tests(name, tables)
        failed = [] if tests is None else [r.test_name for r in tests.where("failures > 0").collect()]
        status[name] = "failed" if failed else "passed"
        if failed:
            log.error("%s failed: %s", name, ", ".join(failed))
        results.append((name, status[name], len(failed), tables[name].count()))
    report = wh.replace(wh.spark.createDataFrame(
        results, "model string, status string, failed_tests bigint, row_count bigint"), "model_results")
    failed_models = [name for name, outcome in status.items() if outcome == "failed"]
    if failed_models and strict:
        raise DataTestFailure(report, failed_models)
    return report


def checked_report(built: BuiltWarehouse, strict: bool) -> DataFrame:
    """Run all tests and store their report; then log failures or, if ``strict``, raise them."""
    report = built.warehouse.replace(quality_report(built.tables), "data_test_results")
    failed = [r.test_name for r in report.where(F.col("status") == "fail").select("test_name").collect()]
    if failed and strict:
        raise DataTestFailure(report, failed)
    if failed:
        log.error("data tests failed: %s", ", ".join(failed))
    return report


def build_warehouse(raw: RawTrips, wh: Warehouse, window: tuple | None = None,
                    strict: bool = True) -> DataFrame:
    """Build, test and report row counts per model.

    All tests run and their report is stored as ``data_test_results``
    before any failure is raised; with ``strict=False`` failures are logged
    and the row counts returned.
    """
    built = materialize(raw, wh, window)
    checked_report(built, strict)
    return built.row_counts()
