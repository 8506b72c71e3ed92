"""Build the reporting models: the staging view, its data tests and the daily fact table."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.operators import filters, quality, rollups, staging
from skyledger.operators.skew import broadcast_if_small
from skyledger.plans import current, staleness
from skyledger.schemas import OBSERVATION
from skyledger.session import checkpoint, run_concurrently
from skyledger.sources import inputs
from skyledger.sources.catalog import Namespace
from skyledger.sources.tables import (
    DAILY_FACT,
    LATEST_FACT,
    OBSERVATIONS,
    SNAPSHOT,
    STAGING_TESTS,
)
from skyledger.sources.warehouse import Table, Warehouse

# The models are published in the namespaces `<prefix>_staging` and `<prefix>_mart`.
PREFIX = "weather"
STAGED_FILES = "observation_files"
STAGING_VIEW = "stg_weather_current"
MART_TABLES = {
    DAILY_FACT.name: "fact_weather_daily",
    LATEST_FACT.name: "fact_weather_latest",
    SNAPSHOT.name: "weather_current",
}


@dataclass(frozen=True)
class BuiltModels:
    """Catalog names of the published models and the result of each staging test."""

    staging_view: str
    daily_table: str
    tests: DataFrame


def build_models(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: datetime | None = None,
    from_staging: bool = False,
    prefix: str = PREFIX,
) -> BuiltModels:
    """Publish the staging view over `source`, test it and rebuild the daily fact table.

    Test failures are recorded but do not fail the build. The daily fact table covers all
    observations. With `from_staging`, a separate table with the same schema is built from the view
    instead, classifying each city's latest reading and leaving the full table unchanged. If `as_of`
    is omitted, the view uses the current time when queried.
    """
    view = publish_staging(spark, source, target, as_of, prefix)
    store = Warehouse(spark, target)
    report = quality.evaluate_rules(spark.table(view), quality.STAGING_RULES)

    def write_test_results() -> DataFrame:
        checked_at = times.instant(as_of or datetime.now(UTC))
        return store.append(STAGING_TESTS, report.withColumn("checked_at", checked_at))

    def build_fact_table() -> DataFrame:
        if not from_staging:
            return _rebuild_daily_fact(store, inputs.read_observations(spark, source))
        daily_fact = rollups.daily_fact(spark.table(view), staging.STAGED_TIME)
        return store.replace(LATEST_FACT, daily_fact)

    test_results, _ = run_concurrently(spark, write_test_results, build_fact_table)
    store.publish()
    table = _publish_mart(store, LATEST_FACT if from_staging else DAILY_FACT, prefix)
    return BuiltModels(view, table, test_results.select(*report.columns))


def publish_staging(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: datetime | str | None = None,
    prefix: str = PREFIX,
) -> str:
    """Publish the staging model as a view and return its name.

    `source` is a directory, a warehouse or `table:<identifier>`. Files are first registered as a
    table in the view's namespace, with the declared schema. The view reflects later warehouse
    loads and uses the current time unless `as_of` is set.
    """
    if source.startswith(inputs.JDBC_PREFIX):
        raise ValueError(
            "Name the database table in the catalog, and pass it as table:NAME."
        )
    namespace = Namespace(spark, f"{prefix}_staging", target)
    partitioned_by_month = False
    if source.startswith(inputs.CATALOG_PREFIX):
        table = source.removeprefix(inputs.CATALOG_PREFIX)
    elif partitioned_by_month := inputs.is_warehouse(spark, source):
        table = Warehouse(spark, source).register(
            OBSERVATIONS, namespace, OBSERVATIONS.name
        )
    else:
        path = inputs.resolve_parquet_path(spark, source, OBSERVATIONS.name)
        table = namespace.publish_files(STAGED_FILES, OBSERVATION, path)
    return namespace.publish_view(
        STAGING_VIEW, staging.latest_per_city_sql(table, as_of, partitioned_by_month)
    )


def publish_live_tables(
    spark: SparkSession,
    target: str,
    as_of_expr: str | None = None,
    prefix: str = PREFIX,
) -> dict[str, str]:
    """Publish a warehouse's 'staging' view and 'current' conditions table and return their names.

    Only one call is needed, even before the first load, since every load keeps both up to date.
    `as_of_expr` is a SQL expression that the view uses instead of the current time.
    """
    store = Warehouse(spark, target)
    current.enable_current_conditions(store)
    store.publish()
    view = publish_staging(spark, target, target, as_of_expr, prefix)
    return {"staging": view, "current": _publish_mart(store, SNAPSHOT, prefix)}


def update_daily_fact(
    observations: DataFrame,
    target: str,
    until: datetime | None = None,
    prefix: str = PREFIX,
) -> DataFrame:
    """Recompute the city-days with new readings since the last build and return the updated rows.

    `previous_count` is the city-day's reading count at the last build. Rows loaded after `until`
    are deferred to the next update. Observations stored outside `target` must have monotonic load
    times; out-of-order loads into `target` itself rewind the watermark automatically.
    """
    store = Warehouse(observations.sparkSession, target)
    if until is not None:
        observations = observations.where(F.col("ingested_at") <= times.instant(until))
    if watermark := staleness.get_load_watermark(store):
        written = _update_changed_days(store, observations, watermark)
    else:
        written = _rebuild_daily_fact(store, observations).withColumn(
            "previous_count", F.lit(0)
        )
    store.publish()
    _publish_mart(store, DAILY_FACT, prefix)
    return written.select(
        *DAILY_FACT.schema.names, F.col("previous_count").cast("long")
    )


def _rebuild_daily_fact(store: Warehouse, observations: DataFrame) -> DataFrame:
    # Capture the watermark first so the next update picks up any rows loaded during the build.
    _, max_load_time = filters.get_time_bounds(observations, "ingested_at")
    staleness.set_load_watermark(store, max_load_time)
    return store.replace(DAILY_FACT, rollups.daily_fact(observations))


def _update_changed_days(
    store: Warehouse, observations: DataFrame, watermark: datetime
) -> DataFrame:
    key_columns = list(rollups.DAY_KEY)
    reading_date = times.utc_date("timestamp")
    changed_days = checkpoint(
        observations.where(F.col("ingested_at") > times.instant(watermark))
        .groupBy("city", reading_date.alias("date"))
        .agg(F.max(F.unix_micros("ingested_at")).alias("last_load"))
    )
    last_load_by_date = dict(changed_days.groupBy("date").max("last_load").collect())
    dates = list(last_load_by_date)

    readings = (
        filters.filter_by_dates(observations, dates)
        .withColumn("date", reading_date)
        .join(
            broadcast_if_small(changed_days.select(*key_columns)),
            key_columns,
            "left_semi",
        )
    )
    previous_counts = store.read(DAILY_FACT, set(map(times.month_of, dates))).select(
        *key_columns, F.col("observations_count").alias("previous_count")
    )
    written = store.upsert(DAILY_FACT, rollups.daily_fact(readings), key_columns)
    watermark = max(
        map(times.from_micros, last_load_by_date.values()), default=watermark
    )
    staleness.set_load_watermark(store, watermark)
    return written.join(previous_counts, key_columns, "left").fillna(
        {"previous_count": 0}
    )


def _publish_mart(store: Warehouse, table: Table, prefix: str) -> str:
    namespace = Namespace(store.spark, f"{prefix}_mart", store.root)
    return store.register(table, namespace, MART_TABLES[table.name])
