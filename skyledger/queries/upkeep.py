"""Named queries that build or maintain the model, rollup, archive and observation tables.

Models are published in `trial_` namespaces so that they never overwrite production models.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.operators import messages, rollups
from skyledger.operators.reports import SNAPSHOT_COLUMN_NAMES
from skyledger.operators.skew import broadcast_if_small
from skyledger.operators.staging import STAGED_TIME
from skyledger.plans import aggregates, ingest, models, upkeep
from skyledger.queries.parameters import AS_OF, LAST_DAILY_BUILD
from skyledger.schemas import OBSERVATION, READING_KEY, TIMESTAMP, struct
from skyledger.session import new_work_path, checkpoint_to_parquet
from skyledger.sources import tables
from skyledger.sources.catalog import Namespace
from skyledger.sources.inputs import (
    read_archive,
    read_input,
    read_messages,
    read_observations,
    read_responses,
)
from skyledger.sources.warehouse import Warehouse, read_table


def daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily city means, extremes, dominant condition and categories without saving them."""
    return rollups.daily_fact(read_observations(spark, data_dir))


def staging_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view of each city's latest reading since the start of yesterday."""
    target = new_work_path(spark, "models")
    return spark.table(
        models.publish_staging(spark, data_dir, target, AS_OF, prefix="trial_view")
    )


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and test the staging view, rebuild the mart and return the daily fact table."""
    target = new_work_path(spark, "models")
    models.build_models(spark, data_dir, target, AS_OF, prefix="trial_full")
    return read_table(spark, target, tables.DAILY_FACT)


def daily_fact_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily fact table from the staging view, classifying each city's latest reading."""
    target = new_work_path(spark, "models")
    models.build_models(
        spark, data_dir, target, AS_OF, from_staging=True, prefix="trial_latest"
    )
    return read_table(spark, target, tables.LATEST_FACT)


def publish_live_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the live staging and current conditions views as of each of the last three days."""
    observations = read_observations(spark, data_dir)
    target = new_work_path(spark, "live")
    namespace = Namespace(spark, "trial_live", target)
    ticks_table = namespace.publish_files(
        "ticks", struct(tick=TIMESTAMP), f"{target}/ticks"
    )
    clock_sql = f"(SELECT max(tick) FROM {ticks_table})"
    view_names = models.publish_live_tables(
        spark, target, clock_sql, prefix="trial_live"
    )
    column_mapping = {alias: source for source, alias in SNAPSHOT_COLUMN_NAMES.items()}
    column_mapping["last_updated"] = STAGED_TIME

    snapshots, not_loaded = [], F.lit(True)
    for now in (times.instant(AS_OF - days * times.DAY) for days in (2, 1, 0)):
        has_arrived = F.col("ingested_at") <= now
        ingest.append_observations(observations.where(has_arrived & not_loaded), target)
        spark.range(1).select(now).write.insertInto(ticks_table)
        views = [
            spark.table(name)
            .withColumnsRenamed(column_mapping)
            .withColumns({"read_at": now, "relation": F.lit(relation)})
            .select("read_at", "relation", "city", *column_mapping.values())
            for relation, name in view_names.items()
        ]
        snapshots.append(checkpoint_to_parquet(reduce(DataFrame.union, views), "read"))
        not_loaded = ~has_arrived
    return reduce(DataFrame.union, snapshots)


def incremental_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily fact rows written incrementally for readings loaded since the last build."""
    observations = read_observations(spark, data_dir)
    target = new_work_path(spark, "models")
    models.update_daily_fact(
        observations, target, until=LAST_DAILY_BUILD, prefix="trial_update"
    )
    return models.update_daily_fact(observations, target, prefix="trial_update")


def refresh_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly rollup table from all stored readings."""
    target = new_work_path(spark, "rollup")
    aggregates.refresh_hourly_rollup(read_observations(spark, data_dir), target, AS_OF)
    return read_table(spark, target, tables.HOURLY_ROLLUP)


def merge_hourly_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge partial aggregates into the hourly rollup table, weighting means by record count."""
    target = new_work_path(spark, "rollup")
    aggregates.merge_rollup_fragments(
        read_input(spark, data_dir, "rollup_fragments"), target
    )
    return read_table(spark, target, tables.HOURLY_ROLLUP)


def refresh_daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every day that has readings into the long-term archive and return the archive."""
    target = new_work_path(spark, "archive")
    aggregates.import_archive(read_archive(spark, data_dir), target)
    aggregates.refresh_daily_archive(read_observations(spark, data_dir), target, AS_OF)
    return read_table(spark, target, tables.ARCHIVE)


def running_average_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the running average history from retained messages, with one batch per hour."""
    history_df = messages.running_average_history(read_messages(spark, data_dir))
    warehouse = Warehouse(spark, new_work_path(spark, "averages"))
    warehouse.replace(tables.AVERAGE_HISTORY, history_df)
    warehouse.publish()
    return read_table(spark, warehouse.root, tables.AVERAGE_HISTORY)


def expire_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the two-year retention policy and report retained and expired rows per month."""
    target = new_work_path(spark, "retention")
    ingest.append_observations(
        read_observations(spark, data_dir), target, mark_stale=False
    )
    return upkeep.expire_observations(spark, target, AS_OF)


def deduplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the observation table, keeping the latest version of each reading."""
    target = new_work_path(spark, "deduplicated")
    upkeep.deduplicate_observations(spark, target, read_observations(spark, data_dir))
    return read_table(spark, target, tables.OBSERVATIONS)


def merge_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched readings and return the observation table with each row's merge action."""
    target = new_work_path(spark, "merged")
    upkeep.deduplicate_observations(spark, target, read_observations(spark, data_dir))
    base_version = Warehouse(spark, target).version
    changes_df = upkeep.upsert_readings(read_responses(spark, data_dir), target)
    actions_df = broadcast_if_small(changes_df.select(*READING_KEY, "action"))
    upserted_df, unchanged_df = Warehouse(spark, target).split_at(
        tables.OBSERVATIONS, base_version
    )
    return (
        upserted_df.join(actions_df, list(READING_KEY), "left")
        .unionByName(unchanged_df.withColumn("action", F.lit("kept")))
        .select(*OBSERVATION.names, "action")
    )
