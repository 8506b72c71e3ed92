"""Keep the hourly rollup and the daily archive in sync with the observations.

Both are retained longer than the readings. Dates at or before the retention horizon are never
recomputed.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.functions.columns import checksum
from skyledger.operators import filters, rollups
from skyledger.operators.newest import distinct_days
from skyledger.operators.skew import broadcast_if_small
from skyledger.plans import staleness
from skyledger.plans.horizon import Horizon
from skyledger.session import checkpoint, run_concurrently
from skyledger.sources.tables import (
    ARCHIVE,
    HOURLY_ROLLUP,
    OBSERVATIONS,
    ROLLUP_INGESTIONS,
)
from skyledger.sources.warehouse import Table, Warehouse


def refresh_stale_dates(
    spark: SparkSession, target: str, as_of: datetime
) -> list[date]:
    """Recompute both aggregates for the dates whose readings changed, and return those dates."""
    warehouse = Warehouse(spark, target)
    stale_dates = staleness.pop_stale_dates(warehouse)
    if dates := _filter_retained_dates(warehouse, stale_dates):
        readings = filters.filter_by_dates(
            warehouse.read(OBSERVATIONS, _months(dates)), dates
        )
        run_concurrently(
            spark,
            lambda: _replace_hourly_rollup(warehouse, readings, dates, as_of),
            lambda: warehouse.upsert(
                ARCHIVE, rollups.daily_archive(readings, as_of), rollups.DAY_KEY
            ),
        )
    if stale_dates:
        warehouse.publish()
    return dates


def refresh_hourly_rollup(
    observations: DataFrame,
    target: str,
    as_of: datetime,
    dates: Collection[date] | None = None,
) -> None:
    """Rebuild the hourly rollup, or only its rows for `dates`, overwriting the existing rows."""
    warehouse = Warehouse(observations.sparkSession, target)
    if dates is not None:
        dates = _filter_retained_dates(warehouse, dates)
        _replace_hourly_rollup(
            warehouse, filters.filter_by_dates(observations, dates), dates, as_of
        )
    else:
        for table in (HOURLY_ROLLUP, ROLLUP_INGESTIONS):
            _remove_unexpired(warehouse, table)
        warehouse.append(
            HOURLY_ROLLUP,
            rollups.hourly_rollup(
                _filter_fully_retained_days(warehouse, observations), as_of
            ),
        )
    warehouse.publish()


def merge_rollup_fragments(
    fragments: DataFrame, target: str, delivery_id: str | None = None
) -> None:
    """Merge partial rollup rows with each other and with the stored rows for the same hours.

    Each `delivery_id` is applied once per date, so reruns are idempotent. If it is omitted, each
    input file is a delivery, identified by its path and a checksum of its rows. Refreshing a date
    from the readings discards its fragments, which can then be ingested again.
    """
    warehouse = Warehouse(fragments.sparkSession, target)
    keys = list(rollups.HOUR_KEY)
    columns = HOURLY_ROLLUP.schema.names
    origin = F.input_file_name() if delivery_id is None else F.lit(delivery_id)
    fragments = fragments.select(*columns, origin.alias("origin"))
    delivery_key = (
        F.concat_ws("#", "origin", checksum(*columns))
        if delivery_id is None
        else F.col("origin")
    )
    new_deliveries = checkpoint(
        fragments.groupBy("origin", "date")
        .agg(delivery_key.alias("delivery"))
        .join(warehouse.read(ROLLUP_INGESTIONS), ["delivery", "date"], "anti")
    )
    dates = [row.date for row in new_deliveries.select("date").distinct().collect()]
    if not dates:
        return
    incoming = fragments.join(
        broadcast_if_small(new_deliveries), ["origin", "date"], "semi"
    ).select(*columns)
    date_filter = F.col("date").isin(*dates)
    existing = (
        warehouse.read(HOURLY_ROLLUP, _months(dates))
        .where(date_filter)
        .join(incoming, keys, "semi")
    )
    merged = rollups.merge_rollups(incoming.unionByName(existing.select(*columns)))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.upsert(HOURLY_ROLLUP, merged, keys, date_filter),
        lambda: warehouse.append(ROLLUP_INGESTIONS, new_deliveries),
    )
    warehouse.publish()


def import_archive(history: DataFrame, target: str) -> None:
    """Import external archive rows, keeping the latest revision per city and date."""
    write_daily_archive(distinct_days(history), target)


def refresh_daily_archive(
    observations: DataFrame, target: str, as_of: datetime
) -> None:
    """Archive every day that has readings. Other days, such as expired ones, keep their rows."""
    readings = _filter_fully_retained_days(
        Warehouse(observations.sparkSession, target), observations
    )
    write_daily_archive(rollups.daily_archive(readings, as_of), target)


def write_daily_archive(daily: DataFrame, target: str) -> None:
    """Upsert one row per city and date into the archive, rewriting only affected year partitions."""
    warehouse = Warehouse(daily.sparkSession, target)
    warehouse.upsert(ARCHIVE, daily, rollups.DAY_KEY)
    warehouse.publish()


def _replace_hourly_rollup(
    warehouse: Warehouse, readings: DataFrame, dates: Collection[date], as_of: datetime
) -> None:
    for table in (HOURLY_ROLLUP, ROLLUP_INGESTIONS):
        warehouse.remove(table, F.col("date").isin(*dates), _months(dates))
    warehouse.append(HOURLY_ROLLUP, rollups.hourly_rollup(readings, as_of))


def _remove_unexpired(warehouse: Warehouse, table: Table) -> None:
    months = warehouse.partitions(table)
    if horizon := Horizon.of(warehouse):
        horizon_month = times.month_of(horizon.last_date())
        warehouse.remove(table, F.col("date") > horizon.last_date(), {horizon_month})
        months = {month for month in months if month > horizon_month}
    warehouse.drop(table, months)


def _filter_retained_dates(warehouse: Warehouse, dates: Collection[date]) -> list[date]:
    """Return the `dates` after the retention horizon."""
    horizon = Horizon.of(warehouse)
    return [day for day in dates if horizon is None or day > horizon.last_date()]


def _filter_fully_retained_days(
    warehouse: Warehouse, observations: DataFrame
) -> DataFrame:
    """Return the readings on dates after the retention horizon."""
    if horizon := Horizon.of(warehouse):
        return filters.between(
            observations, times.midnight(horizon.last_date() + times.DAY)
        )
    return observations


def _months(dates: Collection[date]) -> set[int]:
    return {times.month_of(day) for day in dates}
