"""The staging model: the full row of each city's latest reading since the start of yesterday."""

from datetime import datetime

from pyspark.sql import DataFrame

from skyledger.functions import times
from skyledger.operators import filters
from skyledger.operators.newest import get_latest_readings, get_tie_break_columns
from skyledger.schemas import OBSERVATION

STAGED_TIME = "observation_time"


def select_staging_columns(observations: DataFrame) -> DataFrame:
    """Select the 19 stored columns, renaming `timestamp` to its staging name."""
    return observations.select(*OBSERVATION.names).withColumnRenamed(
        "timestamp", STAGED_TIME
    )


def latest_per_city(observations: DataFrame, as_of: datetime) -> DataFrame:
    """Build the staging model as a DataFrame, keeping implausible values for data quality tests."""
    return select_staging_columns(
        get_latest_readings(
            filters.filter_since_yesterday(observations, as_of), ["city"]
        )
    )


def latest_per_city_sql(
    table: str, as_of: datetime | str | None, partitioned_by_month: bool = False
) -> str:
    """Build the staging model as Spark SQL, since catalog views can only be defined in SQL.

    `as_of` is a datetime or an SQL timestamp expression, and defaults to query time.
    Set `partitioned_by_month` to prune earlier month partitions of `table`.
    """
    if isinstance(as_of, datetime):
        as_of = f"TIMESTAMP '{times.utc(as_of).isoformat()}'"
    as_of_expr = as_of or "current_timestamp()"
    start_epoch_day = f"(unix_seconds({as_of_expr}) DIV 86400 - 1)"
    start_date = f"date_from_unix_date(int({start_epoch_day}))"
    partition_filter = (
        f"AND month >= year({start_date}) * 100 + month({start_date})"
        if partitioned_by_month
        else ""
    )
    columns = [f"`{name}`" for name in OBSERVATION.names]
    columns[OBSERVATION.names.index("timestamp")] += f" AS {STAGED_TIME}"
    order_cols = get_tie_break_columns(
        OBSERVATION, ["city"], ["timestamp", "ingested_at"], OBSERVATION.names
    )
    order_by = ", ".join(f"`{name}` DESC" for name in order_cols)
    return f"""
        SELECT {", ".join(columns)}
        FROM (
            SELECT *, row_number() OVER (PARTITION BY city ORDER BY {order_by}) AS recency
            FROM {table}
            WHERE `timestamp` >= timestamp_seconds({start_epoch_day} * 86400) {partition_filter}
        )
        WHERE recency = 1
    """
