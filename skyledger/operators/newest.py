"""Deduplicate rows by key, with deterministic tie-breaking that is independent of row order."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.skew import is_hot_key_sampled, bloom_prefilter
from skyledger.schemas import ARCHIVED_DAY, OBSERVATION, READING_KEY


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key sorted by `order_by`, numbered from 1 in `position`.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles at most
    `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", row_number).where(F.col("position") <= n)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key."""
    return top_n_per_key(df, keys, [F.desc(name) for name in order_by], 1).drop(
        "position"
    )


def get_latest_readings(
    observations: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest reading per key, by timestamp, then ingestion time, then other columns.

    The result has the keys and `columns`, or all columns by default. Rows are prefiltered on each
    key's maximum timestamp, so few older rows need sorting.
    """
    if "timestamp" not in keys:
        max_timestamps = observations.groupBy(*keys).agg(
            F.max("timestamp").alias("timestamp")
        )
        observations = bloom_prefilter(observations, max_timestamps)
    return _select_latest_rows(
        observations, OBSERVATION, keys, ("timestamp", "ingested_at"), columns
    )


def distinct_readings(
    observations: DataFrame,
    columns: Sequence[str] | None = None,
    dealt_by: Sequence[str] = READING_KEY,
) -> DataFrame:
    """Keep the last ingested row per place and timestamp, so corrections take precedence.

    Most readings have no duplicates, so rows are sorted only after the shuffle, where Spark sizes
    the tasks. Only hot keys with too many duplicates for one task are deduplicated beforehand.
    The partition columns `dealt_by` must be functionally dependent on the reading key. A downstream
    window partitioned by them needs no further shuffle.
    """
    output_cols = OBSERVATION.names if columns is None else [*READING_KEY, *columns]
    order_by = get_tie_break_columns(
        OBSERVATION, READING_KEY, ["ingested_at"], output_cols
    )
    is_hot_key = is_hot_key_sampled(observations, READING_KEY)
    hot_deduped = max_row_per_key(observations.where(is_hot_key), READING_KEY, order_by)
    repartitioned = (
        observations.where(~is_hot_key).unionByName(hot_deduped).repartition(*dealt_by)
    )
    keys = list(dict.fromkeys([*dealt_by, *READING_KEY]))
    return max_row_per_key(repartitioned, keys, order_by).select(*output_cols)


def deduplicate_with_counts(
    observations: DataFrame,
    repartition_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    dealt_by: Sequence[str] = READING_KEY,
) -> DataFrame:
    """Deduplicate like `distinct_readings`, adding each key's input row count as `copies`.

    `repartition_fn` may repartition by the columns `dealt_by`, which must include the reading key
    and be functionally dependent on it. Rows are then sorted by those columns without another
    shuffle. Hot keys with too many duplicates for one task are pre-aggregated.
    """
    order_by = get_tie_break_columns(
        OBSERVATION, READING_KEY, ["ingested_at"], OBSERVATION.names
    )
    is_hot_key = is_hot_key_sampled(observations, READING_KEY)
    hot_deduped = (
        observations.where(is_hot_key)
        .groupBy(*READING_KEY)
        .agg(F.max(F.struct(*order_by)).alias("winner"), F.count("*").alias("copies"))
        .select(*READING_KEY, "winner.*", "copies")
    )
    non_hot = observations.where(~is_hot_key).select(
        *READING_KEY, *order_by, F.lit(1).alias("copies")
    )
    rank_window = Window.partitionBy(*dealt_by).orderBy(*map(F.desc, order_by))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "position": F.row_number().over(rank_window),
        "copies": F.sum("copies").over(full_window),
    }
    ranked = repartition_fn(non_hot.unionByName(hot_deduped)).withColumns(window_cols)
    return ranked.where(F.col("position") == 1).drop("position")


def distinct_days(
    archive: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest archived revision for each city and date."""
    return _select_latest_rows(
        archive, ARCHIVED_DAY, ("city", "date"), ("updated_at",), columns
    )


def get_tie_break_columns(
    schema: StructType,
    keys: Sequence[str],
    recency_cols: Sequence[str],
    output_cols: Sequence[str],
) -> list[str]:
    """Return the columns that rank rows within a key: `recency_cols`, then others in schema order.

    The list stops at the last output column. Rows still tied at that point are identical in all
    `output_cols`, so later columns don't need to be read.
    """
    other_cols = [name for name in schema.names if name not in (*keys, *recency_cols)]
    while other_cols and other_cols[-1] not in output_cols:
        other_cols.pop()
    return [name for name in recency_cols if name not in keys] + other_cols


def _select_latest_rows(
    df: DataFrame,
    schema: StructType,
    keys: Sequence[str],
    recency_cols: Sequence[str],
    columns: Sequence[str] | None,
) -> DataFrame:
    output_cols = schema.names if columns is None else [*keys, *columns]
    return max_row_per_key(
        df, keys, get_tie_break_columns(schema, keys, recency_cols, output_cols)
    ).select(*output_cols)
