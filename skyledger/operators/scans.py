"""Skew-resistant ordered scans that avoid processing an entire key in one task.

Rows are scanned within buckets, and only per-bucket summaries are combined across buckets.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions import times


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    totals: Mapping[str, Callable[[str], Column]],
    wanted: Column | None = None,
) -> DataFrame:
    """Add `<column>_before`: each column in `totals` aggregated over the key's preceding rows.

    `totals` maps a column to `F.sum`, `F.min` or `F.max`. `bucket` must be non-decreasing in
    `order`. Each bucket is scanned independently, starting from a seed row that holds the aggregate
    of all preceding buckets. `wanted` filters the output only; all rows contribute to the totals.
    """
    wanted = F.lit(True) if wanted is None else wanted
    df = df.withColumns({"_bucket": bucket, "_wanted": wanted})
    prior_buckets = _preceding_frame(Window.partitionBy(*keys).orderBy("_bucket"))
    seed_rows = (
        df.groupBy(*keys, "_bucket")
        .agg(
            *[
                agg_fn(name).alias(name)
                for name, agg_fn in {**totals, "_wanted": F.max}.items()
            ]
        )
        .withColumns(
            {name: agg_fn(name).over(prior_buckets) for name, agg_fn in totals.items()}
        )
        .where("_wanted")
    )
    prior_rows = _preceding_frame(
        Window.partitionBy(*keys, "_bucket").orderBy("_given", *order)
    )
    return (
        df.withColumn("_given", F.lit(True))
        .unionByName(
            seed_rows.withColumn("_given", F.lit(False)), allowMissingColumns=True
        )
        .withColumns(
            {
                f"{name}_before": agg_fn(name).over(prior_rows)
                for name, agg_fn in totals.items()
            }
        )
        .where(F.col("_given") & F.col("_wanted"))
        .drop("_bucket", "_given", "_wanted")
    )


def find_consecutive_runs(
    readings: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    state: Column,
    wanted: Column,
    max_gap: timedelta | None = None,
    peaks: Sequence[str] = (),
) -> DataFrame:
    """Find maximal runs of consecutive readings with the same `state`, at most `max_gap` apart.

    Each run has the keys, `state`, `started_at`, `ended_at`, `readings` and the maximum of each
    column in `peaks`. `wanted` is a predicate on those columns that selects the runs to return.
    Timestamps must be unique within a key, and `bucket` must be non-decreasing in timestamp order.

    This is a two-phase gaps-and-islands scan. Run segments are found within each bucket, then
    merged. Only a bucket's first and last segments can cross its boundaries, so the cross-bucket
    merge processes at most two rows per bucket.
    """

    def continues_run(previous_end: str, start: str, window: WindowSpec) -> Column:
        same_run = F.lag("state").over(window) == F.col("state")
        if max_gap is not None:
            gap = F.unix_micros(start) - F.unix_micros(F.lag(previous_end).over(window))
            same_run &= gap <= times.micros(max_gap)
        return F.coalesce(same_run, F.lit(False))

    max_aggs = [F.max(name).alias(name) for name in peaks]
    bucket_window = Window.partitionBy(*keys, "bucket").orderBy("timestamp")
    cumulative = _cumulative_frame(bucket_window)
    is_start = F.col("opens")
    row_num = F.col("number")
    # Accumulate each segment's aggregates on its last row, so no task needs a table of all segments.
    segments = (
        readings.withColumns({"state": state, "bucket": bucket})
        .withColumns(
            {
                "opens": ~continues_run("timestamp", "timestamp", bucket_window),
                "closes_bucket": F.lead("timestamp").over(bucket_window).isNull(),
                "number": F.row_number().over(bucket_window),
            }
        )
        .withColumns(
            {
                "piece": F.count_if(is_start).over(cumulative),
                "closes": F.lead(is_start, default=True).over(bucket_window),
                "started_at": F.max(F.when(is_start, F.col("timestamp"))).over(
                    cumulative
                ),
                "ended_at": F.col("timestamp"),
                "readings": row_num
                - F.max(F.when(is_start, row_num)).over(cumulative)
                + 1,
            }
        )
        .withColumns(
            {
                name: F.max(F.struct("piece", name)).over(cumulative)[name]
                for name in peaks
            }
        )
        .where("closes")
    )

    # Boundary segments share the null `lane` partition so they can be merged. Interior segments
    # are complete runs and stay partitioned by bucket.
    is_first_segment = F.col("piece") == 1
    is_boundary = is_first_segment | F.col("closes_bucket")
    merge_window = Window.partitionBy(*keys, "lane").orderBy("started_at")
    runs = (
        segments.where(is_boundary | wanted)
        .withColumn("lane", F.when(~is_boundary, F.col("bucket")))
        .withColumn(
            "opens",
            ~(is_first_segment & continues_run("ended_at", "started_at", merge_window)),
        )
        .withColumn("run", F.count_if("opens").over(_cumulative_frame(merge_window)))
        .groupBy(*keys, "lane", "run", "state")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
            *max_aggs,
        )
    )
    return runs.where(wanted).drop("lane", "run")


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
