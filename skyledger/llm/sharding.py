"""Build contiguous, size-balanced shards from global prefix sums, using only DataFrame operations.

Rows are range-partitioned by sort key. The partition totals give each partition its starting
offset, and a running sum within the partition gives each row's offset. The full byte range is then
split into equal intervals. No step sorts the whole table in one task, and only one row per
partition or per shard is ever collected or broadcast.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import checkpoint_to_parquet

_OUTPUT_COLUMNS = ("shard", "slot", "byte_offset")


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    order_by: Sequence[str] = ("doc_id",),
    group: Column | None = None,
) -> DataFrame:
    """Add `shard`, plus each row's `slot` (zero-based index) and `byte_offset` within its shard.

    Shards are contiguous ranges of the rows ordered by `group`, then `order_by`. Each row is
    assigned to the shard containing its byte midpoint, so no shard's size differs from the mean by
    more than the largest row. A `group` no larger than that row is never split, since keeping it
    together preserves this bound; a larger group may span shards.

    All columns of `df` are shuffled, so drop the text first unless it is needed. Existing columns
    with the output names are replaced. A null or negative `size` counts as 0, null keys sort first,
    and tied or duplicate rows get consecutive slots. With few rows, some shards stay empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    helper_cols = {
        "size": F.greatest(size.cast("long"), F.lit(0)),
        "group": F.lit(0) if group is None else group,
        "order": F.struct(*order_by),
        "serial": F.monotonically_increasing_id(),
    }
    # Give the input columns positional aliases so they cannot collide with internal column names.
    sized_df = df.select(
        "*", *[col.alias(name) for name, col in helper_cols.items()]
    ).drop(*_OUTPUT_COLUMNS)
    input_cols = sized_df.columns[: -len(helper_cols)]
    aliases = [f"_{i}" for i in range(len(input_cols))]
    sized_df = sized_df.toDF(*aliases, *helper_cols)
    offsets_df = _with_prefix_sums(checkpoint_to_parquet(sized_df, "sizes"))
    total_bytes, max_row_size = offsets_df.agg(F.sum("size"), F.max("size")).first()
    shard = _shard_by_midpoint(num_shards, total_bytes or 0)

    boundary_groups = _find_boundary_groups(
        offsets_df.withColumn("shard", shard), max_row_size or 0
    )
    group_shards = boundary_groups.select(
        F.struct("group").alias("key"), shard.alias("group_shard")
    )
    sharded_df = offsets_df.join(
        F.broadcast(group_shards), F.struct("group") == F.col("key"), "left"
    ).select(
        *aliases, "position", "offset", F.coalesce("group_shard", shard).alias("shard")
    )
    shard_starts = sharded_df.groupBy("shard").agg(
        F.min("position").alias("first_position"), F.min("offset").alias("first_offset")
    )
    relative_cols = [
        F.col(name) - F.col(f"first_{name}") for name in ("position", "offset")
    ]
    result_df = sharded_df.join(F.broadcast(shard_starts), "shard").select(
        *aliases, "shard", *relative_cols
    )
    return result_df.toDF(*input_cols, *_OUTPUT_COLUMNS)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows with `shard` and `slot` to a new directory as Parquet, partitioned by `shard`.

    A shard may span several files, so no single task has to write all of it. Reading the files in
    part-number order returns the shard's rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _with_prefix_sums(sized_df: DataFrame) -> DataFrame:
    """Add the number of rows (`position`) and bytes (`offset`) before each row in global order."""
    sort_cols = ["group", "order", "serial"]
    # Range boundaries are sampled, so checkpoint the partition assignment before aggregating on it.
    partitioned_df = sized_df.repartitionByRange(*sort_cols).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned_df = checkpoint_to_parquet(partitioned_df, "ranges")

    totals = partitioned_df.groupBy("range").agg(F.count("*"), F.sum("size")).collect()
    rows_before = _range_offset({range_id: count for range_id, count, _ in totals})
    bytes_before = _range_offset({range_id: size for range_id, _, size in totals})

    window = Window.partitionBy("range").orderBy(*sort_cols)
    running_size = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sums = {
        "position": rows_before + F.row_number().over(window) - 1,
        "offset": bytes_before + running_size - F.col("size"),
    }
    return checkpoint_to_parquet(
        partitioned_df.withColumns(prefix_sums).drop("order", "serial", "range"),
        "offsets",
    )


def _range_offset(totals: dict[int, int]) -> Column:
    """Return, for each row, the sum of `totals` over all preceding range partitions."""
    preceding_totals = (
        totals.get(range_id, 0) for range_id in range(max(totals, default=0))
    )
    offsets_csv = ",".join(map(str, itertools.accumulate(preceding_totals, initial=0)))
    # Use a single string literal, since a list would cost one JVM call per element.
    return F.split(F.lit(offsets_csv), ",").cast("array<long>")[F.col("range")]


def _shard_by_midpoint(num_shards: int, total_bytes: int) -> Column:
    """Return the shard containing the midpoint of `size` bytes at `offset`, in exact arithmetic."""
    twice_midpoint = (2 * F.col("offset") + F.col("size")).cast("decimal(20, 0)")
    shard = F.call_function(
        "div", twice_midpoint * num_shards, F.lit(max(2 * total_bytes, 1))
    )
    return F.least(shard, F.lit(num_shards - 1)).cast("int")


def _find_boundary_groups(sharded_df: DataFrame, max_row_size: int) -> DataFrame:
    """Find the small groups that span a shard boundary. There are fewer of them than shards."""
    return (
        sharded_df.groupBy("group")
        .agg(
            F.min("offset").alias("offset"),
            F.sum("size").alias("size"),
            (F.min("shard") < F.max("shard")).alias("is_cut"),
        )
        .where(F.col("is_cut") & (F.col("size") <= max_row_size))
    )
