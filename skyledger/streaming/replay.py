"""Replay a feed's files as a stream in row arrival order.

Spark reads a bounded number of files per batch, oldest first. New source rows are therefore
range-partitioned by arrival, one file per range, and the files get modification times in that order.
Chunk metadata is written before the files are published, so an interrupted replay can resume.
"""

import json
import math
import time
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import configure
from skyledger.sources import inputs, tables
from skyledger.sources.files import Folder
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.sources import ARRIVAL_ORDER, ROWS_PER_CORE

_CHUNK_METADATA_GLOB = "note-*.json"


@dataclass(frozen=True)
class _ReplayChunk:
    """Metadata for one incremental read, whose range-partitioned files are staged in `ranges`."""

    number: int = 0
    source_files: list[str] = field(default_factory=list)
    source_version: int = 0
    ranges: str = ""
    files_per_batch: int = 1
    last_second: int = 0


def replay_in_order(
    spark: SparkSession, source: str, name: str, folder: str, min_batches: int = 2
) -> DataFrame:
    """Stream the feed `name`, of any size, in arrival order, using `folder` for staging.

    Watermarked jobs need this when the source files are unordered. Each call adds the files, or
    published warehouse loads, that are new since the last call with this `folder`. Call it only
    while the stream is stopped.
    """
    replay = Folder(configure(spark), f"{folder}/{name}")
    latest_metadata_file = replay.last_name(_CHUNK_METADATA_GLOB)
    chunk = (
        _ReplayChunk(**json.loads(replay.read(latest_metadata_file)))
        if latest_metadata_file
        else _ReplayChunk()
    )
    if chunk.number:
        _publish_chunk(spark, replay, chunk)

    backlog, source_metadata = _read_backlog(spark, source, name, replay, chunk)
    if backlog.inputFiles():
        files_per_batch = (
            chunk.files_per_batch
            if chunk.number
            else spark.sparkContext.defaultParallelism
        )
        num_files = max(
            min_batches * files_per_batch, math.ceil(backlog.count() / ROWS_PER_CORE)
        )
        chunk = _ReplayChunk(
            number=chunk.number + 1,
            ranges=replay.draft_name(),
            files_per_batch=files_per_batch,
            last_second=max(int(time.time()), chunk.last_second + num_files),
            **source_metadata,
        )
        partitioned_df = backlog.repartitionByRange(num_files, *ARRIVAL_ORDER[name])
        partitioned_df.write.parquet(f"{replay.path}/{chunk.ranges}")
        replay.create(
            _CHUNK_METADATA_GLOB.replace("*", f"{chunk.number:010d}"),
            json.dumps(asdict(chunk)),
        )
        _publish_chunk(spark, replay, chunk)

    reader = spark.readStream.schema(inputs.SCHEMAS[name])
    return reader.options(maxFilesPerTrigger=chunk.files_per_batch).parquet(
        f"{replay.path}/rows-*"
    )


def _read_backlog(
    spark: SparkSession, source: str, name: str, replay: Folder, done: _ReplayChunk
) -> tuple[DataFrame, dict]:
    """Return the rows not yet in any chunk, and the source metadata to record in the next one."""
    if name in tables.TABLES_BY_NAME and inputs.is_warehouse(spark, source):
        warehouse = Warehouse(spark, source)
        df = warehouse.appended_since(tables.TABLES_BY_NAME[name], done.source_version)
        return df, {"source_version": warehouse.version}
    df = inputs.read_input(spark, source, name)
    files = set(df.inputFiles())
    if done.number:
        metadata_df = spark.read.schema("source_files array<string>").json(
            f"{replay.path}/{_CHUNK_METADATA_GLOB}"
        )
        files -= {
            row[0] for row in metadata_df.select(F.explode("source_files")).collect()
        }
        df = spark.read.schema(df.schema).parquet(*map(unquote, files))
    return df, {"source_files": sorted(files)}


def _publish_chunk(
    spark: SparkSession, replay: Folder, instalment: _ReplayChunk
) -> None:
    """Publish a chunk's files with ordered modification times, skipping any already published."""
    staging_dir = Folder(spark, f"{replay.path}/{instalment.ranges}")
    # Sort numerically: Spark pads part numbers to five digits, so 100000 sorts before 99999 as text.
    file_names = sorted(
        staging_dir.names("part-*"), key=lambda name: int(name.split("-")[1])
    )
    if file_names and staging_dir.date_in_order(file_names, instalment.last_second):
        replay.publish(instalment.ranges, f"rows-{instalment.number}")
        return

    # This file system fixes modification times on write, to the second, so rewrite each batch.
    for start in range(0, len(file_names), instalment.files_per_batch):
        batch_files = file_names[start : start + instalment.files_per_batch]
        batch_dir = f"rows-{instalment.number}-{start}"
        if not replay.has(batch_dir):
            df = spark.read.parquet(
                *[f"{staging_dir.path}/{name}" for name in batch_files]
            )
            file_index = (
                F.array_position(F.lit(batch_files), F.col("_metadata.file_name")).cast(
                    "int"
                )
                - 1
            )
            with replay.drafting(batch_dir) as staging_path:
                df.repartitionById(len(batch_files), file_index).write.parquet(
                    staging_path
                )
            time.sleep(1)
