"""Streaming alerts for temperature category changes and anomalies."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import times, weather
from skyledger.operators.climate import monthly_normals
from skyledger.operators.messages import parse_messages
from skyledger.operators.scans import running_totals
from skyledger.operators.skew import fits_broadcast
from skyledger.plans import per_city
from skyledger.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP, struct
from skyledger.session import cached, run_concurrently, checkpoint_to_parquet
from skyledger.sources.tables import CATEGORY_STATE
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.run import Run, Stream
from skyledger.streaming.sinks import FolderLog, make_idempotent_writer

# To limit skew, a city's messages in a batch are scanned in arrival-time buckets of this width.
ARRIVAL_BUCKET = timedelta(seconds=10)

CATEGORY_CHANGE_SCHEMA = struct(
    city=STRING,
    changed_at=TIMESTAMP,
    from_category=STRING,
    to_category=STRING,
    temperature=DOUBLE,
)

# The log also holds out-of-order messages, with a null `from_category` unless they cause a change.
_CHANGE_LOG_SCHEMA = struct(CATEGORY_CHANGE_SCHEMA, overtaken=BOOLEAN)

ANOMALY_ALERT_SCHEMA = struct(
    shard=LONG,
    msg_offset=LONG,
    city=STRING,
    timestamp=TIMESTAMP,
    temperature=DOUBLE,
    normal_temp=DOUBLE,
    departure=DOUBLE,
)


def start_category_changes(messages: DataFrame, target: str, run: Run) -> Stream:
    """Log an event whenever a city's temperature category changes.

    Messages are applied in arrival order, and only if they advance the city's event time. Each
    batch saves the latest message per city as state for later batches. This is stored in a table
    rather than in keyed streaming state, so a hot city does not bottleneck on a single task.

    Events are never retracted. A message read after a later arrival was applied might have
    produced different events if read in order; `read_out_of_order_messages` lists such messages.
    """
    event_log = FolderLog(f"{target}/events")
    warehouse = Warehouse(messages.sparkSession, target)
    is_valid = weather.is_plausible_temperature() & (
        F.col("timestamp") <= F.col("arrived_at")
    )
    # The max of this struct is the latest message, with ties broken by earliest arrival.
    message_struct = F.struct(
        "timestamp",
        F.bitwise_not(F.unix_micros("arrived_at")).alias("earliness"),
        F.bitwise_not("shard").alias("low_shard"),
        F.bitwise_not("msg_offset").alias("low_offset"),
        weather.temp_category(F.col("temperature")).alias("band"),
        "temperature",
    ).alias("lead")
    valid_df = (
        parse_messages(messages)
        .dropna(subset="city")
        .where(is_valid)
        .select("city", message_struct)
    )
    latest_message = F.max("lead").alias("lead")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate early: only the first arrival per city and timestamp can affect the result.
        deduplicated_df = batch_df.groupBy("city", "lead.timestamp").agg(latest_message)
        with cached(
            deduplicated_df.withColumn("arrival", F.bitwise_not("lead.earliness"))
        ) as df:
            state_df = (
                warehouse.read(CATEGORY_STATE)
                .join(df, "city", "semi")
                .groupBy("city")
                .agg(latest_message)
            )
            changes = _detect_category_changes(
                df.unionByName(state_df, allowMissingColumns=True)
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: event_log.write(changes, batch_id),
                lambda: per_city.update(
                    warehouse, CATEGORY_STATE, df.groupBy("city").agg(latest_message)
                ),
            )

    return run.each_batch(valid_df, make_idempotent_writer(warehouse, write_batch))


def read_category_changes(spark: SparkSession, target: str) -> DataFrame:
    """Read the temperature category changes logged so far."""
    log_df = FolderLog(f"{target}/events").read(spark, _CHANGE_LOG_SCHEMA)
    return log_df.dropna(subset="from_category").select(*CATEGORY_CHANGE_SCHEMA.names)


def read_out_of_order_messages(spark: SparkSession, target: str) -> DataFrame:
    """Read the messages processed out of order. Category changes are exact for all other cities."""
    log_df = (
        FolderLog(f"{target}/events").read(spark, _CHANGE_LOG_SCHEMA).where("overtaken")
    )
    return log_df.select(
        "batch_id", "city", F.col("changed_at").alias("timestamp"), "temperature"
    )


def _detect_category_changes(df: DataFrame) -> DataFrame:
    """Return the category changes and out-of-order messages in `df`.

    State rows from earlier batches have a null `arrival`, so they sort first and emit no events.
    """
    running_max_df = running_totals(
        df,
        keys=["city"],
        bucket=times.floor_div(F.col("arrival"), times.micros(ARRIVAL_BUCKET)),
        order=["arrival", F.desc("lead.low_shard"), F.desc("lead.low_offset")],
        totals={"lead": F.max},
    )
    current = F.col("lead")
    previous = F.col("lead_before")
    category_changed = (current["timestamp"] > previous["timestamp"]) & (
        current["band"] != previous["band"]
    )
    is_out_of_order = _arrival_priority(current) > _arrival_priority(previous)
    return running_max_df.where(
        category_changed | (is_out_of_order & previous.isNotNull())
    ).select(
        "city",
        current["timestamp"].alias("changed_at"),
        F.when(category_changed, previous["band"]).alias("from_category"),
        current["band"].alias("to_category"),
        current["temperature"].alias("temperature"),
        is_out_of_order.alias("overtaken"),
    )


def _arrival_priority(message: Column) -> Column:
    return F.struct(message["earliness"], message["low_shard"], message["low_offset"])


def start_anomaly_alerts(
    messages: DataFrame,
    archive: DataFrame,
    target: str,
    run: Run,
    threshold_degrees: float = 6,
) -> Stream:
    """Append an alert for each message at least `threshold_degrees` from its city's monthly normal.

    Normals are computed once per query start and checkpointed to Parquet for reuse across batches.
    """
    normals = checkpoint_to_parquet(monthly_normals(archive), "normals")
    join_keys = ["city", "month_of_year"]
    month_of_year = F.month(times.utc_date("timestamp"))
    parsed_df = parse_messages(messages).withColumn("month_of_year", month_of_year)
    if fits_broadcast(normals):
        joined_df = parsed_df.join(F.broadcast(normals), join_keys)
    else:
        joined_df = parsed_df.withColumn("part", run.message_part()).join(
            normals.withColumn("part", run.every_part()), [*join_keys, "part"]
        )
    departure = F.col("temperature") - F.col("normal_temp")
    alerts = joined_df.withColumn("departure", departure).where(
        F.abs(departure) >= threshold_degrees
    )
    return run.append(alerts.select(*ANOMALY_ALERT_SCHEMA.names), target)


def read_anomaly_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Read the anomaly alerts written so far."""
    return spark.read.schema(ANOMALY_ALERT_SCHEMA).parquet(target)
