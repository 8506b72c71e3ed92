"""Poll the provider, land the raw responses and retry failed polls."""

import time
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.operators import payloads
from skyledger.operators.newest import max_row_per_key
from skyledger.plans import ingest
from skyledger.sources.provider import (
    POLL_KEY,
    Provider,
    poll_requests,
    scheduled_polls,
)
from skyledger.sources.tables import RESPONSES, RUN_VERDICTS
from skyledger.sources.warehouse import Warehouse

MAX_RETRIES = 3


def fetch_payloads(
    locations: DataFrame,
    provider: Provider,
    runs: Sequence[datetime],
    target: str,
    retries: int = MAX_RETRIES,
) -> DataFrame:
    """Attempt each outstanding poll in `runs` once, then land and return the responses.

    For a new run, every location is polled. For a run that has already landed, only polls
    without a usable response are retried, up to `retries` times each.

    Every request produces exactly one row, with an `outcome` of 'ok', 'http_error',
    'transport_error' or 'no_reply'. Only 'ok' rows keep their payload, which is not validated.
    """
    store = Warehouse(locations.sparkSession, target)
    months = {times.month_of(times.utc(run)) for run in runs}
    polls = scheduled_polls(locations, runs)
    if store.folders(RESPONSES, months):
        existing = store.read(RESPONSES, months).where(
            F.col("run_at").isin(*map(times.utc, runs))
        )
        retryable = _get_latest_attempts(existing).where(F.col("attempt") <= retries)
        failed = payloads.decode_responses(retryable).where(~payloads.is_usable())
        retry_polls = failed.select(*POLL_KEY, (F.col("attempt") + 1).alias("attempt"))
        polls = polls.join(
            existing.select("run_at").distinct(), "run_at", "anti"
        ).unionByName(retry_polls)
    responses = provider.answer(poll_requests(polls))

    no_response = F.when(F.col("fetched_at").isNull(), "no_reply")
    outcome = F.coalesce(no_response, payloads.request_failure_reason(), F.lit("ok"))
    cleaned_columns = {
        "outcome": outcome,
        "payload": F.when(outcome == "ok", F.col("payload")),
        # Redact the API key: it is part of the URL, which error messages may include.
        "error": F.regexp_replace("error", r"(appid=)[^&\s]+", "$1***"),
    }
    landed = store.append(RESPONSES, responses.withColumns(cleaned_columns))
    store.publish()
    return landed


def poll_and_load(
    locations: DataFrame,
    provider: Provider,
    runs: Sequence[datetime],
    target: str,
    retries: int = MAX_RETRIES,
    pause: timedelta | None = None,
) -> DataFrame:
    """Fetch `runs`, retry failed polls, load each reading once and return their `poll_outcomes`.

    If a `pause` between attempts is set, responses received so far are loaded before waiting.
    After an interruption, a rerun resumes each poll from its last recorded attempt.
    """
    spark = locations.sparkSession

    def load_and_get_outcomes() -> DataFrame:
        ingest.load_runs(Warehouse(spark, target).read(RESPONSES), target, runs)
        return poll_outcomes(spark, target).where(
            F.col("run_at").isin(*map(times.utc, runs))
        )

    for attempt in range(1 + retries):
        if attempt and pause:
            failed = load_and_get_outcomes().where(F.col("status") == "failed")
            if failed.where(F.col("attempts") <= retries).isEmpty():
                break
            time.sleep(pause.total_seconds())
        fetch_payloads(locations, provider, runs, target, retries)
    return load_and_get_outcomes()


def poll_outcomes(spark: SparkSession, target: str) -> DataFrame:
    """Return `attempts` and `status` per landed poll, plus timestamps and temperature if stored.

    The status is 'stored', 'blocked' (along with its batch), 'failed' or 'pending' (not yet loaded).
    """
    store = Warehouse(spark, target)
    latest_attempts = payloads.decode_responses(
        _get_latest_attempts(store.read(RESPONSES))
    )
    validation_results = store.read(RUN_VERDICTS).select(
        *ingest.RUN_BATCH_KEY, F.col("status").alias("verdict")
    )
    is_usable = payloads.is_usable()
    batch_status = F.col("verdict")
    is_stored = is_usable & (batch_status == "passed")
    status = (
        F.when(is_stored, "stored")
        .when(~is_usable, "failed")
        .when(batch_status == "blocked", "blocked")
    )
    return latest_attempts.join(
        validation_results, list(ingest.RUN_BATCH_KEY), "left"
    ).select(
        *POLL_KEY,
        F.col("attempt").alias("attempts"),
        status.otherwise("pending").alias("status"),
        *[
            F.when(is_stored, F.col(name)).alias(name)
            for name in ("timestamp", "temperature")
        ],
        F.when(is_stored, ingest.load_time()).alias("ingested_at"),
    )


def _get_latest_attempts(responses: DataFrame) -> DataFrame:
    return max_row_per_key(responses, POLL_KEY, ["attempt"])
