"""Weather provider clients that make live HTTP requests or replay recorded responses."""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.operators.audits import get_valid_locations
from skyledger.operators.newest import top_n_per_key
from skyledger.schemas import INT, PLACE_KEY, STRING, TIMESTAMP, struct
from skyledger.session import checkpoint

POLL_KEY = ("run_at", *PLACE_KEY)

_RESPONSE_ORDER = ("fetched_at", "response_id")

# Retryable outcomes: no response, rate limiting and transient server errors.
_TRANSIENT_STATUSES = (None, 429, 500, 502, 503, 504)

_RESPONSE_FIELDS = {
    "fetched_at": TIMESTAMP,
    "http_status": INT,
    "error": STRING,
    "payload": STRING,
}


def location_query(city: Column, country: Column) -> Column:
    """Build the provider's `city,country` query value for a location."""
    return F.concat(city, F.lit(","), country)


def scheduled_polls(locations: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Return one poll per valid location and scheduled run, with `attempt` set to 1."""
    schedule = F.array(*map(times.instant, runs)).cast("array<timestamp>")
    run_at = F.explode(F.array_distinct(schedule)).alias("run_at")
    return get_valid_locations(locations).select(
        run_at, *PLACE_KEY, F.lit(1).alias("attempt")
    )


def poll_requests(
    polls: DataFrame, units: str = "metric", lang: str = "ru", timeout_seconds: int = 10
) -> DataFrame:
    """Build the request parameters for each poll attempt."""
    return polls.select(
        *POLL_KEY,
        "attempt",
        location_query(F.col("city"), F.col("country")).alias("request_key"),
        F.lit(units).alias("units"),
        F.lit(lang).alias("lang"),
        F.lit(timeout_seconds).alias("timeout_seconds"),
    )


class Provider(Protocol):
    """Interface for fetching responses to poll requests."""

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add `response_id`, `fetched_at`, `http_status`, `error` and `payload` to each request."""


@dataclass(frozen=True)
class RecordedProvider:
    """Replays recorded responses. Unmatched requests get null response columns.

    By default each poll gets its latest response. If `turns` is set, up to that many responses
    are replayed in order, one per attempt, and any further attempts reuse the last of them.
    """

    responses: DataFrame
    turns: int | None = None

    def runs(self) -> list[datetime]:
        """Return the distinct recorded run timestamps in ascending order."""
        run_rows = self.responses.select(F.unix_micros("run_at")).distinct().collect()
        return sorted(times.from_micros(row[0]) for row in run_rows)

    def answer(self, requests: DataFrame) -> DataFrame:
        order = [
            F.asc(name) if self.turns else F.desc(name) for name in _RESPONSE_ORDER
        ]
        responses = self.responses.select(*POLL_KEY, "response_id", *_RESPONSE_FIELDS)
        poll_window = Window.partitionBy(*POLL_KEY).orderBy("position")
        responses = top_n_per_key(responses, POLL_KEY, order, self.turns or 1).select(
            F.struct(*POLL_KEY).alias("poll"),
            "position",
            F.lead("position").over(poll_window).isNull().alias("is_last"),
            "response_id",
            *_RESPONSE_FIELDS,
        )
        attempt = F.col("attempt")
        position = F.col("position")
        matches_attempt = (attempt == position) | (
            F.col("is_last") & (attempt > position)
        )
        key_conditions = [F.col(name) == F.col("poll")[name] for name in POLL_KEY]
        joined_df = requests.join(responses, [*key_conditions, matches_attempt], "left")
        return joined_df.drop("poll", "position", "is_last")


@dataclass(frozen=True)
class LiveProvider:
    """Calls the provider over HTTP from the executors.

    Concurrency is capped at `tasks * threads` requests, so tune these to stay within a rate
    limit; the default is one task per core. Transient failures are retried after each backoff
    delay in `pauses`, in seconds. `open_url` takes a URL and a timeout, like
    `urllib.request.urlopen`.
    """

    url: str
    access_key: str = field(repr=False)
    tasks: int | None = None
    threads: int = 8
    pauses: Sequence[float] = (1, 4)
    open_url: Callable = urllib.request.urlopen

    def answer(self, requests: DataFrame) -> DataFrame:
        num_tasks = self.tasks or requests.sparkSession.sparkContext.defaultParallelism
        partitioned_df = requests.repartition(num_tasks, *POLL_KEY)
        responses = partitioned_df.mapInPandas(
            self._caller(), struct(requests.schema, **_RESPONSE_FIELDS)
        )
        # Checkpoint immediately so that downstream recomputation cannot repeat the HTTP calls.
        return checkpoint(
            responses.withColumn("response_id", F.xxhash64(*POLL_KEY, "attempt"))
        )

    def _caller(self) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        """Build the `mapInPandas` function as a closure so workers do not need this package."""
        url = self.url
        api_key = self.access_key
        threads = self.threads
        open_url = self.open_url
        retry_delays = self.pauses

        def redact_api_key(text: str) -> str:
            for key_variant in filter(
                None, (api_key, urllib.parse.quote_plus(api_key))
            ):
                text = text.replace(key_variant, "***")
            return text

        def http_get(request) -> tuple[int, str]:
            query = urllib.parse.urlencode(
                {"q": request.request_key, "units": request.units, "lang": request.lang}
                | {"appid": api_key}
            )
            try:
                response = open_url(f"{url}?{query}", timeout=request.timeout_seconds)
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode(errors="replace")

        def try_fetch(request) -> tuple[int | None, str | None, str | None]:
            try:
                status, body = http_get(request)
            except Exception as exc:
                # Record any error as this location's result so it does not fail other requests.
                return None, redact_api_key(f"{type(exc).__name__}: {exc}"), None
            return status, None, redact_api_key(body)

        def fetch_with_retries(request) -> tuple:
            status, error, body = try_fetch(request)
            for delay in retry_delays:
                if status not in _TRANSIENT_STATUSES:
                    break
                time.sleep(delay)
                status, error, body = try_fetch(request)
            return datetime.now(UTC), status, error, body

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            with ThreadPoolExecutor(threads) as pool:
                for batch in batches:
                    responses = list(pool.map(fetch_with_retries, batch.itertuples()))
                    yield batch.join(
                        pd.DataFrame(responses, batch.index, list(_RESPONSE_FIELDS))
                    )

        return fetch_partition
