"""Parse the provider's API responses into flat, typed readings."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import strict_json, times, weather
from skyledger.functions.columns import with_pushdown_barrier
from skyledger.operators.newest import max_row_per_key
from skyledger.schemas import PAYLOAD, PLACE_KEY, READING, RESPONSE

MIN_HTTP_ERROR_STATUS = 400

_TIME_FIELD_PATHS = {
    "timestamp": "dt",
    "sunrise": "sys.sunrise",
    "sunset": "sys.sunset",
}


def request_failure_reason() -> Column:
    """Return 'transport_error' for a null status, 'http_error' for an error status, else null."""
    status = F.col("http_status")
    return F.when(status.isNull(), "transport_error").when(
        status >= MIN_HTTP_ERROR_STATUS, "http_error"
    )


def primary_condition(conditions: Column, field: str) -> Column:
    """Extract a string field from the first condition, or null if it is missing or not a string."""
    return strict_json.json_string(
        F.try_variant_get(F.get(conditions, 0), f"$.{field}", "variant")
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed reading columns, `rain_mm`, `snow_mm` and `reason` to every response.

    `reason` is null for a valid response and otherwise names the first validation failure. City
    and country come from the request, not the payload. Each valid body is parsed once.
    """
    body = F.col("body")
    required_fields = {
        "latitude": body["coord"]["lat"],
        "longitude": body["coord"]["lon"],
        "temperature": body["main"]["temp"],
        "feels_like": body["main"]["feels_like"],
        "humidity": body["main"]["humidity"],
        "pressure": body["main"]["pressure"],
        "wind_speed": body["wind"]["speed"],
        "clouds": body["clouds"]["all"],
        "weather_description": F.col("description"),
        "icon": F.col("icon_code"),
        "timezone": body["timezone"],
    }
    timestamps = {
        name: times.from_epoch(F.col(f"body.{path}"))
        for name, path in _TIME_FIELD_PATHS.items()
    }
    # An integer that overflows on parsing is an out-of-range value, not a type error.
    epoch_seconds = [
        F.coalesce(
            f"body.{path}",
            F.when(strict_json.is_integer_at(F.col("payload"), path), -1),
        )
        for path in _TIME_FIELD_PATHS.values()
    ]
    reason = (
        request_failure_reason()
        .when(body.isNull(), "bad_json")
        .when(F.array_size(body["weather"]) == 0, "no_condition")
        .when(_any_null(*required_fields.values(), *epoch_seconds), "bad_field")
        .when(_any_null(*timestamps.values()), "bad_time")
    )
    fields = with_pushdown_barrier(
        **required_fields,
        **timestamps,
        wind_direction=F.coalesce(body["wind"]["deg"], F.lit(0)),
        data_source=F.lit(weather.DEFAULT_SOURCE),
        rain_mm=F.coalesce(body["rain"]["1h"], F.lit(0.0)),
        snow_mm=F.coalesce(body["snow"]["1h"], F.lit(0.0)),
        reason=reason,
    )
    return (
        strict_json.with_json(responses, "body", _successful_payload(), PAYLOAD)
        .withColumns(
            {
                "description": primary_condition(body["weather"], "description"),
                "icon_code": primary_condition(body["weather"], "icon"),
            }
        )
        .select(*responses.columns, fields)
    )


def is_usable() -> Column:
    """Return whether a decoded response contains a valid reading."""
    return F.col("reason").isNull()


def filter_usable_responses(responses: DataFrame) -> DataFrame:
    """Decode responses and keep those that contain a valid reading."""
    return decode_responses(responses).where(is_usable())


def flatten_payloads(responses: DataFrame) -> DataFrame:
    """Return one flat reading per valid response, keeping duplicates and implausible values."""
    return filter_usable_responses(responses).select("response_id", *READING.names)


def rejected_payloads(responses: DataFrame) -> DataFrame:
    """Return the raw responses that `flatten_payloads` drops, with their rejection `reason`."""
    return (
        decode_responses(responses)
        .where(~is_usable())
        .select(*RESPONSE.names, "reason")
    )


def daily_precipitation(responses: DataFrame) -> DataFrame:
    """Sum rain and snow per place and UTC date, using the latest reading in each hour."""
    readings = filter_usable_responses(responses).dropna(subset=PLACE_KEY)
    hourly = max_row_per_key(
        readings.withColumn("hour_start", times.hour_start("timestamp")),
        [*PLACE_KEY, "hour_start"],
        ["timestamp", "fetched_at", "response_id"],
    )
    return hourly.groupBy(*PLACE_KEY, times.utc_date("hour_start").alias("date")).agg(
        F.count("*").alias("hours_observed"),
        F.sum("rain_mm").alias("rain_mm"),
        F.sum("snow_mm").alias("snow_mm"),
        (F.sum("rain_mm") + F.sum("snow_mm")).alias("total_precipitation"),
    )


def profile_payload_fields(responses: DataFrame) -> DataFrame:
    """Report response counts and first/last runs per field path and JSON type, two levels deep."""
    bodies = strict_json.with_json_variant(responses, "body", _successful_payload())

    def describe_field(path: Column, value: Column) -> Column:
        return F.struct(
            path.alias("path"), strict_json.json_type(value).alias("json_type")
        )

    def describe_with_children(member: Column) -> Column:
        parent = F.array(describe_field(member.key, member.value))
        children = F.transform(
            F.map_entries(strict_json.json_members(member.value)),
            lambda child: describe_field(
                F.concat_ws(".", member.key, child.key), child.value
            ),
        )
        return F.concat(parent, F.coalesce(children, F.array()))

    members = F.map_entries(strict_json.json_members(F.col("body")))
    # A key containing a dot can collide with a nested path, so deduplicate to count it once.
    distinct_fields = F.array_distinct(
        F.flatten(F.transform(members, describe_with_children))
    )
    fields = bodies.select("run_at", F.inline(distinct_fields))
    return fields.groupBy("path", "json_type").agg(
        F.count("*").alias("responses"),
        F.min("run_at").alias("first_run"),
        F.max("run_at").alias("last_run"),
    )


def _successful_payload() -> Column:
    return F.when(F.col("http_status") < MIN_HTTP_ERROR_STATUS, F.col("payload"))


def _any_null(*values: Column) -> Column:
    return reduce(or_, [value.isNull() for value in values])
