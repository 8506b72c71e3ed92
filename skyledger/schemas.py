"""Explicit schemas for every input and stored table. The library never infers a schema.

Timestamps are instants and dates are UTC dates. Units are degrees Celsius, percent, hPa, m/s,
compass degrees and mm. Column order matters: it breaks ties between equally recent rows.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()
# VARIANT preserves the JSON type. STRING would make numbers indistinguishable from text.
ANY_JSON = VariantType()

# A location is keyed by city and country. Most reports use city alone, merging same-named cities.
PLACE_KEY = ("city", "country")
READING_KEY = (*PLACE_KEY, "timestamp")


def struct(base: Iterable[StructField] = (), /, **columns: DataType) -> StructType:
    """Extend `base` with `columns`. A repeated name keeps its position and takes the new type."""
    column_types = {field.name: field.dataType for field in base} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order and cast them to their declared types."""
    return df.select(*[F.col(field.name).cast(field.dataType) for field in schema])


LOCATION = struct(city=STRING, country=STRING)

RESPONSE = struct(
    response_id=LONG,
    run_at=TIMESTAMP,
    city=STRING,
    country=STRING,
    fetched_at=TIMESTAMP,
    http_status=INT,
    error=STRING,
    payload=STRING,
)

# The subset of the provider's JSON fields that the library uses.
PAYLOAD = struct(
    coord=struct(lat=DOUBLE, lon=DOUBLE),
    main=struct(temp=DOUBLE, feels_like=DOUBLE, humidity=INT, pressure=INT),
    wind=struct(speed=DOUBLE, deg=INT),
    clouds=struct(all=INT),
    weather=ArrayType(ANY_JSON),
    dt=LONG,
    sys=struct(sunrise=LONG, sunset=LONG),
    timezone=INT,
    rain=struct(**{"1h": DOUBLE}),
    snow=struct(**{"1h": DOUBLE}),
)

READING = struct(
    city=STRING,
    country=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    temperature=DOUBLE,
    feels_like=DOUBLE,
    humidity=INT,
    pressure=INT,
    wind_speed=DOUBLE,
    wind_direction=INT,
    clouds=INT,
    weather_description=STRING,
    icon=STRING,
    timestamp=TIMESTAMP,
    sunrise=TIMESTAMP,
    sunset=TIMESTAMP,
    timezone=INT,
    data_source=STRING,
)

OBSERVATION = struct(READING, ingested_at=TIMESTAMP)

# A flat, unvalidated backfill record whose timestamps are still strings.
RECORD = struct(
    READING,
    timestamp=STRING,
    sunrise=STRING,
    sunset=STRING,
    batch_id=LONG,
    record_no=LONG,
)

RAW_MESSAGE = struct(shard=LONG, msg_offset=LONG, arrived_at=TIMESTAMP, value=BINARY)

MESSAGE = struct(
    city=STRING,
    temperature=DOUBLE,
    humidity=INT,
    pressure=INT,
    wind_speed=DOUBLE,
    timestamp=TIMESTAMP,
)

# The JSON body of a message. Its timestamp is either Unix seconds or a string.
MESSAGE_BODY = struct(MESSAGE, city=ANY_JSON, timestamp=ANY_JSON)

REQUEST = struct(
    request_id=LONG,
    requested_at=TIMESTAMP,
    route=STRING,
    city=STRING,
    start_date=DATE,
    end_date=DATE,
)

HOURLY_ROLLUP = struct(
    city=STRING,
    date=DATE,
    hour=INT,
    avg_temperature=DOUBLE,
    avg_humidity=DOUBLE,
    total_precipitation=DOUBLE,
    wind_speed_avg=DOUBLE,
    weather_conditions=ArrayType(STRING),
    record_count=LONG,
    created_at=TIMESTAMP,
)

ARCHIVED_DAY = struct(
    city=STRING,
    date=DATE,
    avg_temp=DOUBLE,
    min_temp=DOUBLE,
    max_temp=DOUBLE,
    total_precipitation=DOUBLE,
    avg_humidity=DOUBLE,
    avg_wind_speed=DOUBLE,
    sunrise_time=TIMESTAMP,
    sunset_time=TIMESTAMP,
    weather_conditions=STRING,
    days_with_rain=INT,
    days_with_snow=INT,
    days_with_storm=INT,
    updated_at=TIMESTAMP,
)

DAILY_FACT = struct(
    city=STRING,
    date=DATE,
    avg_temp=DOUBLE,
    min_temp=DOUBLE,
    max_temp=DOUBLE,
    avg_humidity=DOUBLE,
    avg_pressure=DOUBLE,
    avg_wind_speed=DOUBLE,
    max_wind_speed=DOUBLE,
    dominant_condition=STRING,
    observations_count=LONG,
    temperature_category=STRING,
    humidity_category=STRING,
)
