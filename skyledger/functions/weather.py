"""Weather measurement helpers: valid ranges, bands, unit conversions and description matching."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source assigned to readings that do not specify one.
DEFAULT_SOURCE = "openweathermap"

# Valid range for each measurement, with inclusive bounds.
TEMPERATURE_LIMITS = (-50, 50)
HUMIDITY_LIMITS = (0, 100)
PRESSURE_LIMITS = (850, 1100)

# Band labels and the thresholds between adjacent bands.
TEMPERATURE_BANDS = ("freezing", "cold", "cool", "warm", "hot")
TEMPERATURE_THRESHOLDS = (0, 10, 20, 30)
HUMIDITY_BANDS = ("Dry", "Comfortable", "Humid")
HUMIDITY_THRESHOLDS = (30, 60)

# Word stems for rain in English and Russian.
RAIN_STEMS = ("rain", "дожд")

# Provider icon codes: nine weather conditions, each with a day and a night variant.
ICON_CODES = tuple(
    code + suffix
    for code in ("01", "02", "03", "04", "09", "10", "11", "13", "50")
    for suffix in "dn"
)

COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def is_plausible_temperature() -> Column:
    """Check whether a reading's temperature is within the valid range."""
    return F.col("temperature").between(*TEMPERATURE_LIMITS)


def is_plausible_reading() -> Column:
    """Check whether a reading's temperature and humidity are both within their valid ranges."""
    return is_plausible_temperature() & F.col("humidity").between(*HUMIDITY_LIMITS)


def precipitation_placeholder() -> Column:
    """Return a zero placeholder for precipitation, which stored readings do not include."""
    return F.lit(0.0).alias("total_precipitation")


def fahrenheit(celsius: Column) -> Column:
    """Convert Celsius to Fahrenheit without rounding."""
    return celsius * 9 / 5 + 32


def is_daytime(timestamp: Column, sunrise: Column, sunset: Column) -> Column:
    """Check if `timestamp` is strictly between sunrise and sunset. Null if any input is null."""
    is_between = (timestamp > sunrise) & (timestamp < sunset)
    return F.when(sunrise.isNotNull() & sunset.isNotNull(), is_between)


def temp_category(celsius: Column) -> Column:
    """Return the lowercase temperature band for a single reading."""
    return _assign_band(celsius, TEMPERATURE_THRESHOLDS, TEMPERATURE_BANDS)


def temperature_category(avg_temp: Column) -> Column:
    """Return the band for a daily mean temperature, capitalized for the daily table."""
    return _assign_band(
        avg_temp,
        TEMPERATURE_THRESHOLDS,
        [label.capitalize() for label in TEMPERATURE_BANDS],
    )


def humidity_category(avg_humidity: Column) -> Column:
    """Return the band for a daily mean humidity."""
    return _assign_band(avg_humidity, HUMIDITY_THRESHOLDS, HUMIDITY_BANDS)


def contains_any(description: Column, terms: Sequence[str] = ("rain",)) -> Column:
    """Check for any term as a case-sensitive substring, so 'rain' also matches 'snow grains'."""
    return reduce(or_, [description.contains(term) for term in terms], F.lit(False))


def describes_rain(description: Column) -> Column:
    """Check whether any word in the description starts with a rain stem, ignoring case."""
    patterns = [
        "".join(f"[{letter}{letter.upper()}]" for letter in stem) for stem in RAIN_STEMS
    ]
    return description.rlike(rf"(\A| )({'|'.join(patterns)})")


def compass_sector(direction: Column) -> Column:
    """Return the nearest compass point. 0 maps to 'unknown' because it also means missing data."""
    sector_index = (F.floor((direction + 22.5) / 45) % len(COMPASS_POINTS)).cast("int")
    sector = F.get(F.lit(list(COMPASS_POINTS)), sector_index)
    return F.when(direction.between(1, 360), sector).otherwise("unknown")


def round2(value: Column) -> Column:
    """Round the exact binary value to two decimals, half to even, so 2.675 becomes 2.67.

    Spark's built-in rounding uses the shortest decimal representation and would return 2.68.
    """
    return F.call_function("format_number", value, F.lit("0.00")).cast("double")


def _assign_band(
    value: Column, thresholds: Sequence[int], labels: Sequence[str]
) -> Column:
    """Return the band label for `value`. A value equal to a threshold falls in the upper band."""
    band = F.when(F.isnan(value), None)
    for threshold, label in zip(thresholds, labels):
        band = band.when(value < threshold, label)
    return band.when(value >= thresholds[-1], labels[-1])
