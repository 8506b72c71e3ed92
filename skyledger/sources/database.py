"""Read database tables in parallel over JDBC."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    TimestampType,
)

# Balances read parallelism against database load. Override with the `numPartitions` option.
MAX_CONNECTIONS = 64

_PARTITION_COLUMN_TYPES = (IntegralType, DecimalType, DateType, TimestampType)


def read_jdbc_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str | None,
    options: Mapping[str, str],
) -> DataFrame:
    """Read `table` in equal-width ranges of `column`, querying the database for the bounds.

    The first and last ranges are open-ended, so nulls and newly inserted rows are also read.
    `options` are passed to Spark's JDBC source; a `partitionColumn` option overrides `column`.
    """
    base_df = spark.read.options(**options).jdbc(url, table)
    user_options = {name.lower(): value for name, value in options.items()}
    field = next(
        (field for field in base_df.schema if field.name.lower() == column), None
    )
    if (
        "partitioncolumn" in user_options
        or not field
        or not isinstance(field.dataType, _PARTITION_COLUMN_TYPES)
    ):
        return base_df

    quoted_column = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
        url
    ).quoteIdentifier(field.name)
    query = f"(SELECT MIN({quoted_column}) AS lowest, MAX({quoted_column}) AS highest FROM {table}) bounds"
    bounds_df = spark.read.options(**options).jdbc(url, query).toDF("lowest", "highest")
    bound_type = "long" if isinstance(field.dataType, NumericType) else "string"
    lower_bound, upper_bound = bounds_df.select(
        *[bounds_df[c].cast(bound_type) for c in bounds_df.columns]
    ).first()
    if lower_bound is None:
        return base_df
    partition_options = {
        "partitioncolumn": field.name,
        "lowerbound": lower_bound,
        "upperbound": upper_bound,
        "numpartitions": min(spark.sparkContext.defaultParallelism, MAX_CONNECTIONS),
    }
    return spark.read.options(**partition_options).options(**options).jdbc(url, table)
