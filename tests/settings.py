"""Temporary config overrides for the shared SparkSession."""

from contextlib import contextmanager


@contextmanager
def settings(spark, changes: dict[str, str]):
    """Apply `changes` to the session config and unset them on exit. Keys must not already be set."""
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in changes:
            spark.conf.unset(key)
