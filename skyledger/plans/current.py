"""Current conditions snapshot with one row per city, updated by every load once enabled.

Only readings less than an hour old at load time are included, so a city that stops reporting
keeps its last row. The snapshot is updated in the same commit as the observations.
"""

from pyspark.sql import DataFrame

from skyledger.operators import reports
from skyledger.plans import per_city
from skyledger.sources.tables import OBSERVATIONS, SNAPSHOT
from skyledger.sources.warehouse import Warehouse

_ENABLED_KEY = "keeps_current_conditions"


def enable_current_conditions(store: Warehouse) -> None:
    """Enable the snapshot and backfill it from stored readings, unless already enabled."""
    if not store.marks.get(_ENABLED_KEY):
        store.marks[_ENABLED_KEY] = True
        apply_inserts(store, store.read(OBSERVATIONS))


def apply_inserts(store: Warehouse, inserted: DataFrame) -> None:
    """Update the snapshot with newly `inserted` readings, if it is enabled for `store`."""
    if store.marks.get(_ENABLED_KEY):
        fresh_readings = inserted.where(reports.is_fresh_at_load())
        per_city.update(store, SNAPSHOT, get_latest_entries(fresh_readings))


def get_latest_entries(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each city, in the snapshot schema."""
    entries = readings.withColumnsRenamed(reports.SNAPSHOT_COLUMN_NAMES).select(
        *SNAPSHOT.schema.names
    )
    return per_city.get_latest_per_city(SNAPSHOT, entries)
