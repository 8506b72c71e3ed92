"""Maintain the tables that hold one row per city. Each update rewrites the whole table."""

from pyspark.sql import DataFrame

from skyledger.operators.newest import max_row_per_key
from skyledger.sources.tables import CATEGORY_STATE, RUNNING_AVERAGES, SNAPSHOT
from skyledger.sources.warehouse import Table, Warehouse

# A city's latest row has the greatest values in these columns.
_RECENCY_COLUMNS = {
    RUNNING_AVERAGES.name: ["batch_id"],
    SNAPSHOT.name: [name for name in SNAPSHOT.schema.names if name != "city"],
    CATEGORY_STATE.name: ["lead"],
}


def get_latest_per_city(table: Table, df: DataFrame) -> DataFrame:
    """Return the latest row for each city in `df`, which must have the columns of `table`."""
    return max_row_per_key(df, ["city"], _RECENCY_COLUMNS[table.name])


def update(store: Warehouse, table: Table, incoming: DataFrame) -> None:
    """Overwrite `table` with the latest row per city across its existing and `incoming` rows."""
    combined = store.read(table).unionByName(incoming, allowMissingColumns=True)
    store.replace(table, get_latest_per_city(table, combined))
