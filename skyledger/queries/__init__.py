"""Named queries: each takes a session and a directory of input tables, and returns a DataFrame.

They wire the operators, jobs and streams to their inputs with fixed parameters. Queries that run a
job use a new working directory and return the job's output, so the inputs are never modified.
"""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries import analysis, checks, loading, service, streams, upkeep

_SQL_DIR = resources.files(__name__) / "sql"

# CTEs shared by several statements, in dependency order: each may reference earlier ones.
_SHARED_CTES = (
    "temperature_bands",
    "humidity_bands",
    "ranked_readings",
    "distinct_readings",
    "staged_readings",
    "distinct_days",
    "monthly_normals",
    "described_days",
    "decoded_responses",
    "admitted_responses",
    "decoded_messages",
    "timed_records",
    "located_places",
    "place_distances",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in (loading, upkeep, service, checks, streams, analysis)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def plain_sql() -> dict[str, str]:
    """Return reference DuckDB SQL that reproduces the named queries over the same tables.

    The statements favour simplicity over scalability, and the tests compare query results against
    them. They assume the UTC time zone. Approximate and ML queries have no reference SQL.
    """
    files = [file for file in _SQL_DIR.iterdir() if file.name.endswith(".sql")]
    statements = {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files
    }
    return {name: with_shared_ctes(statement) for name, statement in statements.items()}


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that `statement` depends on."""
    definitions = []
    for name in reversed(_SHARED_CTES):
        if re.search(rf"\b{name}\b", "\n".join([statement, *definitions])):
            body = (_SQL_DIR / "shared" / f"{name}.sql").read_text("utf-8")
            definitions.insert(0, f"{name} AS (\n{body})")
    if not definitions:
        return statement
    return "WITH " + ",\n".join(definitions) + f"\nSELECT * FROM (\n{statement})"
