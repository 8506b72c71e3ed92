import pytest

from skyledger.queries import named_queries
from tests.builders import collect_sorted_tuples, write_tables
from tests.compare import assert_same_rows


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a named query on input tables and checks `columns` (default: all)."""

    def assert_query_result(
        query_name: str,
        expected_rows: list[tuple],
        columns: str = "",
        **tables: list[dict]
    ) -> None:
        result = named_queries()[query_name](spark, write_tables(tmp_path, **tables))
        assert_same_rows(collect_sorted_tuples(result, *columns.split()), expected_rows)

    return assert_query_result
