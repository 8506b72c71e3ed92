"""Every named query with a deterministic result returns the same rows as its reference SQL."""

import re
from importlib import resources

import pytest

from skyledger.operators import requests, skew
from skyledger.queries import named_queries, plain_sql
from skyledger.sources.inputs import SCHEMAS
from tests import awkward
from tests.builders import write_tables
from tests.compare import assert_matches_sql
from tests.settings import settings

QUERIES, STATEMENTS = named_queries(), plain_sql()

# Physical plan operators for all-pairs joins and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"

# Queries that switch strategy when a key is hot or a join side is too large to broadcast, each
# mapped to a rows-per-task threshold that makes some of its keys hot in the edge-case tables.
SIZE_DEPENDENT_QUERIES = {
    "answer_history_requests": 370,
    "answer_stats_requests": 370,
    "duplicate_readings": 370,
    "former_positions": 2,
    "incremental_daily_fact": 370,
    "merge_new_readings": 370,
    "neighbour_check": 370,
    "rain_episodes": 370,
    "refresh_daily_archive": 370,
    "stream_deduplicate": 50,
    "stream_departure_alerts": 50,
    "stream_match_polls": 50,
    "stream_window_averages": 50,
    "stuck_sensor_runs": 370,
    "temperature_outliers": 20,
}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


def test_every_reference_sql_statement_has_a_query():
    assert set(STATEMENTS) <= set(QUERIES)


def test_readme_lists_every_query_with_its_docstring():
    readme = (resources.files("skyledger.queries") / "README.md").read_text("utf-8")
    docstrings = {name: query.__doc__ for name, query in QUERIES.items()}
    assert (
        dict(re.findall(r"^\| `(\w+)` \| (.*) \|$", readme, re.MULTILINE)) == docstrings
    )


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_with_scalable_plan_on_sample_tables(
    spark, sample_dir, capsys, name
):
    result_df = QUERIES[name](spark, sample_dir)
    assert assert_matches_sql(result_df, STATEMENTS[name], sample_dir) > 0
    result_df.explain()
    assert not re.findall(UNSCALABLE_OPERATORS, capsys.readouterr().out)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), STATEMENTS[name], awkward_dir
        )
        > 0
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_with_hot_keys_and_broadcast_disabled(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", SIZE_DEPENDENT_QUERIES[name])
    monkeypatch.setattr(requests, "HISTORY_REQUESTS_PER_TASK", 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = QUERIES[name](spark, awkward_dir)
        assert assert_matches_sql(result_df, STATEMENTS[name], awkward_dir) > 0


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_handles_empty_tables(spark, empty_dir, name):
    rows = QUERIES[name](spark, empty_dir).collect()
    assert len(rows) == (6 if name == "staging_test_report" else 0)
