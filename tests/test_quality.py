import pytest

from skyledger.operators import quality
from skyledger.operators.quality import AcceptedValues, Between, NotNull, Unique
from tests.builders import collect_sorted_tuples


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        [
            (1, "Alder", -50.0, 0),
            (1, "Alder", 50.0, 100),
            (1, "Alder", None, None),
            (2, None, 50.25, 101),
            (2, None, 0.0, 50),
            (2, "", 0.0, 50),
        ],
        "batch int, city string, temperature double, humidity int",
    )


@pytest.mark.parametrize(
    "rule, failures",
    [
        (NotNull("city"), 2),
        (NotNull("batch"), 0),
        (Between("temperature", -50, 50), 1),
        (Between("temperature", -50, 50, inclusive=False), 3),
        (Unique("city"), 1),
        (AcceptedValues("city", ["Birch"]), 2),
        (AcceptedValues("humidity", []), 4),
    ],
)
def test_failure_count_per_rule(rows, rule, failures):
    assert collect_sorted_tuples(quality.evaluate_rules(rows, [rule])) == [
        (rule.name, rule.column, failures, not failures)
    ]


def test_rule_violation_fails_only_the_affected_batch(rows):
    report_df = quality.build_quality_gate_report(
        rows, "batch", [NotNull("humidity"), Between("humidity", 0, 200)]
    )
    assert collect_sorted_tuples(report_df) == [
        (1, "between", "humidity", 0, True, 3, False),
        (1, "not_null", "humidity", 1, False, 3, False),
        (2, "between", "humidity", 0, True, 3, True),
        (2, "not_null", "humidity", 0, True, 3, True),
    ]


def test_enforce_rules_raises_with_failed_rule_names(rows):
    valid_df = rows.where("batch = 1")
    assert quality.enforce_rules(valid_df) is valid_df
    with pytest.raises(quality.QualityError, match=r"not_null:city \(2\)"):
        quality.enforce_rules(rows)
