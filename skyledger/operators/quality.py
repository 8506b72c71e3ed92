"""Data quality rules and the quality gate that blocks batches containing any invalid record."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.weather import HUMIDITY_LIMITS, TEMPERATURE_LIMITS


@dataclass(frozen=True)
class RowRule:
    """Base class for data quality rules evaluated independently on each row."""

    column: str

    def broken(self) -> Column:
        """Return true for a row that violates the rule, and false or null otherwise."""
        raise NotImplementedError

    def failures(self) -> Column:
        """Return the aggregate expression for the reported failure count."""
        return F.count_if(self.broken())


@dataclass(frozen=True)
class NotNull(RowRule):
    """Counts nulls. Empty strings are not treated as null."""

    name = "not_null"

    def broken(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class Between(RowRule):
    """Counts out-of-range rows, ignoring nulls. `inclusive` controls whether the bounds pass."""

    low: float
    high: float
    inclusive: bool = True
    name = "between"

    def broken(self) -> Column:
        value = F.col(self.column)
        if self.inclusive:
            return (value < self.low) | (value > self.high)
        return (value <= self.low) | (value >= self.high)


@dataclass(frozen=True)
class AcceptedValues(RowRule):
    """Counts distinct values that are not in the accepted list, ignoring nulls."""

    values: Sequence
    name = "accepted_values"

    def broken(self) -> Column:
        return F.col(self.column).isNotNull() & ~F.col(self.column).isin(*self.values)

    def failures(self) -> Column:
        return F.count_distinct(F.when(self.broken(), F.col(self.column)))


@dataclass(frozen=True)
class Unique:
    """Counts values that occur more than once, ignoring nulls."""

    column: str
    name = "unique"


INGEST_RULES = (
    NotNull("city"),
    Between("temperature", *TEMPERATURE_LIMITS),
    Between("humidity", *HUMIDITY_LIMITS),
)

# Stricter than the ingest rules: the temperature bounds are exclusive.
STAGING_RULES = (
    NotNull("city"),
    Unique("city"),
    NotNull("temperature"),
    Between("temperature", *TEMPERATURE_LIMITS, inclusive=False),
    NotNull("humidity"),
    Between("humidity", *HUMIDITY_LIMITS),
)


class QualityError(ValueError):
    """Raised when rows violate a required data quality rule."""


def violates_any_rule(rules: Sequence[RowRule] = INGEST_RULES) -> Column:
    """Return whether a row violates any of `rules`. The result is never null."""
    return F.coalesce(reduce(or_, [rule.broken() for rule in rules]), F.lit(False))


def first_violated_rule(rules: Sequence[RowRule]) -> Column:
    """The first of `rules` that a row fails, as in 'between:humidity'; null if it passes all."""
    return F.coalesce(
        *[F.when(rule.broken(), f"{rule.name}:{rule.column}") for rule in rules]
    )


def evaluate_rules(df: DataFrame, rules: Sequence[RowRule | Unique]) -> DataFrame:
    """Return `rule, column_name, failures, passed` for each rule. Row rules share a single pass."""
    row_rules = [rule for rule in rules if isinstance(rule, RowRule)]
    reports = [_check_unique(df, rule) for rule in rules if isinstance(rule, Unique)]
    if row_rules:
        reports.append(
            df.agg(_rule_results(row_rules).alias("checks")).select(F.inline("checks"))
        )
    return reduce(DataFrame.unionByName, reports).withColumn(
        "passed", F.col("failures") == 0
    )


def enforce_rules(
    df: DataFrame, rules: Sequence[RowRule | Unique] = INGEST_RULES
) -> DataFrame:
    """Return `df` if it passes every rule, and raise `QualityError` otherwise."""
    raise_on_failures(evaluate_rules(df, rules))
    return df


def raise_on_failures(report: DataFrame) -> None:
    """Raise `QualityError` if any rule in a report from `evaluate_rules` has failed."""
    if failed_rules := report.where(~F.col("passed")).collect():
        details = ", ".join(
            f"{row.rule}:{row.column_name} ({row.failures})" for row in failed_rules
        )
        raise QualityError(f"Failed data tests: {details}")


def validate_batches(
    df: DataFrame,
    batch_column: str,
    rules: Sequence[RowRule] = INGEST_RULES,
    row_filter: Column | None = None,
) -> DataFrame:
    """Return each batch's row count (`records`), rule results (`checks`) and `status`.

    The status is 'blocked' if any rule fails, else 'passed'. Only rows matching `row_filter` are
    counted and validated, and a batch with no matching rows is 'empty'.
    """
    row_filter = F.lit(True) if row_filter is None else row_filter
    batch_metrics = df.groupBy(batch_column).agg(
        F.count_if(row_filter).alias("records"),
        F.array(
            *[
                _rule_result(rule, F.count_if(row_filter & rule.broken()))
                for rule in rules
            ]
        ).alias("checks"),
    )
    status = (
        F.when(F.col("records") == 0, "empty")
        .when(F.array_max("checks.failures") > 0, "blocked")
        .otherwise("passed")
    )
    return batch_metrics.withColumn("status", status)


def build_quality_gate_report(
    df: DataFrame, batch_column: str, rules: Sequence[RowRule] = INGEST_RULES
) -> DataFrame:
    """Return one row per batch and rule, with the failure count and whether the batch passed."""
    batch_results = validate_batches(df, batch_column, rules).select(
        "*", F.inline("checks")
    )
    return batch_results.select(
        batch_column,
        "rule",
        "column_name",
        "failures",
        (F.col("failures") == 0).alias("passed"),
        "records",
        (F.col("status") == "passed").alias("batch_passed"),
    )


def unexpected_values(
    observations: DataFrame, column: str, accepted: Sequence
) -> DataFrame:
    """Return values of `column` not in `accepted`, with row counts and first/last seen times."""
    invalid_rows = observations.where(AcceptedValues(column, accepted).broken())
    return invalid_rows.groupBy(column).agg(
        F.count("*").alias("row_count"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def _check_unique(df: DataFrame, rule: Unique) -> DataFrame:
    non_null_rows = df.where(F.col(rule.column).isNotNull())
    value_counts = non_null_rows.groupBy(rule.column).agg(F.count("*").alias("_copies"))
    duplicate_count = F.count_if(F.col("_copies") > 1)
    return value_counts.agg(
        _rule_result(rule, duplicate_count).alias("outcome")
    ).select("outcome.*")


def _rule_results(rules: Sequence[RowRule]) -> Column:
    return F.array(*[_rule_result(rule, rule.failures()) for rule in rules])


def _rule_result(rule: RowRule | Unique, failures: Column) -> Column:
    return F.struct(
        F.lit(rule.name).alias("rule"),
        F.lit(rule.column).alias("column_name"),
        failures.alias("failures"),
    )
