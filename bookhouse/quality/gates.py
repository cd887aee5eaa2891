"""Quality gates: groups of checks that determine whether the pipeline can continue."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, every, inline, lit, struct, when

from bookhouse.quality.checks import (
    ERROR,
    WARN,
    AcceptedValues,
    Check,
    NotEmpty,
    RowCheck,
    Unique,
    count_failures,
    not_null,
)
from bookhouse.schemas import ACCEPTED_TYPES, MAX_RATING, MIN_RATING
from bookhouse.storage.frames import create_small_dataframe

log = logging.getLogger(__name__)

PASS, FAIL = "pass", "fail"


class GateFailed(Exception):
    """Raised when a gate fails. ``failed`` maps each failed check of ``gate`` to its failure count.

    The message includes one failing value per check. :meth:`offending_values` returns all of them.
    """

    def __init__(self, verdict: "Verdict"):
        self.verdict = verdict
        self.gate = verdict.gate.name
        self.failed = verdict.failed(ERROR)
        details = ", ".join(
            f"{name} ({verdict.describe(name)})" for name in sorted(self.failed)
        )
        super().__init__(f"Gate {self.gate} failed: {details}")

    def offending_values(self) -> DataFrame:
        return self.verdict.gate.offending_values(self.verdict.table)


@dataclass(frozen=True)
class Gate:
    """A quality gate that runs all its checks and fails if any ``error``-severity check fails."""

    name: str
    checks: Sequence[Check]

    def report(self, df: DataFrame) -> DataFrame:
        """Return each check's ``failures`` and ``status``, plus an overall ``gate_passed`` flag."""
        status = when(col("failures") == 0, PASS).when(col("severity") == WARN, WARN)
        results_df = count_failures(df, self.checks).drop("example")
        results_df = results_df.withColumn("status", status.otherwise(FAIL))
        return results_df.agg(
            collect_list(struct("*")).alias("one_per_check"),
            every(col("status") != FAIL).alias("gate_passed"),
        ).select(inline("one_per_check"), "gate_passed")

    def offending_values(self, df: DataFrame) -> DataFrame:
        """Return each value failing an ``error``-severity check, as a string with ``n_rows``."""
        violation_dfs = [
            check.offending_values(df).select(lit(self.name), lit(check.name), "*")
            for check in self.checks
            if check.severity == ERROR
        ]
        schema = "gate string, check_name string, value string, n_rows bigint"
        return reduce(
            DataFrame.union,
            violation_dfs,
            create_small_dataframe(df.sparkSession, [], schema),
        )

    def enforce(self, df: DataFrame) -> None:
        """Validate ``df``, log any warnings and raise :class:`GateFailed` if there are errors."""
        evaluate_gates(df, [self])[self.name].enforce()


@dataclass(frozen=True)
class Verdict:
    """Result of ``gate`` on ``table``: a failure count and an example (or None) per check name."""

    gate: Gate
    table: DataFrame
    failures: dict[str, int]
    examples: dict[str, str | None]

    def failed(self, severity: str) -> dict[str, int]:
        names = [check.name for check in self.gate.checks if check.severity == severity]
        return {name: self.failures[name] for name in names if self.failures[name]}

    def describe(self, name: str) -> str:
        example = self.examples[name]
        return f"{self.failures[name]}" + (
            "" if example is None else f", such as {example!r}"
        )

    def enforce(self) -> None:
        """Log any warnings and raise :class:`GateFailed` if there are errors."""
        for name in self.failed(WARN):
            log.warning("Check %s warns of failures: %s.", name, self.describe(name))
        if self.failed(ERROR):
            error = GateFailed(self)
            log.error("%s", error)
            raise error
        log.info("Gate %s passed.", self.gate.name)


def evaluate_gates(df: DataFrame, gates: Sequence[Gate]) -> dict[str, Verdict]:
    """Return each gate's result by name, using a single query to share scans and shuffles."""

    def qualify_name(gate: Gate, check: Check) -> str:
        return f"{gate.name}.{check.name}"

    checks = [
        replace(check, name=qualify_name(gate, check))
        for gate in gates
        for check in gate.checks
    ]
    results = {row.check_name: row for row in count_failures(df, checks).collect()}

    def get_by_check(gate: Gate, field: str) -> dict:
        return {
            check.name: results[qualify_name(gate, check)][field]
            for check in gate.checks
        }

    return {
        gate.name: Verdict(
            gate, df, get_by_check(gate, "failures"), get_by_check(gate, "example")
        )
        for gate in gates
    }


# Required staging columns, mapped to the severity of their not-null check.
REQUIRED_COLUMNS = {
    "booking_id": ERROR,
    "type": ERROR,
    "location": ERROR,
    "rating": WARN,
    "price": ERROR,
}

RATING_RANGE = RowCheck(
    "rating_range",
    f"rating NOT BETWEEN {MIN_RATING} AND {MAX_RATING}",
    WARN,
    value="rating",
)
NEGATIVE_PRICE = RowCheck("negative_price", "price < 0", WARN, value="price")
NO_DUPLICATES = Unique("no_duplicates", "booking_id", null_is_a_value=True)


def accepted_types(types: Sequence[str] = ACCEPTED_TYPES) -> AcceptedValues:
    return AcceptedValues("accepted_types", "type", types, WARN)


# The first gate fails only on not-null and uniqueness violations. Invalid values are warnings.
MODEL_TESTS = Gate(
    "model_tests",
    [
        *[not_null(column, severity) for column, severity in REQUIRED_COLUMNS.items()],
        Unique("unique_booking_id", "booking_id"),
        RATING_RANGE,
        NEGATIVE_PRICE,
        accepted_types(),
    ],
)

# The second gate enforces the invariants the published mart relies on. All failures are errors.
ASSERTIONS = Gate(
    "assertions",
    [
        NO_DUPLICATES,
        RowCheck("no_null_booking_id", "booking_id IS NULL"),
        RowCheck("no_null_location", "location IS NULL"),
        AcceptedValues("valid_type_values", "type", ACCEPTED_TYPES),
        replace(NEGATIVE_PRICE, name="price_not_negative", severity=ERROR),
        NotEmpty("staging_has_data"),
    ],
)

STAGING_GATES = (MODEL_TESTS, ASSERTIONS)


def enforce_staging_gates(staging_df: DataFrame) -> None:
    """Enforce the model tests, then the assertions, raising :class:`GateFailed` on failure."""
    for verdict in evaluate_gates(staging_df, STAGING_GATES).values():
        verdict.enforce()
