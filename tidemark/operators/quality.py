"""Data-quality expectations: a name, a SQL predicate and a policy per rule.

* ``warn`` keeps violating rows and counts them,
* ``drop`` removes violating rows,
* ``fail`` stops the run if any row violates, before anything is published.

A row passes a rule only when the predicate is true; false or null is a violation.
Every rule sees every input row, so a row that a drop rule removes still counts
against a fail rule.

``QualityGuard`` counts violations of all rules in the same pass that writes the
surviving rows, using ``DataFrame.observe``: the input is read once, and the counts
are checked before the written rows are committed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.functions.columns import holds

POLICIES = ("warn", "drop", "fail")


@dataclass(frozen=True)
class Expectation:
    name: str
    predicate: str
    policy: str

    def passes(self) -> Column:
        return holds(self.predicate)


class ExpectationFailed(RuntimeError):
    """Raised when a fail rule is violated; names the rule and the violation count."""

    def __init__(self, rule: str, violations: int, dataset: str | None = None,
                 counts: dict[str, int] | None = None):
        self.rule = rule
        self.violations = violations
        self.counts = dict(counts or {rule: violations})
        where = f" on {dataset}" if dataset else ""
        super().__init__(f"expectation {rule!r} failed{where}: {violations} violating rows")


def expectations_from_rules(rules: DataFrame, dataset: str) -> list[Expectation]:
    """The rules declared for ``dataset`` in a rules table (rule_name, dataset,
    predicate, policy). The table is plan configuration, one row per rule, so it is
    read on the driver to build the expressions."""
    rows = (rules.filter(F.col("dataset") == dataset)
            .select("rule_name", "predicate", "policy").orderBy("rule_name").collect())
    return [Expectation(r["rule_name"], r["predicate"], r["policy"]) for r in rows]


class QualityGuard:
    """Applies expectations to a DataFrame while counting violations in the same pass."""

    def __init__(self, expectations: list[Expectation], dataset: str | None = None):
        for e in expectations:
            if e.policy not in POLICIES:
                raise ValueError(f"rule {e.name!r}: unknown policy {e.policy!r}")
        self.expectations = list(expectations)
        self.dataset = dataset
        self._observation: Observation | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Rows passing every drop rule; violation counts are collected as they flow."""
        self._observation = Observation(f"quality_{uuid.uuid4().hex}")
        metrics = [F.count(F.lit(1)).alias("__rows")] + [
            F.count_if(~e.passes()).alias(f"v{i}") for i, e in enumerate(self.expectations)]
        observed = df.observe(self._observation, *metrics)
        keep = F.lit(True)
        for e in self.expectations:
            if e.policy == "drop":
                keep = keep & e.passes()
        return observed.filter(keep)

    def counts(self) -> dict[str, int]:
        """Violations per rule over all input rows; valid after the pass has run."""
        got = self._observation.get
        return {e.name: int(got[f"v{i}"]) for i, e in enumerate(self.expectations)}

    def rows(self) -> int:
        return int(self._observation.get["__rows"])

    def check(self) -> dict:
        """Raise ``ExpectationFailed`` for the first violated fail rule; otherwise return
        the violation counts, to be kept with the published table."""
        counts = self.counts()
        for e in self.expectations:
            if e.policy == "fail" and counts[e.name] > 0:
                raise ExpectationFailed(e.name, counts[e.name], self.dataset, counts)
        return {"rows": self.rows(), "violations": counts}


def violation_report(df: DataFrame, expectations: list[Expectation]) -> DataFrame:
    """One row per rule: rule_name, policy, violations and rows evaluated, from a single
    aggregate over ``df``. Nothing is dropped and nothing fails."""
    if not expectations:
        return df.sparkSession.createDataFrame(
            [], "rule_name string, policy string, violations bigint, rows bigint")
    totals = df.agg(F.count(F.lit(1)).alias("rows"), *[
        F.count_if(~e.passes()).alias(f"v{i}") for i, e in enumerate(expectations)])
    per_rule = F.array(*[
        F.struct(F.lit(e.name).alias("rule_name"), F.lit(e.policy).alias("policy"),
                 F.col(f"v{i}").alias("violations"))
        for i, e in enumerate(expectations)])
    return (totals.select(F.explode(per_rule).alias("r"), "rows")
            .select("r.rule_name", "r.policy", "r.violations", "rows"))


def broken_rules(df: DataFrame, expectations: list[Expectation],
                 column: str = "broken_rules") -> DataFrame:
    """Rows breaking at least one rule, with the sorted names of the rules they break."""
    if not expectations:
        return df.filter(F.lit(False)).withColumn(column, F.array().cast("array<string>"))
    names = F.array(*[F.when(~e.passes(), F.lit(e.name)) for e in expectations])
    broken = F.array_sort(F.array_distinct(F.array_compact(names)))
    return df.withColumn(column, broken).filter(F.size(column) > 0)
