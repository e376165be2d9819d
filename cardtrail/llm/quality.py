"""Quality filtering with a short-circuiting rule cascade: a rule only applies to documents that passed earlier rules.

The rule order is fitted on a sample. Each metric is timed, and the next rule is chosen greedily to maximize rejections
among the remaining documents per second of additional metric computation. The order affects the cost and which rule a
rejection is attributed to, but never whether a document is kept. All rules and metrics are Spark SQL expressions.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtrail.llm.text_measures import TEXT_METRICS, TextMetric
from cardtrail.storage.scratch import materialize, scratch_scope

# Baseline cost of any rule, even a simple comparison, in seconds on the sample. Timings below this are noise.
_MIN_COST = 1e-3


class Rule(NamedTuple):
    """A rule that rejects documents matching the SQL predicate ``rejects``. ``needs`` lists the metrics it uses."""

    name: str
    needs: tuple[str, ...]
    rejects: str


# The rules are language-agnostic and impose no maximum document length.
RULES = (
    Rule("too_short", ("n_words",), "n_words < 20"),
    Rule(
        "repetitive",
        ("n_repeat_words", "n_words"),
        "100 * n_repeat_words > 30 * n_words",
    ),
    Rule(
        "repeated_lines",
        ("n_dup_lines", "n_lines"),
        "n_dup_lines > 1 AND 100 * n_dup_lines > 30 * n_lines",
    ),
    Rule("symbols", ("n_symbols", "n_words"), "10 * n_symbols > n_words"),
    Rule(
        "word_length",
        ("word_chars", "n_words"),
        "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    ),
    Rule("shouting", ("n_capitals", "word_chars"), "2 * n_capitals > word_chars"),
    Rule("digits", ("n_digits", "word_chars"), "2 * n_digits > word_chars"),
)


@dataclass(frozen=True)
class RuleCascade:
    """Rules in evaluation order, plus the metrics to ``report`` for every document, including rejected ones."""

    rules: tuple[Rule, ...]
    report: tuple[str, ...]
    measures: Mapping[str, TextMetric]

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the reported metrics, the ``kept`` flag and the ``rejected_by`` rule for each row.

        Null text is treated as empty. Rows are evaluated independently, so null and duplicate IDs are allowed.
        """
        evaluated_df = self._run(docs.select("doc_id", "text"), self.report)
        return evaluated_df.select(
            "doc_id",
            *self.report,
            F.col("rejected_by").isNull().alias("kept"),
            "rejected_by",
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, preserving all columns."""
        evaluated_df = self._run(docs.select(F.struct("*").alias("row"), "text"), ())
        # With a plain filter, predicate pushdown would inline the metrics and recompute each one at every use.
        return evaluated_df.select(
            F.inline(F.when(F.col("rejected_by").isNull(), F.array("row")))
        )

    def _run(self, df: DataFrame, report: Sequence[str]) -> DataFrame:
        df = df.withColumns(
            {
                "text": F.coalesce("text", F.lit("")),
                "rejected_by": F.lit(None).cast("string"),
            }
        )
        df = _add_missing_metrics(df, report, self.measures)
        for rule in self.rules:
            rejected_by = F.coalesce(
                "rejected_by", F.when(F.expr(rule.rejects), rule.name)
            )
            df = _add_missing_metrics(df, rule.needs, self.measures).withColumn(
                "rejected_by", rejected_by
            )
        return df


def fit_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    metrics: Mapping[str, TextMetric] = TEXT_METRICS,
    sample_rows: int = 2000,
    seed: int = 0,
) -> RuleCascade:
    """Order ``rules`` by selectivity and cost, estimated on a random sample of about ``sample_rows`` documents.

    Metrics in ``report`` are computed for all documents anyway, so they do not count towards a rule's cost.
    """
    with scratch_scope():
        fraction = min(1.0, sample_rows / max(docs.count(), 1))
        text_df = docs.sample(fraction, seed).selectExpr(
            "coalesce(text, '') AS text", "string(null) AS rejected_by"
        )
        sample_df = materialize(
            text_df.repartition(docs.sparkSession.sparkContext.defaultParallelism)
        )
        required = _resolve_dependencies(
            (name for rule in rules for name in rule.needs), metrics
        )
        metrics_df = materialize(_add_missing_metrics(sample_df, required, metrics))
        flags_col = F.array(
            *(F.expr(rule.rejects).eqNullSafe(True) for rule in rules)
        ).cast("array<boolean>")
        outcome_counts = {
            tuple(flags): count
            for flags, count in metrics_df.groupBy(flags_col).count().collect()
        }
        precomputed = _resolve_dependencies(report, metrics)
        costs = {
            name: (
                0.0
                if name in precomputed
                else _estimate_cost(metrics_df, metrics[name])
            )
            for name in required
        }
    return RuleCascade(
        order_rules(rules, outcome_counts, costs, metrics), tuple(report), metrics
    )


def order_rules(
    rules: Sequence[Rule],
    outcome_counts: Mapping[tuple[bool, ...], int],
    costs: Mapping[str, float],
    metrics: Mapping[str, TextMetric] = TEXT_METRICS,
) -> tuple[Rule, ...]:
    """Order rules greedily by rejections per unit cost, breaking ties by lower cost.

    ``outcome_counts`` maps tuples of per-rule rejection flags to document counts, and ``costs`` maps metrics to
    runtimes in seconds. Scores are marginal: they exclude documents already rejected and metrics already computed
    by earlier rules.
    """
    remaining, marginal_costs, ordered = list(range(len(rules))), dict(costs), []

    def score_rule(index: int) -> tuple[float, float]:
        cost = _MIN_COST + sum(
            marginal_costs[name]
            for name in _resolve_dependencies(rules[index].needs, metrics)
        )
        return (
            sum(count for flags, count in outcome_counts.items() if flags[index])
            / cost,
            -cost,
        )

    while remaining:
        best = max(remaining, key=score_rule)
        remaining.remove(best)
        ordered.append(rules[best])
        marginal_costs |= dict.fromkeys(
            _resolve_dependencies(rules[best].needs, metrics), 0.0
        )
        outcome_counts = {
            flags: count for flags, count in outcome_counts.items() if not flags[best]
        }
    return tuple(ordered)


def _resolve_dependencies(
    names: Iterable[str], metrics: Mapping[str, TextMetric]
) -> list[str]:
    """Return the named metrics and their transitive dependencies in topological order."""
    chains = (
        [*_resolve_dependencies(metrics[name].inputs, metrics), name]
        for name in names
        if name != "text"
    )
    return list(dict.fromkeys(name for chain in chains for name in chain))


def _add_missing_metrics(
    df: DataFrame, names: Iterable[str], metrics: Mapping[str, TextMetric]
) -> DataFrame:
    """Add missing metric columns, computing them only for rows that have not been rejected."""
    for name in _resolve_dependencies(names, metrics):
        if name not in df.columns:
            inputs, compute = metrics[name]
            df = df.withColumn(
                name,
                F.when(F.col("rejected_by").isNull(), compute(*map(F.col, inputs))),
            )
    return df


def _estimate_cost(metrics_df: DataFrame, metric: TextMetric) -> float:
    """Estimate a metric's runtime on the sample in seconds, excluding the time to read its inputs."""
    inputs = [F.col(name) for name in metric.inputs]
    return max(
        _seconds(metrics_df.select(metric.compute(*inputs)))
        - _seconds(metrics_df.select(*inputs)),
        0.0,
    )


def _seconds(df: DataFrame) -> float:
    """Time the evaluation of ``df``, using a single task so that startup overhead does not dominate a small sample."""
    start_time = time.perf_counter()
    df.coalesce(1).write.format("noop").mode("append").save()
    return time.perf_counter() - start_time
