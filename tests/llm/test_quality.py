import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cardtrail.llm import jobs
from cardtrail.llm.quality import RULES, RuleCascade, Rule, fit_cascade, order_rules
from cardtrail.llm.text_measures import TEXT_METRICS, TextMetric
from tests.llm.corpus import (
    documents,
    generate_mixed_texts,
    assign_doc_ids,
    generate_text,
    words,
)
from tests.support import assert_same_rows, physical_plan, read_table_rows

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
GOOD_TEXT = generate_text(random.Random(5), 60)

# Synthetic low-quality texts, keyed by the rule that rejects them.
LOW_QUALITY_TEXTS = {
    "too_short": "only some words here",
    "repetitive": f"{GOOD_TEXT} {GOOD_TEXT}",
    "repeated_lines": GOOD_TEXT
    + "".join(f"\n{word}\nclick here" for word in GOOD_TEXT.split()[:9]),
    "symbols": GOOD_TEXT.replace(" ", "# "),
    "word_length": GOOD_TEXT.replace("w", "w" * 12),
    "shouting": GOOD_TEXT.upper(),
    "digits": " ".join(str(1000 + number) for number in range(30)),
}


def reference_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(6)
    repetitive_texts = [
        "a " * 7,
        "a " * 8,
        "a " * 9,
        "a b c " * 20_000,
        "x\n\n \nx\nx\r\n \n",
        " ".join(rng.choices("ab", k=90)),
    ]
    rows = [
        *assign_doc_ids(
            [
                *generate_mixed_texts(count=10),
                *LOW_QUALITY_TEXTS.values(),
                *repetitive_texts,
            ]
        ),
        (None, GOOD_TEXT),
        (None, GOOD_TEXT),
    ]
    actual_df = RuleCascade(RULES, BASE_METRICS, TEXT_METRICS).judge(
        documents(spark, rows)
    )
    expected = [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows]
    assert_same_rows(actual_df.select("doc_id", *BASE_METRICS).collect(), expected)


def test_each_rule_rejects_expected_text_regardless_of_rule_order(spark):
    docs_df = documents(
        spark, list(enumerate([*LOW_QUALITY_TEXTS.values(), GOOD_TEXT]))
    )
    for cascade in (fit_cascade(docs_df), RuleCascade(RULES[::-1], (), TEXT_METRICS)):
        assert [
            row.rejected_by for row in sorted(cascade.judge(docs_df).collect())
        ] == [*LOW_QUALITY_TEXTS, None]
        assert (
            cascade.filter(docs_df).collect()
            == docs_df.filter(F.col("text") == GOOD_TEXT).collect()
        )


def test_cascade_short_circuits_after_rejection(spark):
    failing_metric = TextMetric(
        ("text",),
        lambda text: F.when(F.length(text) < 50, F.raise_error(text)).otherwise(0),
    )
    cascade = RuleCascade(
        (RULES[0], Rule("late", ("bomb",), "bomb > 0")),
        (),
        TEXT_METRICS | {"bomb": failing_metric},
    )
    filtered_df = cascade.filter(documents(spark, [(1, "short"), (2, GOOD_TEXT)]))
    assert [row.doc_id for row in filtered_df.collect()] == [2]


def test_plan_splits_text_once_without_python_udfs_or_shuffles(spark, data_dir):
    plan = physical_plan(
        RuleCascade(RULES, (), TEXT_METRICS).filter(jobs.documents(spark, data_dir))
    )
    assert plan.count(r"[^\x20\x09-\x0D]+, 0)") == 1
    assert not re.search("Python|Arrow|Exchange", plan)


def test_rules_are_ordered_by_marginal_rejections_per_marginal_cost():
    metrics = {name: TextMetric(("text",), F.length) for name in "abc"}
    rules = [
        Rule(name, (metric_name,), "")
        for name, metric_name in zip(["slow", "cheap", "shadowed", "free"], "abcb")
    ]
    outcome_counts = {
        (True, True, True, False): 50,
        (True, False, False, False): 40,
        (False, False, False, True): 1,
    }
    ordered_rules = order_rules(
        rules, outcome_counts, {"a": 10.0, "b": 1.0, "c": 1.5}, metrics
    )
    assert [rule.name for rule in ordered_rules] == [
        "cheap",
        "free",
        "slow",
        "shadowed",
    ]


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert fit_cascade(docs_df).judge(docs_df).collect() == []


def test_job_agrees_with_quality_labels(spark, data_dir):
    actual_by_id = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, data_dir).collect()
    }
    for row in read_table_rows(data_dir, "documents"):
        n_words, *_, n_repeat_words = metrics = reference_quality_metrics(row["text"])
        base_failed = n_words < 20 or 100 * n_repeat_words > 30 * n_words
        assert actual_by_id[row["doc_id"]][1:7] == (*metrics, base_failed)
        assert not (base_failed and actual_by_id[row["doc_id"]].kept)
    labels = [
        row
        for row in read_table_rows(data_dir, "labels")
        if not actual_by_id[row["doc_id"]].base_failed
    ]
    assert sum(
        actual_by_id[row["doc_id"]].kept == row["quality"] for row in labels
    ) > 0.98 * len(labels)
