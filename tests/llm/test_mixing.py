import random
from collections import Counter

import pytest

from cardtrail.llm import jobs
from cardtrail.llm.mixing import assign_cyclic_weights, plan_mix
from cardtrail.skew import joins
from tests.llm.corpus import documents, words
from tests.support import read_table_rows

SIZES_SCHEMA = "doc_id long, source string, size long"


def reference_targets(sizes, weights, fraction=1.0):
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weights.get(source, 0)
            for source in sizes
            if source not in capped_targets
        }
        size_per_weight = (
            fraction * sum(sizes.values()) - sum(capped_targets.values())
        ) / (sum(uncapped_weights.values()) or 1)
        newly_capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped_weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: weight * size_per_weight
                for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def test_mixes_meet_targets_and_are_nested(spark):
    rng = random.Random(7)
    fractions = (0.1, 0.5, 1.0, 4.0)
    sources = (
        ["hot"] * 9000
        + ["warm"] * 1500
        + [None] * 700
        + ["tiny"] * 3
        + ["unweighted"] * 5
    )
    rows = [
        (doc_id, source, rng.randrange(100)) for doc_id, source in enumerate(sources)
    ]
    rows += [(-1, "blank", None), (-2, "blank", 0), (None, "warm", 40), rows[0]]
    weights = {
        "hot": 1.0,
        "warm": 2.0,
        None: 3.0,
        "tiny": 2.0,
        "blank": 1.0,
        "absent": 5.0,
    }
    weights_df = spark.createDataFrame(
        [*weights.items(), ("unweighted", None)], "source string, weight double"
    )
    sizes_df = spark.createDataFrame(rows, SIZES_SCHEMA)
    source_sizes = Counter()
    for _, source, size in rows:
        source_sizes[source] += size or 0

    mix = plan_mix(sizes_df, weights_df, fractions)
    previous_copies = Counter()
    for fraction in fractions:
        actual, sampled_sizes = mix.copies(sizes_df, fraction).collect(), Counter()
        targets = reference_targets(source_sizes, weights, fraction)
        assert len(actual) == len(rows)
        assert {row.row.source: row.target for row in actual} == pytest.approx(targets)
        for row in actual:
            sampled_sizes[row.row.source] += row.copies * (row.row.size or 0)
            assert (
                previous_copies[row.row.doc_id] <= row.copies <= 3
                and row.source_size == source_sizes[row.row.source]
            )
        assert all(
            abs(sampled_sizes[source] - target) <= 51
            for source, target in targets.items()
        )
        previous_copies = {row.row.doc_id: row.copies for row in actual}


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_upsampling_replicates_entire_rows(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs_df = documents(
        spark,
        [(doc_id, "one two", None, "a") for doc_id in range(8)]
        + [(8, "x y", "en", None)],
    )
    mixed_df = jobs.plan_weighted_mix(jobs.compute_word_counts(docs_df)).apply(docs_df)
    counts = Counter(mixed_df.collect())
    assert mixed_df.columns == docs_df.columns and set(counts) <= set(docs_df.collect())
    assert (
        sorted((row.source or "", count) for row, count in counts.items())
        == [("", 3)] + [("a", 1)] * 6
    )


def test_weights_cycle_in_code_point_order(spark):
    sorted_sources = ["", "B", "a", "é", "￿", "😀", None]
    sources_df = spark.createDataFrame(
        [(source,) for source in sorted_sources[::-1] * 2], "source string"
    )
    weights_df = assign_cyclic_weights(sources_df, (1, 2, 3))
    assert dict(weights_df.collect()) == dict(
        zip(sorted_sources, [1, 2, 3, 1, 2, 3, 1])
    )


def test_empty_input(spark):
    sizes_df = spark.createDataFrame([], SIZES_SCHEMA)
    assert jobs.plan_weighted_mix(sizes_df).apply(sizes_df).collect() == []


def test_job_meets_targets_on_sample_corpus(spark, data_dir):
    docs = read_table_rows(data_dir, "documents")
    actual_by_id = {
        row.doc_id: row for row in jobs.source_mix(spark, data_dir).collect()
    }
    sources = sorted({row["source"] for row in docs})
    rows_by_source = {
        source: [actual_by_id[row["doc_id"]] for row in docs if row["source"] == source]
        for source in sources
    }
    assert all(
        actual_by_id[row["doc_id"]].size == len(words(row["text"])) for row in docs
    )
    source_sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = reference_targets(
        source_sizes,
        {source: rank % 3 + 1 for rank, source in enumerate(rows_by_source)},
    )
    for source, rows in rows_by_source.items():
        assert rows[0].target == pytest.approx(targets[source])
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2 + 1
        )
