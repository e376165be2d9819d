import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from cardtrail.llm import jobs
from cardtrail.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_documents,
)
from cardtrail.llm.set_relations import (
    IncrementalOverlapCounter,
    SkippingIndex,
    JaccardThreshold,
)
from cardtrail.llm.support.components import connected_components
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    split_lowercase_words,
    generate_mixed_texts,
    assign_doc_ids,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    count_shuffled_and_written_rows,
    read_table_rows,
)


def reference_jaccard_join(rows, width, similarity):
    shingles = {}
    threshold = Fraction(str(similarity))
    for doc_id, text in rows:
        words = split_lowercase_words(text)
        shingles[doc_id] = {
            hash(tuple(words[i : i + width]))
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    clusters, degrees = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if min(len(left), len(right)) > (similarity - 0.01) * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if overlap >= threshold * (len(left) + len(right) - overlap):
                degrees[left_id], degrees[right_id] = (
                    degrees[left_id] + 1,
                    degrees[right_id] + 1,
                )
                clusters |= dict.fromkeys(
                    merged := clusters[left_id] | clusters[right_id], merged
                )
    return [
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id]), degrees[doc_id])
        for doc_id in shingles
    ]


def generate_near_duplicate_cluster(rng):
    """Generate near duplicates of one text, plus a chain of cumulative edits that diverges from it."""
    chain = [generate_text(rng, 120)]
    for _ in range(60):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    return chain + [
        apply_random_edits(rng, chain[0], rng.randrange(5)) for _ in range(120)
    ]


@pytest.mark.parametrize(
    "width, similarity, cell_volume",
    [(3, 0.9, 2**18), (5, 0.8, 5000), (1, 0.5, 20_000)],
)
def test_similarity_join_matches_all_pairs_reference(
    spark, width, similarity, cell_volume
):
    rows = assign_doc_ids(
        generate_mixed_texts() + generate_near_duplicate_cluster(random.Random(3))
    )
    actual_df = find_similar_documents(
        documents(spark, rows),
        width,
        similarity,
        block_bytes=30_000,
        cell_volume=cell_volume,
    )
    assert_same_rows(
        actual_df.collect(), reference_jaccard_join(rows, width, similarity)
    )


@pytest.mark.parametrize("width, similarity", [(5, 0.8), (1, 0.5)])
def test_clusters_are_exact_when_intra_cluster_edges_are_skipped(
    spark, width, similarity
):
    rows = assign_doc_ids(
        generate_mixed_texts()
        + generate_near_duplicate_cluster(random.Random(3))
        + generate_near_duplicate_cluster(random.Random(5))
    )
    actual_df = find_near_duplicates(
        documents(spark, rows), width, similarity, block_bytes=30_000, cell_volume=2000
    )
    expected = [
        (doc_id, cluster_id)
        for doc_id, _, cluster_id, _ in reference_jaccard_join(rows, width, similarity)
        if doc_id != cluster_id
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_shuffle_volume_scales_linearly_with_cluster_size(spark):
    rng = random.Random(6)
    original = generate_text(rng, 150)

    def count_shuffled_rows(n_docs):
        docs_df = documents(
            spark,
            [
                (doc_id, apply_random_edits(rng, original, 2))
                for doc_id in range(n_docs)
            ],
        )
        actual = []
        n_shuffled, _ = count_shuffled_and_written_rows(
            spark,
            lambda: actual.extend(
                find_near_duplicates(docs_df, cell_volume=10_000).collect()
            ),
        )
        assert sorted(map(tuple, actual)) == [
            (doc_id, 0) for doc_id in range(1, n_docs)
        ]
        return n_shuffled

    assert count_shuffled_rows(2000) < 5 * count_shuffled_rows(500)


def test_deduplication_keeps_one_document_per_cluster_with_all_columns(spark):
    threshold_rows = [(4, "a b c d"), (2, "A b c d e"), (3, "a b c x y")]
    edge_case_rows = [
        (None, "p q"),
        (7, "r s"),
        (7, "r s"),
        (7, "a b c d"),
        (8, None),
        (9, None),
    ]
    docs_df = documents(spark, threshold_rows + edge_case_rows)
    deduplicated_df = drop_near_duplicates(docs_df, shingle_words=1)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        *sorted(threshold_rows[1:]),
        (7, "r s"),
        *edge_case_rows[-2:],
    ]


def test_empty_input(spark):
    assert find_similar_documents(documents(spark, [])).collect() == []
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_index_prunes_candidates_by_size_and_position():
    sets = [
        range(0, 20),
        range(1, 21),
        [-1, *range(19)],
        [-3, -2, -1, *range(17)],
        range(0, 10),
        range(0, 25),
    ]
    sizes = np.array([len(tokens) for tokens in sets])
    index = SkippingIndex(np.concatenate(sets), sizes, sizes, JaccardThreshold.of(0.8))
    assert index.candidates(np.arange(20), 20).tolist() == [0, 1, 2]


def test_overlap_counts_for_similar_probes_are_incremental_and_exact():
    rng = np.random.default_rng(0)
    sets = [np.sort(rng.choice(100, 95, replace=False)) for _ in range(20)]
    overlap_counter = IncrementalOverlapCounter(np.concatenate(sets), np.full(20, 95))
    for probe in [*sets, np.arange(90, 200)]:
        candidates = np.sort(rng.choice(20, 12, replace=False))
        assert overlap_counter.of(probe, candidates).tolist() == [
            len(np.intersect1d(probe, sets[c])) for c in candidates
        ]
    assert overlap_counter.derived == 19


def test_connected_components_of_shuffled_path_graph(spark):
    path = random.Random(4).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(101, 100)]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    )
    assert sorted(map(tuple, components_df.collect())) == [
        *((node, 0) for node in range(1, 40)),
        (101, 100),
    ]


def test_job_matches_reference_on_sample_corpus(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert_same_rows(
        jobs.near_duplicate_groups(spark, data_dir).collect(),
        reference_jaccard_join(rows, 3, 0.9),
    )
