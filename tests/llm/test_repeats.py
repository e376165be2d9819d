import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardtrail.llm import jobs
from cardtrail.llm.repeats import remove_repeats
from cardtrail.llm.suffix_array import longest_previous_factors, find_previous_smaller
from tests.llm.corpus import documents, generate_mixed_texts, assign_doc_ids
from tests.support import assert_same_rows, read_table_rows


def reference_repeat_removal(rows, width):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - width + 1):
            if (window := content[start : start + width]) in seen:
                removal_mask[start : start + width] = b"\1" * width
            seen.add(window)
        retained_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        yield doc_id, len(content), [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], retained_bytes


def assert_removal_matches_reference(spark, rows, width, **kwargs):
    actual = remove_repeats(documents(spark, rows), width, **kwargs).collect()
    assert_same_rows(
        [(*row[:3], bytes(row.kept)) for row in actual],
        reference_repeat_removal(rows, width),
    )
    return actual


@given(st.permutations(range(40)) | st.just([*range(1, 40), 0]))
def test_previous_smaller_values(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert find_previous_smaller(np.array(values, np.int32)).tolist() == expected


@given(
    st.lists(st.lists(st.sampled_from([0, 1, 255]), min_size=5, max_size=5), min_size=1)
)
def test_longest_previous_factors(rows):
    expected = [
        max((len(os.path.commonprefix([a, b])) for b in rows[:i]), default=0)
        for i, a in enumerate(rows)
    ]
    assert longest_previous_factors(np.array(rows, np.uint8)).tolist() == expected


@pytest.mark.parametrize("width, shard_windows", [(100, 2**17), (100, 400), (21, 2000)])
def test_removal_matches_sliding_window_reference(spark, width, shard_windows):
    rng = random.Random(2)
    repetitive_texts = [
        "a" * 70_000,
        "ab" * 300,
        "é" * 99 + "x",
        "".join(rng.choices("ab", k=3000)),
        "q" * 99,
        "q" * 100,
    ]
    rows = assign_doc_ids(generate_mixed_texts() + repetitive_texts)
    rows += [rows[5], (None, rows[6][1])]
    assert_removal_matches_reference(
        spark, rows, width, block_bytes=20_000, shard_windows=shard_windows
    )


def test_matches_never_span_documents_but_may_split_multibyte_characters(spark):
    rows = [
        (1, "abcdef"),
        (2, "ghijkl"),
        (3, "abcdefghijkl"),
        (4, "0123456789é"),
        (5, "0123456789è!"),
    ]
    actual = assert_removal_matches_reference(spark, rows, 8)
    assert {row.doc_id: row.text for row in actual} == dict(rows) | {5: "�!"}


def test_empty_input_and_texts_shorter_than_window(spark):
    assert_removal_matches_reference(spark, [], 100)
    assert_removal_matches_reference(spark, [(1, None), (2, "short")], 100)


def test_job_matches_reference_on_sample_corpus(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_repeat_removal(rows, 100)
    ]
    assert_same_rows(jobs.repeated_passages(spark, data_dir).collect(), expected)
