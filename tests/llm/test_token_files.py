import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardtrail.llm import elias_fano, jobs
from cardtrail.llm.token_files import TokenFile, read_token_files, write_token_files
from cardtrail.llm.tokenizing import CachingEncoder, tokenizer_path
from tests.llm.corpus import documents, generate_mixed_texts, assign_doc_ids
from tests.support import assert_same_rows, read_table_rows

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x85\xa0 ́'sΣİe1.<|",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'ll",
    "😀",
    "ßé",
    "!,",
]


def reference_encoding(rows, name=jobs.TOKENIZER, end_id=1):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0], row[1] or "")
    ):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


@given(st.lists(st.integers(0, 2**64 - 1)) | st.lists(st.integers(0, 20)))
def test_elias_fano_selects_every_value(values):
    values = sorted(values)
    sequence = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64)))
    assert sequence.select(np.arange(len(sequence))[::-1]).tolist() == values[::-1]


def test_elias_fano_is_compact_and_handles_large_gaps():
    lengths = np.random.default_rng(0).integers(0, 1000, 50_000)
    lengths[777] = 10**7
    encoded = elias_fano.encode(offsets := np.cumsum(lengths))
    assert 8 * len(encoded) / len(offsets) < np.log2(lengths.mean()) + 2.2
    assert np.array_equal(
        elias_fano.EliasFano(encoded).select(np.arange(len(offsets))), offsets
    )
    with pytest.raises(IndexError):
        elias_fano.EliasFano(encoded).select([len(offsets)])
    with pytest.raises(ValueError):
        elias_fano.encode(lengths)


@pytest.mark.parametrize(
    "name, is_wordwise", [(jobs.TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_caching_encoder_matches_tokenizer(name, is_wordwise):
    tokenizer_json = tokenizer_path(name).read_text()
    encoder = CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.is_wordwise == is_wordwise

    @settings(deadline=None, max_examples=200)
    @example(
        [
            f"{chr(codepoint)} A{chr(codepoint)}b. {chr(codepoint)}?!"
            for codepoint in range(0x500)
        ]
    )
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(texts))
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_encodings_match()


@pytest.mark.parametrize(
    "name, end_id", [(jobs.TOKENIZER, 1), ("byte_bpe_50k.json", 70_000)]
)
def test_round_trip(spark, tmp_path, name, end_id):
    rows = assign_doc_ids(generate_mixed_texts())
    rows += [rows[0], (rows[0][0], "the same id"), (None, "no id"), (None, None)]
    rows += [(-(2**63), "first"), (2**63 - 1, "last")]
    path = str(tmp_path / "with space")
    manifest = write_token_files(
        documents(spark, rows), path, tokenizer_path(name), end_id, file_tokens=3000
    )
    # Simulate a partial file left behind by a failed task.
    (tmp_path / "with space" / "part-0000000000-000000-lost.tokens").write_bytes(
        b"half"
    )
    assert manifest.count() > 3
    actual = read_token_files(spark, path).collect()
    assert_same_rows(
        [(*row[:3], bytes(row.ids)) for row in actual],
        reference_encoding(rows, name, end_id),
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), path, tokenizer_path(name), end_id)


def test_token_file_supports_random_access_and_detects_truncation(spark, tmp_path):
    rows = [(5, "five"), (3, "three words here"), (9, "")]
    (entry,) = write_token_files(
        documents(spark, rows), str(tmp_path), tokenizer_path(jobs.TOKENIZER), 1
    ).collect()
    content = (tmp_path / entry.file).read_bytes()
    token_file = TokenFile(pa.BufferReader(content))
    expected = [ids for *_, ids in reference_encoding(rows)]
    assert [
        token_file.tokens(i).astype("<u4").tobytes() for i in range(len(token_file))
    ] == expected
    for truncated in (content[:-1], content[2:], b""):
        with pytest.raises(ValueError):
            TokenFile(pa.BufferReader(truncated))


def test_export_tokens_handles_empty_input(spark):
    assert jobs.export_tokens(documents(spark, [])).collect() == []


def test_tokenized_documents_matches_reference_on_sample_corpus(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    expected = [(*row[:3], zlib.crc32(row[3])) for row in reference_encoding(rows)]
    assert_same_rows(jobs.tokenized_documents(spark, data_dir).collect(), expected)
