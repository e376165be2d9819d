"""Split text into words, as Spark expressions or as dictionary-encoded blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.frames import ensure_parallelism
from cardtrail.llm.support.arrays import (
    combine_hashes,
    compress,
    decompress,
    lengths_to_offsets,
)
from cardtrail.llm.support.batches import rebatch_by_bytes, to_list_array, map_batches
from cardtrail.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Padding for n-gram positions before the first token of a text.
_BEGIN_TOKEN_HASH = np.uint64(xxhash.xxh3_64_intdigest(b" begin "))


def words_of(text: Column) -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text. Null text yields 0."""
    return F.size(words_of(text)).cast("long")


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: ``codes`` index a binary ``vocabulary``, and ``lengths`` are word counts per text."""

    codes: np.ndarray
    lengths: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and dictionary-encode the words. Texts must be non-null."""
        # Leading or trailing whitespace would produce an empty word, as would an empty text.
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.greater(pc.binary_length(trimmed), 0), trimmed, None)
        )
        lengths = word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        encoded = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        return cls(encoded.indices.to_numpy(), lengths, encoded.dictionary)


def hash_words(words: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes, repeat(seed)), np.uint64, len(words)
    )


def ngram_hashes(
    token_hashes: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Hash the n-gram of ``width`` tokens ending at each token, padding at the start of each text."""
    text_starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    hashes = token_hashes
    for _ in range(width - 1):
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[text_starts] = _BEGIN_TOKEN_HASH
        hashes = combine_hashes(prefix_hashes, token_hashes)
    return hashes


def build_word_blocks(
    docs_df: DataFrame, passthrough_columns: Mapping[str, Column], block_bytes: int
) -> DataFrame:
    """Materialize the ASCII-lowercased words of all texts as one compact row per block of documents.

    Each row has a unique ``block`` id, its ``n_words``, and per-document arrays for ``lengths`` and each of the
    ``passthrough_columns``. Read its words with ``unpack_word_block``. Later passes need not parse or shuffle text.
    """
    columns = [column.alias(name) for name, column in passthrough_columns.items()]
    input_df = ensure_parallelism(
        docs_df.select(F.coalesce("text", F.lit("")).alias("text"), *columns)
    )
    fields = ["n_words long, lengths array<long>, codes binary, hashes binary"]
    fields += [f"{name} array<{dtype}>" for name, dtype in input_df.dtypes[1:]]
    blocks_df = map_batches(
        input_df, _pack_words, ", ".join(fields), block_bytes=block_bytes
    )
    return materialize(blocks_df.withColumn("block", F.monotonically_increasing_id()))


def unpack_word_block(block: Mapping[str, pa.Scalar]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word in a ``build_word_blocks`` row, and the word count of each document."""
    hashes = np.frombuffer(block["hashes"].as_py(), np.uint64)
    return (
        hashes[decompress(block["codes"].as_py(), np.int32)],
        block["lengths"].values.to_numpy(),
    )


def _pack_words(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, block_bytes):
        words = EncodedWords.of(pc.ascii_lower(batch["text"]))
        list_lengths = np.array([len(batch)])
        packed = {
            "n_words": [len(words.codes)],
            "lengths": to_list_array(words.lengths, list_lengths),
            "codes": [compress(words.codes)],
            "hashes": [hash_words(words.vocabulary).tobytes()],
        }
        yield pa.record_batch(
            packed
            | {
                name: to_list_array(batch[name], list_lengths)
                for name in batch.schema.names[1:]
            }
        )
