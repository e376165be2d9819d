"""Tokenize text with the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
import uuid
from array import array
from itertools import batched, starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from cardtrail.llm.support.arrays import run_sums
from cardtrail.llm.support.batches import (
    binary_cells,
    unpack_binary_array,
    get_or_build_for_stage,
    to_list_array,
)
from cardtrail.llm.support.words import EncodedWords

# Maximum size of each Python worker's cache of words and their token ids.
_CACHE_BYTES = 48 * 2**20

_WORDS_PER_TEXT = 128
_TEXTS_PER_CALL = 256

# Latin and Cyrillic letters, and the punctuation that commonly follows them.
_LETTERS_PATTERN = r"\A[A-Za-zÀ-ÖØ-öø-įЀ-џ]+\z"
_PUNCTUATION = '.,;:!?)"#$%&*'

# Normalizers that act on each word independently, and a pre-tokenizer that drops all whitespace.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of tokenizer file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


class BroadcastTokenizer:
    """A tokenizer for use in Spark tasks. Its definition is read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str | Path):
        definition = Path(path).read_text(encoding="utf-8")
        self.largest_id = max(Tokenizer.from_str(definition).get_vocab().values())
        self._definition = spark.sparkContext.broadcast(definition)
        self._name = uuid.uuid4().hex

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text counts, adding no special tokens. Texts must be non-null."""
        return get_or_build_for_stage(self._name, self._encoder).encode(texts)

    def _encoder(self) -> CachingEncoder:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return CachingEncoder(self._definition.value)


class CachingEncoder:
    """An encoder that caches token ids per word if the tokenizer definition shows words are encoded independently."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.binary())
        config = json.loads(definition)
        self.is_wordwise = _encodes_words_independently(config)
        if self.is_wordwise:
            suffix = config["model"]["end_of_word_suffix"]
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids as uint32, and the token count of each text."""
        if not self.is_wordwise:
            return self._one_by_one(texts)
        words = EncodedWords.of(texts)
        parts = _split_trailing_punctuation(words.vocabulary).dictionary_encode()
        token_ids, lengths = unpack_binary_array(
            self._remembering(parts.dictionary).take(parts.indices), np.uint32
        )
        ids_by_word = binary_cells(token_ids, lengths[::2] + lengths[1::2]).cast(
            pa.large_binary()
        )
        token_ids, lengths = unpack_binary_array(
            ids_by_word.take(words.codes), np.uint32
        )
        return token_ids, run_sums(lengths, words.lengths)

    def _remembering(self, parts: pa.Array) -> pa.Array:
        """Return the token ids of each word part, calling the tokenizer only for cache misses."""
        cache_indices = np.full(len(parts), -1)
        matches = pc.index_in(self._known, parts).fill_null(-1).to_numpy()
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = _is_letters(parts.take(misses)).to_numpy(zero_copy_only=False)
        alpha_misses = misses[is_alpha]
        other_misses = misses[~is_alpha]
        cache_indices[np.concatenate([alpha_misses, other_misses])] = len(
            self._known
        ) + np.arange(len(misses))
        encoded = self._in_long_texts(parts.take(alpha_misses)), self._one_by_one(
            parts.take(other_misses)
        )
        cache_keys = pa.concat_arrays(
            [self._known, parts.take(alpha_misses), parts.take(other_misses)]
        )
        token_ids = pa.concat_arrays([self._known_ids, *starmap(binary_cells, encoded)])
        if cache_keys.nbytes + token_ids.nbytes <= _CACHE_BYTES:
            self._known, self._known_ids = cache_keys, token_ids
        return token_ids.take(cache_indices)

    def _in_long_texts(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words in space-joined groups, at half the cost of encoding them individually.

        Each alphabetic word has exactly one end-of-word token, which marks its boundary in the output.
        """
        groups = to_list_array(
            words, np.bincount(np.arange(len(words)) // _WORDS_PER_TEXT)
        )
        token_ids, _ = self._one_by_one(pc.binary_join(groups, b" "))
        return token_ids, np.diff(
            np.flatnonzero(self._ends_word[token_ids]), prepend=-1
        )

    def _one_by_one(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids, lengths = array("I"), []
        for batch in batched(
            texts.cast(pa.binary()).to_numpy(zero_copy_only=False), _TEXTS_PER_CALL
        ):
            decoded = [text.decode(errors="replace") for text in batch]
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                token_ids.fromlist(encoding.ids)
                lengths.append(len(encoding))
        return np.array(token_ids, np.uint32), np.array(lengths, np.int64)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two parts: its ASCII-lowercased stem and its trailing punctuation.

    A word whose stem is not alphabetic is returned unchanged, with an empty second part.
    """
    texts = words.view(pa.string())
    stems = pc.ascii_rtrim(texts, _PUNCTUATION)
    should_split = _is_letters(stems)
    content, lengths = unpack_binary_array(
        pc.if_else(should_split, pc.ascii_lower(texts), texts)
    )
    prefix_lengths = pc.binary_length(pc.if_else(should_split, stems, texts)).to_numpy()
    return binary_cells(
        content, np.column_stack([prefix_lengths, lengths - prefix_lengths]).ravel()
    )


def _is_letters(words: pa.Array) -> pa.Array:
    return pc.match_substring_regex(words.view(pa.string()), _LETTERS_PATTERN)


def _encodes_words_independently(config: dict) -> bool:
    """Return whether this is an uncased byte-level BPE that splits out letter runs and uses an end-of-word suffix."""
    model = config["model"]
    added_tokens = [token["content"] for token in config.get("added_tokens", ())]
    splitter, *remaining_steps = _steps(
        config.get("pre_tokenizer"), "pretokenizers"
    ) or [None]
    normalizers = _steps(config.get("normalizer"), "normalizers")
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and {"type": "Lowercase"} in normalizers
        and splitter == _WORD_SPLITTER
        and [(step["type"], step.get("use_regex")) for step in remaining_steps]
        == [("ByteLevel", False)]
        and all(re.fullmatch(r"[<\[]\S*", token) for token in added_tokens)
        and not model.get("dropout")
        and bool(suffix := model.get("end_of_word_suffix"))
        and all(
            char + suffix in model["vocab"]
            for char in pre_tokenizers.ByteLevel.alphabet()
        )
    )


def _steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []
