"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtrail.functions.frames import ensure_parallelism, create_small_df
from cardtrail.llm.support.batches import rebatch_by_bytes, map_batches
from cardtrail.llm.support.words import word_count
from cardtrail.llm.tokenizing import BroadcastTokenizer
from cardtrail.skew.joins import join_on_keys, filter_by_keys
from cardtrail.storage.scratch import materialize, scratch_scope
from cardtrail.storage.table import StoredTable

WORDS_VERSION = "words"

_GROUP_COLUMNS = ["source", "lang", "tokenizer_version"]
_KEY_COLUMNS = ["doc_id", "tokenizer_version"]
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_docs long, n_tokens long"
)


def count_words(docs_df: DataFrame) -> DataFrame:
    """Return per-document counts for ``TokenLedger.commit``, treating each word as a token. Null text counts as 0."""
    version = F.lit(WORDS_VERSION).alias("tokenizer_version")
    n_tokens = word_count(F.col("text")).alias("n_tokens")
    return docs_df.select("doc_id", "source", "lang", version, n_tokens)


def count_tokens(
    docs_df: DataFrame, tokenizer_file: str | Path, version: str | None = None
) -> DataFrame:
    """Return per-document token counts for ``TokenLedger.commit``. ``version`` defaults to the tokenizer file's stem."""
    input_df = docs_df.selectExpr(
        "bigint(doc_id)", "string(source)", "string(lang)", "coalesce(text, '') AS text"
    )
    tokenizer = BroadcastTokenizer(docs_df.sparkSession, tokenizer_file)
    schema = "doc_id long, source string, lang string, n_tokens long"
    counts_df = map_batches(
        ensure_parallelism(input_df), _count, schema, tokenizer=tokenizer
    )
    version_column = F.lit(version or Path(tokenizer_file).stem).alias(
        "tokenizer_version"
    )
    return counts_df.select("doc_id", "source", "lang", version_column, "n_tokens")


class TokenLedger:
    """Token totals at ``path``, updated from batches of document upserts and deletes. Supports one writer at a time.

    A batch is committed by a single append to a journal of signed deltas, which retract its documents' previous counts
    and add their new ones. The deltas are then rolled up into the totals. The next call recovers from a failure between
    the two writes. Commits are idempotent: a batch id that is already in the journal is not applied again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._journal = StoredTable(spark, f"{path}/journal")
        self._totals = StoredTable(spark, f"{path}/totals")

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return whether it was new.

        Each row of ``counts`` (``doc_id``, ``source``, ``lang``, ``tokenizer_version``, ``n_tokens``) upserts a
        document for that version, and may change its source or language. A ``doc_id`` in ``deleted`` is removed from
        all versions, even if the same batch upserts it; unknown ids are ignored. Rows with a null id are dropped.
        Rows with the same id and version are deduplicated by keeping the highest count. Null counts are treated as 0,
        and null is a valid grouping key.
        """
        if not batch_id:
            raise ValueError("a batch needs an id")
        is_new = not self._journal.has(batch_id)
        if is_new:
            empty_df = create_small_df(self.spark, [], f"doc_id long, {_TOTALS_SCHEMA}")
            with scratch_scope():
                deltas_df = self._entries(
                    empty_df if counts is None else counts,
                    empty_df if deleted is None else deleted,
                )
                self._journal.append(deltas_df.sortWithinPartitions("doc_id"), batch_id)
        self._roll_up()
        return is_new

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` for each non-empty (``source``, ``lang``, ``tokenizer_version``) group."""
        self._roll_up()
        return (
            self._totals.read()
            if self._totals.exists()
            else create_small_df(self.spark, [], _TOTALS_SCHEMA)
        )

    def changes(self, batch_id: str) -> DataFrame:
        """Return a batch's net deltas, with the same schema as the totals."""
        return _sum_deltas(self._journal.written(batch_id), _GROUP_COLUMNS)

    def _entries(self, counts: DataFrame, deleted: DataFrame) -> DataFrame:
        deleted_ids_df = materialize(
            deleted.selectExpr("bigint(doc_id)").dropna().distinct()
        )
        state_expr = "struct(coalesce(bigint(n_tokens), 0) n_tokens, string(source) source, string(lang) lang) AS state"
        incoming_df = counts.selectExpr(
            "bigint(doc_id)", "string(tokenizer_version)", state_expr
        ).dropna(subset="doc_id")
        deduplicated_df = (
            incoming_df.groupBy(*_KEY_COLUMNS)
            .agg(F.max("state").alias("state"))
            .selectExpr(*_KEY_COLUMNS, "state.*", "1L AS n_docs")
        )
        deltas_df = upserts_df = materialize(
            deduplicated_df.join(deleted_ids_df, "doc_id", "left_anti")
        )
        if self._journal.exists():
            history_df = filter_by_keys(
                self._journal.read(),
                upserts_df.select("doc_id").union(deleted_ids_df),
                ["doc_id"],
            )
            retractions_df = materialize(
                history_df.selectExpr(
                    "doc_id",
                    *_GROUP_COLUMNS,
                    "-n_docs AS n_docs",
                    "-n_tokens AS n_tokens",
                )
            )
            update_retractions_df = join_on_keys(
                retractions_df,
                upserts_df.select(*_KEY_COLUMNS),
                _KEY_COLUMNS,
                "left_semi",
            )
            deltas_df = upserts_df.unionByName(update_retractions_df).unionByName(
                retractions_df.join(deleted_ids_df, "doc_id", "left_semi")
            )
        return _sum_deltas(deltas_df, ["doc_id", *_GROUP_COLUMNS])

    def _roll_up(self) -> None:
        applied_batch_ids = set(self._totals.labels())
        for batch_id in self._journal.labels():
            if batch_id not in applied_batch_ids:
                deltas_df = self.changes(batch_id)
                combined_df = (
                    deltas_df.unionByName(self._totals.read())
                    if self._totals.exists()
                    else deltas_df
                )
                self._totals.replace(_sum_deltas(combined_df, _GROUP_COLUMNS), batch_id)


def _sum_deltas(deltas_df: DataFrame, keys: list[str]) -> DataFrame:
    """Sum signed deltas by ``keys``, dropping groups that net to zero."""
    sums_df = deltas_df.groupBy(*keys).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums_df.filter("n_docs != 0 OR n_tokens != 0")


def _count(
    batches: Iterable[pa.RecordBatch], tokenizer: BroadcastTokenizer
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        yield batch.drop_columns("text").append_column(
            "n_tokens", pa.array(tokenizer.encode(batch["text"])[1])
        )
