"""Jobs that run the corpus operators on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtrail.functions.frames import ensure_parallelism
from cardtrail.llm.decontamination import find_contamination
from cardtrail.llm.jaccard import find_similar_documents
from cardtrail.llm.language_model import score_documents
from cardtrail.llm.mixing import Mix, assign_cyclic_weights, plan_mix
from cardtrail.llm.quality import RULES, fit_cascade
from cardtrail.llm.repeats import remove_repeats
from cardtrail.llm.support.words import word_count
from cardtrail.llm.token_counts import TokenLedger, count_tokens, count_words
from cardtrail.llm.token_files import read_token_files, write_token_files
from cardtrail.llm.tokenizing import tokenizer_path
from cardtrail.llm.toxicity import ToxicityModel, fit_toxicity
from cardtrail.llm.warc import read_records, write_archive
from cardtrail.plans.settings import store_path
from cardtrail.sources.tables import read_table
from cardtrail.storage.scratch import materialize

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SOURCE_WEIGHTS = (1, 2, 3)

_BASE_RULES = ("too_short", "repetitive")
_BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    return score_documents(
        documents(spark, data_dir), held_out=_assign_fold(7) == 2
    ).scores


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different numbers, names or units."""
    return find_contamination(
        documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and whether it passes all quality rules."""
    docs = documents(spark, data_dir)
    evaluated = fit_cascade(docs, report=_BASE_METRICS).judge(ensure_parallelism(docs))
    base_failed = " OR ".join(
        f"({rule.rejects})" for rule in RULES if rule.name in _BASE_RULES
    )
    return evaluated.selectExpr(
        "doc_id", *_BASE_METRICS, f"{base_failed} AS base_failed", "kept"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeat occurrences of passages of at least 100 bytes and return per-document deduplication statistics."""
    return remove_repeats(documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_totals(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    batch_id: str = "first",
) -> DataFrame:
    """Upsert a batch of new or updated documents into the token ledger and return the totals across all batches."""
    ledger = TokenLedger(spark, store_path(spark, store, "token_ledger"))
    ledger.commit(batch_id, token_counts(documents(spark, data_dir)))
    return ledger.totals()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one third of the texts and their labels from training."""
    docs = documents(spark, data_dir)
    held_out = _assign_fold(3) == 1
    model = train_toxicity_model(
        docs.filter(~held_out), read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return each record's metadata."""
    path = store_path(spark, store, "warc")
    write_archive(read_table(spark, data_dir, "pages"), path)
    return read_records(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def tokenized_documents(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write all documents' token ids to binary files, then read them back and return each document's metadata."""
    return export_tokens(documents(spark, data_dir), store)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a source mix of the same size as the corpus."""
    sizes = compute_word_counts(documents(spark, data_dir))
    copy_counts = plan_weighted_mix(sizes).copies(sizes)
    return copy_counts.selectExpr(
        "row.doc_id",
        "row.size",
        "source_size",
        "target",
        "copies * row.size AS taken",
        "copies",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard threshold of 0.9 on three-word shingles and count each document's links."""
    return find_similar_documents(
        documents(spark, data_dir), shingle_words=3, similarity=0.9
    )


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return read_table(spark, data_dir, "documents")


def token_counts(docs: DataFrame) -> DataFrame:
    """Return each document's word and token counts as a batch for the token ledger."""
    return count_words(docs).unionByName(count_tokens(docs, tokenizer_path(TOKENIZER)))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a model with documents labelled ``toxic`` as positives. Other labels are only used to estimate the prior."""
    is_toxic = F.col("toxic").cast("int") == 1
    prior = labels.agg(F.avg(is_toxic.cast("double"))).first()[0] or 0.0
    return fit_toxicity(docs, labels.filter(is_toxic), prior)


def compute_word_counts(docs: DataFrame) -> DataFrame:
    """Return each document's word count as ``size``, materialized so that the text is scanned only once."""
    return materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )


def plan_weighted_mix(sizes: DataFrame) -> Mix:
    """Plan a mix that assigns ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by name."""
    return plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))


def export_tokens(docs: DataFrame, store: str | None = None) -> DataFrame:
    """Write token files and return each document's offset, length and checksum."""
    path = store_path(docs.sparkSession, store, "tokens")
    write_token_files(docs, path, tokenizer_path(TOKENIZER), END_ID)
    encoded = read_token_files(docs.sparkSession, path)
    return encoded.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
