"""Build training token files from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the session, the previous stage's output and the data directory. All stages except the last preserve
their input columns. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardtrail.llm import jobs
from cardtrail.llm.decontamination import drop_contaminated
from cardtrail.llm.jaccard import drop_near_duplicates
from cardtrail.sources.tables import read_table
from cardtrail.storage.scratch import scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the confirmed toxic documents and drop each row whose text it flags."""
    return jobs.train_toxicity_model(docs, read_table(spark, sf_dir, "labels")).filter(
        docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles.

    Rows with a null ID are dropped. For duplicate IDs, only the row whose text sorts last is considered.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop each row whose text contains a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources, including the null source, to their target weights. Upsampled rows are repeated."""
    return jobs.plan_weighted_mix(jobs.compute_word_counts(docs)).apply(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to token files and return each row's location, length and checksum."""
    return jobs.export_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = jobs.documents(spark, sf_dir)
    with scratch_scope() as materialize_result:
        for _, stage in STAGES[:-1]:
            with scratch_scope() as materialize_stage:
                docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize_result(STAGES[-1][1](spark, docs, sf_dir))
