import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from cardtrail.llm import jobs
from cardtrail.llm.token_counts import TokenLedger
from cardtrail.llm.tokenizing import tokenizer_path
from cardtrail.storage.table import StoredTable
from tests.llm.corpus import (
    documents,
    generate_mixed_texts,
    assign_doc_ids,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


def counts(spark, rows):
    schema = "doc_id long, source string, lang string, tokenizer_version string, n_tokens long"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def reference_token_totals(state):
    n_docs, n_tokens = Counter(), Counter()
    for _, *group_key, count in state.values():
        n_docs[*group_key] += 1
        n_tokens[*group_key] += count or 0
    return [
        (*group_key, n_docs[group_key], n_tokens[group_key]) for group_key in n_docs
    ]


def test_incremental_totals_match_full_recompute_after_each_batch(spark, tmp_path):
    rng, state = random.Random(8), {}
    for batch_id in range(4):
        keys = [(rng.randrange(40), rng.choice(["v1", "v2", None])) for _ in range(50)]
        sources, langs, sizes = ["web", None], ["en", "fr", None], [None, 0, 7, 90]
        upserts = {
            key: (
                key[0],
                rng.choice(sources),
                rng.choice(langs),
                key[1],
                rng.choice(sizes),
            )
            for key in keys
        }
        deleted_ids = [*rng.choices(range(45), k=10), None]
        ledger = TokenLedger(spark, str(tmp_path))
        deletes_df = spark.createDataFrame(
            [(doc_id,) for doc_id in deleted_ids], "doc_id long"
        )
        assert ledger.commit(
            f"batch-{batch_id}", counts(spark, list(upserts.values())), deletes_df
        )
        state = {
            key: row
            for key, row in (state | upserts).items()
            if key[0] not in deleted_ids
        }
        assert_same_rows(ledger.totals().collect(), reference_token_totals(state))


def test_batch_is_applied_exactly_once_after_interrupted_commit(
    spark, tmp_path, monkeypatch
):
    first_batch_df = counts(
        spark,
        [
            *[(1, "a", "en", "v", 10)] * 2,
            (1, "b", "en", "v", 4),
            (None, "a", "en", "v", 5),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "replace", lambda *_: 1 / 0)
        TokenLedger(spark, str(tmp_path)).commit("first", first_batch_df)

    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.commit("moved", counts(spark, [(1, "c", "en", "v", 3)]))
    assert not ledger.commit("first", first_batch_df)
    assert_same_rows(ledger.totals().collect(), [("c", "en", "v", 1, 3)])
    assert_same_rows(
        ledger.changes("moved").collect(),
        [("a", "en", "v", -1, -10), ("c", "en", "v", 1, 3)],
    )


def test_empty_ledgers_and_batches(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.totals().collect() == []
    assert ledger.commit("none") and ledger.commit(
        "empty", jobs.token_counts(documents(spark, []))
    )
    assert ledger.totals().collect() == []


def test_job_counts_words_and_tokens(spark, tmp_path):
    rows = [
        (doc_id, text, ["en", None][doc_id % 2], "web")
        for doc_id, text in assign_doc_ids(generate_mixed_texts(count=10))
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(str(tokenizer_path(jobs.TOKENIZER)))
    tokenizers_by_version = {
        "words": words,
        "word_bpe_49k": lambda text: tokenizer.encode(text or "").ids,
    }
    state = {
        (doc_id, version): (doc_id, source, lang, version, len(tokenize(text)))
        for doc_id, text, lang, source in rows
        for version, tokenize in tokenizers_by_version.items()
    }
    assert_same_rows(
        jobs.token_totals(spark, str(tmp_path)).collect(), reference_token_totals(state)
    )
