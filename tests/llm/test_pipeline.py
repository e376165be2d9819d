import random
from collections import Counter
from itertools import accumulate

import corpus_pipeline
from cardtrail.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)


def write_tables(spark, output_dir, rows, labels, items):
    documents(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{output_dir}/documents.parquet")


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(10)
    texts = [generate_text(rng, 150) for _ in range(200)]
    item = generate_text(rng, 20)
    # "grobble" is a synthetic toxic term.
    texts[:20] = [f"{text} grobble grobble" for text in texts[:20]]
    texts[21:24] = [
        texts[20],
        apply_random_edits(rng, texts[20], 1),
        f"{texts[23]} {item}",
    ]
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3])
        for doc_id, text in enumerate(texts + EDGE_CASE_TEXTS)
    ]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(0, 200, 2)] + [
        (None, None)
    ]
    docs_df = write_tables(
        spark, tmp_path, [*rows, rows[30], (None, "no id")], labels, [(1, item)]
    )

    id_counts = [Counter(row.doc_id for row in docs_df.collect())]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert output_df.dtypes == docs_df.dtypes
        id_counts.append(Counter(row.doc_id for row in output_df.collect()))
        docs_df = output_df
    assert [set(id_counts[step] - id_counts[step + 1]) for step in range(3)] == [
        set(range(20)),
        {21, 22, 30, None},
        {23},
    ]
    assert set(id_counts[4]) < set(id_counts[3]) and max(id_counts[4].values()) == 2

    encoded = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert Counter(row.doc_id for row in encoded) == id_counts[4]
    assert [row.start for row in encoded] == list(
        accumulate((row.n_tokens for row in encoded[:-1]), initial=0)
    )


def test_empty_inputs(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
