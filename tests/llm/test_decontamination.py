import random
import re

import pytest
from pyspark.sql import functions as F

from cardtrail.llm import jobs
from cardtrail.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    build_template,
    tokenize,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import read_table_rows

# All questions and names are synthetic test data.
QUESTION_TEMPLATE = "{} carries {} {} of flour to the bakery where {} works, and drops {} {} on the way. How much has {} left?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", "1,200.5", "kg", "Bob", "three", "kg", "Ann"
)
GERMAN_QUESTION = (
    "Wie groß ist die Straße, die von hier aus bis an das andere Ende der Stadt führt?"
)
SHORT_QUESTION = "which planet has the most moons"
NUMERIC_TEXT = "2 3 5 7 11 13 17 19 23 29"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (9, ORIGINAL_QUESTION),
    (2, GERMAN_QUESTION),
    (None, SHORT_QUESTION),
    (4, NUMERIC_TEXT),
    (5, "too short"),
    (6, None),
    (7, ""),
]

# Maps each contaminated text to its expected (item_id, reparameterised) match.
EXPECTED_LEAKS = {
    ORIGINAL_QUESTION: (1, False),
    QUESTION_TEMPLATE.format("Eve", "80", "pounds", "Dan", "7", "pounds", "Eve"): (
        1,
        True,
    ),
    QUESTION_TEMPLATE.format("Ed", 1, "g", "Di", 1, "g", "Ed")
    + QUESTION_TEMPLATE.format("Al", 2, "oz", "Jo", 3, "oz", "Al"): (1, True),
    ORIGINAL_QUESTION.lower().replace(" ", "\n"): (1, False),
    f"{generate_text(random.Random(0), 50_000)} {GERMAN_QUESTION.upper()} and so on": (
        2,
        False,
    ),
    GERMAN_QUESTION.title(): (2, False),
    f"Guess: {SHORT_QUESTION}?": (None, False),
    f"primes: {NUMERIC_TEXT}": (4, False),
}
CLEAN_TEXTS = [
    QUESTION_TEMPLATE.format("Eve", "80", "pounds", "Dan", "7", "pounds", "Max"),
    QUESTION_TEMPLATE.format("Eve", "80", "pounds", "Eve", "7", "pounds", "Eve"),
    QUESTION_TEMPLATE.format("Eve", "80", "pounds", "Dan", "7", "miles", "Eve"),
    " ".join(ORIGINAL_QUESTION.split()[:10]),
    "1 2 3 4 5 6 7 8 9 10 11 12",
    "this is too short to tell",
    *EDGE_CASE_TEXTS,
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string").withColumn(
        "key", F.lit("extra")
    )


def collect_leaks(spark, texts, items, **kwargs):
    docs_df = documents(spark, list(enumerate(texts)))
    contaminated_df = find_contamination(
        docs_df, benchmark(spark, list(enumerate(items))), **kwargs
    ).filter("contaminated")
    return {
        texts[row.doc_id]: (row.item_id, row.coverage, row.reparameterised)
        for row in contaminated_df.collect()
    }


def test_template_replaces_names_numbers_and_units(spark):
    (row,) = (
        spark.range(1)
        .select(
            build_template(tokenize(F.lit("Zoë ran 1,500.25 km in TWO hours; km!")))
        )
        .collect()
    )
    assert row[0] == [
        "<name>",
        "ran",
        "<number>",
        "<unit>",
        "in",
        "<number>",
        "<unit>",
        "km",
    ]


@pytest.mark.parametrize("max_broadcast_windows", [0, 1000])
def test_detects_leaks_and_ignores_inconsistent_substitutions(
    spark, max_broadcast_windows
):
    texts = [*EXPECTED_LEAKS, *CLEAN_TEXTS]
    docs_df = documents(spark, list(enumerate(texts)))
    actual = find_contamination(
        docs_df, benchmark(spark), max_broadcast_windows=max_broadcast_windows
    ).collect()
    assert len(actual) == len(texts)
    assert {
        texts[row.doc_id]: (row.item_id, row.reparameterised)
        for row in actual
        if row.contaminated
    } == EXPECTED_LEAKS
    assert {(row.contaminated, row.n_items, row.coverage) for row in actual} == {
        (True, 1, 1.0),
        (False, 0, 0.0),
    }


@pytest.mark.parametrize("max_broadcast_windows", [0, 1000])
def test_detects_reparameterised_items_with_mostly_placeholders(
    spark, max_broadcast_windows
):
    race_template = (
        "{} ran {} km in {} minutes and {} ran {} km in {} minutes. Who is faster?"
    )
    odd, even = (", ".join(map(str, range(start, 24, 2))) for start in (1, 0))
    variant_by_item = {
        race_template.format("Tom", 5, 30, "Ann", 8, 45): race_template.format(
            "Bob", 7, 40, "Eve", 9, 50
        ),
        "How many miles does Ann drive in 3 hours at 60 mph?": "How many miles does Eve drive in 4 hours at 50 mph?",
        "Ann adds 3 kg to 4 kg twice.": "Eve adds 5 lb to 6 lb twice.",
        "What is 12 times 13?": "What is 14 times 15?",
        "What is 2 + 3 * 4?": "What is 5 + 6 * 7?",
        f"Find the sum of {odd}.": f"Find the sum of {even}.",
    }
    leaks = {
        item: (item_id, 1.0, False) for item_id, item in enumerate(variant_by_item)
    }
    leaks |= {
        f"Quiz 1: {variant} Answer below.": (item_id, 1.0, True)
        for item_id, variant in enumerate(variant_by_item.values())
    }
    clean_texts = [
        race_template.format("Bob", 7, 40, "Bob", 9, 50),
        race_template.format("Bob", 7, 40, "Eve", 9, 50).replace("9 km", "9 miles"),
        "Today is 12/10/2020.",
        f"we sell packs of {even}",
    ]
    assert (
        collect_leaks(
            spark,
            [*leaks, *clean_texts],
            variant_by_item,
            max_broadcast_windows=max_broadcast_windows,
        )
        == leaks
    )


def test_placeholder_conflict_discards_only_windows_with_changed_values(spark):
    prefix_template = (
        "{} buys a bag of flour at the market and carries it home to the bakery."
    )
    item = f"{prefix_template.format('Ann')} Ann then bakes bread."
    quoted, renamed = (
        f"{prefix_template.format(name)} The rest is lost." for name in ("Ann", "Eve")
    )
    # If windows containing "The" or "Eve" were counted, each text would cover 17 tokens.
    assert collect_leaks(spark, [quoted, renamed], [item]) == {
        quoted: (0, 16 / 20, False),
        renamed: (0, 15 / 20, False),
    }


def test_drops_rows_by_text_regardless_of_doc_id(spark):
    docs_df = documents(
        spark,
        [
            (1, ORIGINAL_QUESTION),
            (1, ORIGINAL_QUESTION),
            (1, "fine"),
            (None, GERMAN_QUESTION),
            (None, "fine"),
            (2, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.columns == docs_df.columns
    assert {row[:2] for row in clean_df.collect()} == {
        (1, "fine"),
        (None, "fine"),
        (2, None),
    }


def test_empty_inputs(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    assert (
        drop_contaminated(
            documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].upper()))

    items = [normalize_text(row) for row in read_table_rows(data_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_table_rows(data_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in jobs.benchmark_contamination(spark, data_dir).collect()
    } == expected
