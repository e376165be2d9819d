"""Small synthetic test corpora and reference implementations of shared text helpers."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row block size score key tokens template position width words n_words rejected_by copies draw share target "
    "text_hash count fingerprint held_out payload digest _matched_doc_id dotted.name"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    " padded with odd\x1cspaces\x00 ",
    "ÉÈ ß İ 😀 " * 9,
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return words((text or "").encode().lower().decode())


def generate_text(rng, count, vocabulary=3000):
    """Generate text of `count` lowercase words sampled from a long-tailed distribution."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(count))
    return " ".join(
        "w" + "".join("aebicodufy"[int(digit)] for digit in str(word_id)) + "n"
        for word_id in word_ids
    )


def apply_random_edits(rng, text, n_edits):
    tokens = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(tokens)


def generate_mixed_texts(seed=0, count=60):
    """Generate shuffled texts: unrelated, exact and near duplicates, shared passages, one very long, and edge cases."""
    rng = random.Random(seed)
    passage, texts = generate_text(rng, 40), [
        generate_text(rng, rng.randrange(1, 150)) for _ in range(count)
    ]
    texts += [
        apply_random_edits(rng, rng.choice(texts[:8]) + " end of it", rng.randrange(4))
        for _ in range(count)
    ]
    texts += [
        f"{generate_text(rng, 20)} {passage}\n{generate_text(rng, rng.randrange(20))}"
        for _ in range(count // 3)
    ]
    texts += [generate_text(rng, 30_000), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    return texts


def assign_doc_ids(texts):
    """Return (doc_id, text) rows with non-contiguous, unsorted IDs that include negative values."""
    return [((index * 7919) % 10007 - 500, text) for index, text in enumerate(texts)]


def documents(spark, rows):
    """Create a DataFrame from (id, text) or (id, text, lang, source) rows and add CONFLICTING_COLUMNS."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(4)
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))
