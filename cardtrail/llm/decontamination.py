"""Benchmark contamination detection, including copies with changed numbers, names or units.

Documents and benchmark items are converted to templates that replace those tokens with typed slots. Sliding windows
over the templates are joined on their hashes. A match counts only if its slots are filled consistently: "Ann gives Bob
3 kg, so Ann ..." matches "Eve gives Dan 8 lb, so Eve ...", but not "Eve gives Dan 8 lb, so Max ...". The implementation
uses only Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cardtrail.skew.joins import join_on_keys
from cardtrail.storage.scratch import materialize, scratch_scope

NAME = "<name>"
NUMBER = "<number>"
UNIT = "<unit>"

# Maximum number of window hashes (8 bytes each) to broadcast to the executors.
MAX_BROADCAST_WINDOWS = 4_000_000

# A sequence of letters, or a number with its separators. Matching ignores punctuation and whitespace.
_TOKEN_PATTERN = r"\p{L}[\p{L}\p{M}]*+|\p{N}++(?:[.,]\p{N}++){0,6}"

# Common English number words.
_NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"
).split()

# Units of length, mass, volume, time, speed, currency and proportion. Matched only after a number; plurals included.
_UNITS = (
    "mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches ft foot feet "
    "yard mile mg g kg gram kilogram tonne ton oz ounce lb pound ml l liter litre cup pint gallon "
    "ms s second min minute h hour day week month year mph kph cent dollar euro yen rupee usd eur gbp percent degree"
).split()

# With fewer shared tokens, a text matches only the item's structure, as any other date or list of names would.
_MIN_SHARED_TOKENS = 2

_DOCUMENT_KEY = ["doc_id", "text_hash"]


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = 8,
    min_tokens: int = 13,
    min_item_tokens: int = 5,
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Flag each row of ``docs_df`` that contains an item from ``benchmark_df`` (columns ``item_id`` and ``text``).

    A document is contaminated if consistent matches of ``window_size`` tokens cover at least ``min_tokens`` of an item,
    or all of a shorter item. Items shorter than the window are matched in full; items below ``min_item_tokens`` are
    ignored because they could match by chance. The result has ``doc_id``, ``contaminated`` and ``n_items``, plus
    ``item_id``, ``coverage`` and ``reparameterised`` for the item with the highest coverage. Ties and duplicate item
    texts resolve to the smallest ``item_id``.

    Spans that are mostly slots are also matched in windows of ``min_tokens``, or in full for shorter items. A copy with
    substituted values must share half a window of tokens with the item, or as many tokens as the item has non-slot
    words (minimum two). Windows that contain only slots must match the item's original values.

    Null or blank text never matches. Each row is evaluated on its own text, so null and duplicate IDs are safe.
    """
    contaminated_df = _find_contaminated_docs(
        docs_df,
        benchmark_df,
        window_size,
        min_tokens,
        min_item_tokens,
        max_broadcast_windows,
    )
    return join_on_keys(
        docs_df.select("doc_id", F.xxhash64("text").alias("text_hash")),
        contaminated_df,
        _DOCUMENT_KEY,
        "left",
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(-best.negated_coverage, 0) AS coverage",
        "coalesce(best.reparameterised, false) AS reparameterised",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = 8,
    min_tokens: int = 13,
    min_item_tokens: int = 5,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    contaminated_df = _find_contaminated_docs(
        docs_df,
        benchmark_df,
        window_size,
        min_tokens,
        min_item_tokens,
        MAX_BROADCAST_WINDOWS,
    ).select(*_DOCUMENT_KEY)
    keyed_df = docs_df.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    return join_on_keys(keyed_df, contaminated_df, _DOCUMENT_KEY, "left_anti").select(
        "row.*"
    )


def tokenize(text: Column) -> Column:
    """Split text into word and number tokens, preserving case."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN_PATTERN), 0)


def build_template(tokens: Column) -> Column:
    """Replace names, numbers and units with slots and lowercase the rest. Capitalised words are treated as names."""
    text = F.concat(F.lit(" "), F.array_join(tokens, " "))
    names_masked = F.lower(F.regexp_replace(text, r" \p{Lu}\p{Ll}[^ ]*+", f" {NAME}"))
    numbers_masked = F.regexp_replace(
        names_masked,
        rf" (?:\p{{N}}[^ ]*+|{_build_alternation_pattern(_NUMBER_WORDS)}(?![^ ]))",
        f" {NUMBER}",
    )
    units_masked = F.regexp_replace(
        numbers_masked,
        f"{NUMBER} {_build_alternation_pattern(_UNITS)}s?(?![^ ])",
        f"{NUMBER} {UNIT}",
    )
    return F.slice(F.split(units_masked, " "), 2, F.size(tokens))


def _build_alternation_pattern(words: Sequence[str]) -> str:
    """Build a regex alternation of ``words``, grouped by first letter to reduce backtracking."""
    initials = sorted({word[0] for word in words})
    branches = (
        f"{initial}(?:{'|'.join(word[1:] for word in words if word[0] == initial)})"
        for initial in initials
    )
    return f"(?:{'|'.join(branches)})"


def _find_contaminated_docs(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int,
    min_tokens: int,
    min_item_tokens: int,
    max_broadcast_windows: int,
) -> DataFrame:
    """Return one row per contaminated document."""
    if not 1 <= min_item_tokens <= window_size:
        raise ValueError(
            f"min_item_tokens must be from 1 to the window of {window_size}, not {min_item_tokens}"
        )
    with scratch_scope() as persist_result:
        index_df, shapes = _build_benchmark_index(
            benchmark_df, window_size, min_tokens, min_item_tokens
        )
        texts_df = docs_df.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), "text"
        )
        keys_df = materialize(index_df.select("key").distinct())
        if keys_df.count() <= max_broadcast_windows:
            keys_df = F.broadcast(keys_df)
        else:
            # Prefilter on hashes alone, so window tokens are shuffled only for the few candidate documents.
            candidates_df = (
                _build_document_windows(texts_df, shapes, window_size)
                .join(keys_df, "key", "left_semi")
                .select(*_DOCUMENT_KEY)
            )
            texts_df = join_on_keys(
                texts_df,
                materialize(candidates_df.distinct()),
                _DOCUMENT_KEY,
                "left_semi",
            )
        matches_df = materialize(
            _build_document_windows(texts_df, shapes, window_size).join(
                keys_df, "key", "left_semi"
            )
        )
        coverage_df = _compute_consistent_coverage(matches_df.join(index_df, "key"))
        contaminated_df = coverage_df.filter(
            F.col("covered") >= F.least(F.lit(min_tokens), "item_tokens")
        )
        negated_coverage = (-F.col("covered") / F.col("item_tokens")).alias(
            "negated_coverage"
        )
        best_match = F.min(F.struct(negated_coverage, "item_id", "reparameterised"))
        return persist_result(
            contaminated_df.groupBy(*_DOCUMENT_KEY).agg(
                F.count("*").alias("n_items"), best_match.alias("best")
            )
        )


def _build_benchmark_index(
    benchmark_df: DataFrame, window_size: int, min_tokens: int, min_item_tokens: int
) -> tuple[DataFrame, list[Row]]:
    """Return an index of all benchmark item windows and the distinct window shapes."""
    items_df = benchmark_df.groupBy("text").agg(F.min("item_id").alias("item_id"))
    items_df = items_df.withColumns(
        {"item": F.xxhash64("text"), "item_tokens": F.size(tokenize(F.col("text")))}
    )
    # Names cannot be detected in all-lowercase or all-uppercase copies, so index those case variants too.
    case_variants = F.explode(F.array("text", F.lower("text"), F.upper("text")))
    variants_df = items_df.filter(F.col("item_tokens") >= min_item_tokens).withColumn(
        "text", case_variants
    )
    base_width, dense_width = (
        F.least("item_tokens", F.lit(width))
        for width in (window_size, max(window_size, min_tokens))
    )
    n_words = F.size(F.filter("template", lambda token: ~_is_slot(token)))
    min_shared = F.least(
        F.ceil(base_width / 2), F.greatest(n_words, F.lit(_MIN_SHARED_TOKENS))
    ).alias("min_shared")
    templates_df = materialize(
        _with_template(variants_df).select(
            "*", min_shared, _explode_shapes([(base_width, False), (dense_width, True)])
        )
    )
    shapes = sorted(templates_df.select("width", "dense").distinct().collect()) or [
        Row(width=window_size, dense=False)
    ]
    # A slot-only template would match any list of numbers or names.
    windows_df = _windows(templates_df, shapes, window_size).filter(
        ~F.col("dense") | (_slot_count(shapes) < F.col("width"))
    )
    index_cols = [
        "key",
        "item",
        "item_id",
        "item_tokens",
        "position AS item_position",
        "values AS item_values",
    ]
    return (
        materialize(windows_df.selectExpr(*index_cols, "min_shared").distinct()),
        shapes,
    )


def _build_document_windows(
    texts_df: DataFrame, shapes: Sequence[Row], window_size: int
) -> DataFrame:
    windows_df = _windows(
        _with_template(texts_df).select("*", _explode_shapes(shapes)),
        shapes,
        window_size,
    )
    return windows_df.select(*_DOCUMENT_KEY, "key", "position", "slots", "values")


def _explode_shapes(shapes: Sequence[tuple[int | Column, bool]]) -> Column:
    """Generate one row per window shape, with its ``width`` and a ``dense`` flag for slot-heavy spans."""
    structs = [
        F.struct(F.lit(width).alias("width"), F.lit(is_dense).alias("dense"))
        for width, is_dense in shapes
    ]
    return F.inline(F.array(structs))


def _with_template(df: DataFrame) -> DataFrame:
    tokenized_df = df.withColumn("tokens", tokenize(F.col("text"))).drop("text")
    return tokenized_df.withColumn("template", build_template(F.col("tokens")))


def _windows(df: DataFrame, shapes: Sequence[Row], window_size: int) -> DataFrame:
    """Return one row per sliding window, with its ``key``, ``position``, ``slots`` and ``values``."""
    last_start = F.size("tokens") - F.col("width")
    positions_df = df.withColumn(
        "position", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    tokens, slots = (
        F.slice(name, F.col("position") + 1, F.col("width"))
        for name in ("tokens", "template")
    )
    join_key = F.xxhash64(slots)
    for width in (shape.width for shape in shapes if not shape.dense):
        join_key = F.when(
            ~F.col("dense") & (F.col("width") == width), _window_key(width)
        ).otherwise(join_key)
    window_cols = {
        "key": join_key,
        "slots": slots,
        "values": F.split(F.lower(F.array_join(tokens, " ")), " "),
    }
    is_eligible = ~F.col("dense") | (
        2 * _slot_count(shapes) > F.least("width", F.lit(window_size))
    )
    return positions_df.filter(is_eligible).withColumns(window_cols)


def _slot_count(shapes: Sequence[Row]) -> Column:
    """Count the slots in a window of any of the given shapes."""
    tokens = (
        F.get("template", F.col("position") + i)
        for i in range(max(shape.width for shape in shapes))
    )
    return sum(
        ((F.col("width") > i) & _is_slot(token)).cast("int")
        for i, token in enumerate(tokens)
    )


def _is_slot(token: Column) -> Column:
    return token.startswith("<")


def _window_key(width: int) -> Column:
    """Hash a window's template, or its lowercased tokens if the template is mostly slots and thus too generic."""
    template, tokens = (
        [F.get(name, F.col("position") + i) for i in range(width)]
        for name in ("template", "tokens")
    )
    n_slots = sum(_is_slot(token).cast("int") for token in template)
    return F.when(2 * n_slots <= width, F.xxhash64(*template)).otherwise(
        F.xxhash64(*map(F.lower, tokens))
    )


def _compute_consistent_coverage(matches_df: DataFrame) -> DataFrame:
    """Count the tokens of each item that a document covers verbatim or with consistent slot substitutions.

    Windows with the same offset between document and item form an alignment. An alignment is consistent if each item
    value maps to a single document value, distinct names stay distinct, and at least ``min_shared`` tokens are
    unchanged. Otherwise only its verbatim windows count. Aggregation group size is bounded by the item's length.
    """
    pair_keys = [*_DOCUMENT_KEY, "item", "item_id", "item_tokens"]
    shift = (F.col("position") - F.col("item_position")).alias("shift")
    aligned_tokens = F.posexplode(F.arrays_zip("slots", "item_values", "values")).alias(
        "offset", "part"
    )
    is_verbatim = (F.col("item_values") == F.col("values")).alias("verbatim")
    tokens_df = matches_df.select(
        *pair_keys, shift, is_verbatim, "item_position", "min_shared", aligned_tokens
    ).select("*", "part.*")
    token_position = F.col("item_position") + F.col("offset")
    is_shared = F.col("item_values") == F.col("values")
    alignments_df = tokens_df.groupBy(*pair_keys, "shift").agg(
        F.collect_set(token_position).alias("places"),
        (
            F.size(F.collect_set(F.when(is_shared, token_position)))
            >= F.min("min_shared")
        ).alias("anchored"),
        F.collect_set(
            F.when(F.col("slots").isin(NAME, NUMBER, UNIT), F.col("part"))
        ).alias("fillings"),
        F.collect_set(F.when(F.col("verbatim"), token_position)).alias(
            "verbatim_places"
        ),
        F.bool_or(~F.col("verbatim")).alias("changed"),
    )
    name_bindings = F.filter("fillings", lambda binding: binding["slots"] == NAME)
    binding_keys = F.transform(
        "fillings", lambda binding: F.concat(binding["slots"], binding["item_values"])
    )
    is_consistent = (
        F.col("anchored")
        & _all_distinct(binding_keys)
        & _all_distinct(name_bindings["values"])
    )
    covered_positions = F.when(is_consistent, F.col("places")).otherwise(
        F.col("verbatim_places")
    )
    validated_df = alignments_df.select(
        *pair_keys,
        (is_consistent & F.col("changed")).alias("changed"),
        covered_positions.alias("places"),
    )
    positions_df = validated_df.select(
        *pair_keys, "changed", F.explode("places").alias("place")
    )
    deduplicated_df = positions_df.groupBy(*pair_keys, "place").agg(
        F.bool_and("changed").alias("changed")
    )
    return deduplicated_df.groupBy(*pair_keys).agg(
        F.count("*").alias("covered"), F.bool_or("changed").alias("reparameterised")
    )


def _all_distinct(values: Column) -> Column:
    return F.size(F.array_distinct(values)) == F.size(values)
