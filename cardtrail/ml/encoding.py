"""One-hot encoding with the vocabulary stored as a DataFrame, so it scales to any cardinality.

Strings match exactly, booleans are cast to ``false`` and ``true``, and null is its own category if seen in training.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.columns import array_literal, named, row_hash
from cardtrail.functions.frames import create_small_df, stack_columns
from cardtrail.ml.stage import Stage, declare_param
from cardtrail.skew.census import SkewStats
from cardtrail.skew.joins import join_on_keys, salted_lookup_join
from cardtrail.skew.running import add_row_number, nulls_last
from cardtrail.storage.scratch import materialize

# Vocabularies up to this size are inlined as literals in the query plan. Larger ones are joined.
MAX_INLINE_CATEGORIES = 200

_VOCABULARY = "slot int, column_name string, category string"
_BLOCK_SIZES = "slots"


class SlotBlock(NamedTuple):
    """The contiguous range of slots (one-hot indices) assigned to one encoded column."""

    start: int
    size: int

    def slot_in(self, slots: str) -> Column:
        """Return the element of the ``slots`` array column that falls in this block, or null if there is none."""
        return F.get(
            F.filter(
                named(slots),
                lambda slot: slot.between(self.start, self.start + self.size - 1),
            ),
            0,
        )


class StrictEncodingResult(NamedTuple):
    """The ``unknown_values`` report and the encoded rows. ``encoded`` is None unless the report is empty."""

    unknown: DataFrame
    encoded: DataFrame | None


class _EncoderParams(Stage, HasInputCols, HasOutputCol):
    handleUnknown = declare_param(
        "handleUnknown",
        "'ignore' encodes an unseen value as all zeros; 'error' fails on it",
    )
    layout = declare_param(
        "layout",
        "'array' gives one array of all indicators, 'slots' the sparse list of those that are 1, "
        "and 'columns' one column COLUMN_CATEGORY for each",
    )
    defaults = {"outputCol": "indicators", "handleUnknown": "ignore", "layout": "array"}


class CategoryEncoder(_EncoderParams, Estimator):
    """Builds a vocabulary of all categories in ``inputCols``, with no minimum frequency."""

    def _fit(self, dataset: DataFrame) -> CategoryEncoderModel:
        columns = self["inputCols"]
        categories = _unpivot_categories(dataset, columns).distinct()
        sort_keys = [
            F.array_position(array_literal(columns, "string"), F.col("column_name")),
            *nulls_last("category"),
        ]
        head_rows = categories.orderBy(*sort_keys).take(MAX_INLINE_CATEGORIES + 1)
        if len(head_rows) <= MAX_INLINE_CATEGORIES:
            entries = [(slot, *row) for slot, row in enumerate(head_rows)]
            vocabulary = create_small_df(dataset.sparkSession, entries, _VOCABULARY)
            sizes, inline = Counter(row.column_name for row in head_rows), [
                row.category for row in head_rows
            ]
        else:
            numbered = add_row_number(materialize(categories), sort_keys, "slot")
            vocabulary = materialize(
                numbered.select(F.col("slot").cast("int"), "column_name", "category")
            )
            sizes, inline = (
                dict(vocabulary.groupBy("column_name").count().collect()),
                None,
            )
        model = CategoryEncoderModel(
            sizes=[sizes[name] for name in columns], inline=inline, **self.settings()
        )
        model.vocabulary = vocabulary
        return model


class CategoryEncoderModel(_EncoderParams, Model):
    """Replaces ``inputCols`` with one indicator per category.

    ``vocabulary`` assigns each category a zero-based ``slot``, ordered by input column, then code point, nulls last.
    """

    sizes = declare_param("sizes", "the number of categories of each column")
    inline = declare_param(
        "inline", "all categories in the order of their slots, if there are few"
    )
    tables = {"vocabulary": _VOCABULARY}
    vocabulary: DataFrame

    def unknown_values(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Return each out-of-vocabulary value with the distinct count and minimum of its row ids."""
        values = _unpivot_categories(rows, self["inputCols"], row_id)
        join_keys = ["column_name", "category"]
        if self["inline"] is None:
            unknown = salted_lookup_join(
                values, self.vocabulary, join_keys, row_id, "left_anti"
            )
        else:
            unknown = join_on_keys(
                values, F.broadcast(self.vocabulary), join_keys, "left_anti"
            )
        return unknown.groupBy(*join_keys).agg(
            F.count_distinct(row_id).alias("id_count"), F.min(row_id).alias("first_id")
        )

    def encode_strictly(self, rows: DataFrame, row_id: str) -> StrictEncodingResult:
        """Encode only if every value is known. Otherwise report all unknown values rather than failing on the first."""
        unknown = materialize(self.unknown_values(rows, row_id))
        return StrictEncodingResult(
            unknown, self.transform(rows) if unknown.isEmpty() else None
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        layouts = {
            "array": self._as_array,
            "slots": self._as_slots,
            "columns": self._as_columns,
        }
        if self["layout"] not in layouts or self["handleUnknown"] not in (
            "ignore",
            "error",
        ):
            raise ValueError(
                f"{self.explainParam('layout')}; {self.explainParam('handleUnknown')}"
            )
        rows = (
            self._joined_slots(dataset)
            if self["inline"] is None
            else self._inline_slots(dataset)
        )
        slots = [F.col(f"_slot{i}") for i in range(len(self["inputCols"]))]
        if self["handleUnknown"] == "error":
            slots = [
                F.coalesce(slot, _unknown_value_error(name))
                for slot, name in zip(slots, self["inputCols"])
            ]
        return rows.select(
            *map(named, dataset.drop(*self["inputCols"]).columns),
            *layouts[self["layout"]](slots),
        )

    def _inline_slots(self, rows: DataFrame) -> DataFrame:
        slots = {}
        for i, (name, (start, size)) in enumerate(
            zip(self["inputCols"], _build_slot_blocks(self["sizes"]))
        ):
            categories = self["inline"][start : start + size]
            position = F.array_position(
                array_literal(categories, "string"), named(name).cast("string")
            ).cast("int")
            slot_lookup = array_literal([None, *range(start, start + size)], "int")
            slots[f"_slot{i}"] = F.get(
                slot_lookup,
                F.coalesce(position, F.lit(size if None in categories else 0)),
            )
        return rows.withColumns(slots)

    def _joined_slots(self, dataset: DataFrame) -> DataFrame:
        rows = dataset.withColumn("_content", row_hash(dataset))
        for i, name in enumerate(self["inputCols"]):
            category = named(name).cast("string")
            lookup = self.vocabulary.filter(F.col("column_name") == name)
            lookup = lookup.select(
                F.col("category").alias("_category"), F.col("slot").alias(f"_slot{i}")
            )
            skew_stats = SkewStats(dataset.withColumn("_category", category))
            rows = salted_lookup_join(
                rows.withColumn("_category", category),
                lookup,
                ["_category"],
                "_content",
                census=skew_stats,
            )
        return rows

    def _as_array(self, slots: Sequence[Column]) -> list[Column]:
        blocks = []
        for slot, (start, size) in zip(slots, _build_slot_blocks(self["sizes"])):
            # Every one-hot block, including the all-zero block, is a slice of the same constant array.
            zeros = F.array_repeat(F.lit(0.0), size)
            slice_start = F.coalesce(size + 1 - (slot - start), F.lit(1))
            blocks.append(
                F.slice(F.concat(zeros, F.array(F.lit(1.0)), zeros), slice_start, size)
            )
        return [F.concat(*blocks).alias(self["outputCol"])]

    def _as_slots(self, slots: Sequence[Column]) -> list[Column]:
        # Avoid array_compact, which would make the whole projection fall back from codegen to interpreted evaluation.
        active_slots = F.array_remove(
            F.array(*(F.coalesce(slot, F.lit(-1)) for slot in slots)), -1
        )
        return [
            active_slots.alias(
                self["outputCol"], metadata={_BLOCK_SIZES: list(self["sizes"])}
            )
        ]

    def _as_columns(self, slots: Sequence[Column]) -> list[Column]:
        entries = sorted(self.vocabulary.collect())
        names = [
            f"{entry.column_name}_{'null' if entry.category is None else entry.category}"
            for entry in entries
        ]
        # Spark column names are case-insensitive, so colliding names get their slot as a suffix.
        name_counts = Counter(name.lower() for name in names)
        slot_by_column = dict(zip(self["inputCols"], slots))
        return [
            slot_by_column[column]
            .eqNullSafe(slot)
            .cast("double")
            .alias(name if name_counts[name.lower()] == 1 else f"{name}#{slot}")
            for (slot, column, _), name in zip(entries, names)
        ]


def get_slot_blocks(rows: DataFrame, name: str) -> list[SlotBlock]:
    """Return each encoded column's slot range, read from the metadata of a column in the ``slots`` layout."""
    metadata = rows.schema[name].metadata
    if _BLOCK_SIZES not in metadata:
        raise ValueError(
            f"{name} does not come from a CategoryEncoder with the layout 'slots'"
        )
    return _build_slot_blocks(metadata[_BLOCK_SIZES])


def get_slot_count(rows: DataFrame, name: str) -> int:
    """Return the total number of indicators represented by a column in the ``slots`` layout."""
    return sum(block.size for block in get_slot_blocks(rows, name))


def _build_slot_blocks(sizes: Sequence[int]) -> list[SlotBlock]:
    return list(map(SlotBlock, accumulate(sizes, initial=0), sizes))


def _unpivot_categories(
    rows: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    string_columns = {name: named(name).cast("string") for name in columns}
    return rows.select(
        *id_columns, stack_columns(string_columns, "column_name", "category")
    )


def _unknown_value_error(name: str) -> Column:
    return F.raise_error(
        F.format_string(
            "unknown value '%s' in %s", named(name).cast("string"), F.lit(name)
        )
    )
