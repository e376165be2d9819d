"""Range bounds that partition an ordered group into contiguous slices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import batched, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

POSITION = "_position"

# Each level references the previous one twice. Within a projection, Spark evaluates that subexpression once in a separate
# method, which keeps the generated code small enough for the JIT compiler, but the expression doubles with every level.
_LEVELS_PER_PROJECTION = 4

# Bounds are serialized as JSON, where Spark truncates timestamps to milliseconds by default.
_EXACT_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def position(*cols: Column | str) -> Column:
    """Build a composite sort key. Sort keys compare field by field, ascending, with nulls first."""
    return F.struct(
        *(
            (F.col(c) if isinstance(c, str) else c).alias(f"p{i}")
            for i, c in enumerate(cols)
        )
    )


class RangeBounds:
    """Ascending slice boundaries, embedded in the query plan as literals.

    A row's slice therefore depends only on the row itself, so the assignment is deterministic across task retries.
    """

    def __init__(self, bounds: Sequence[str], sort_key_type: DataType):
        # Store the bounds as levels of a binary search tree: the median, then the medians of both halves, and so on.
        strides = [2**bit for bit in reversed(range(max(len(bounds), 1).bit_length()))]
        self._levels = {
            f"_level{stride}": position_array(
                bounds[stride - 1 :: 2 * stride], sort_key_type
            )
            for stride in strides
        }

    def locate(self, df: DataFrame, sort_keys: Mapping[str, Column]) -> DataFrame:
        """Add a slice index column per named sort key: the number of bounds strictly below the key, or 0 if it is null.

        The binary search is unrolled into projections because Spark compiles those, whereas it would interpret a loop.
        """
        temp_cols = self._levels | {
            f"{name}_place": sort_key for name, sort_key in sort_keys.items()
        }
        df = df.withColumns(temp_cols)
        nodes = dict.fromkeys(sort_keys, "0")
        for levels in batched(self._levels, _LEVELS_PER_PROJECTION):
            for level, name in product(levels, sort_keys):
                exceeds_bound = f"({name}_place > get({level}, {nodes[name]})) IS TRUE"
                nodes[name] = f"shiftleft({nodes[name]}, 1) | int({exceeds_bound})"
            df = df.withColumns({name: F.expr(node) for name, node in nodes.items()})
            nodes = {name: name for name in sort_keys}
        return df.drop(*temp_cols)


def position_array(sort_keys: Sequence[str], sort_key_type: DataType) -> Column:
    """Build a constant array column from JSON-encoded sort keys."""
    return F.from_json(
        F.lit(f"[{','.join(sort_keys)}]"), ArrayType(sort_key_type), _EXACT_JSON
    )


def to_range_bound(sort_key: Column | str) -> Column:
    """Serialize a sort key to the JSON format that ``RangeBounds`` expects."""
    return F.to_json(sort_key, _EXACT_JSON)


def sort_sample(sample: DataFrame) -> DataFrame:
    """Sort the sample ascending in a single partition. It is small, and ``orderBy`` would evaluate it twice."""
    return sample.repartition(1).sortWithinPartitions(POSITION)
