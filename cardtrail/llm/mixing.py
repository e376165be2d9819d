"""Mix sources to target weights by deterministic sampling on a hash of the document id.

A source upsampled to 1.4 times its size includes every document once, plus a second copy of those whose hash is below
a threshold. The threshold is found without sorting documents: sizes are summed by source and hash bucket, and only the
bucket where the running total crosses the target is subdivided. A larger budget has a higher threshold, so its mix is
a superset of the mix for any smaller budget. Everything is implemented with Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardtrail.functions.columns import finite, total
from cardtrail.functions.frames import union_all
from cardtrail.skew.joins import is_small, join_on_keys, salted_lookup_join
from cardtrail.skew.running import add_row_number, nulls_last
from cardtrail.storage.scratch import materialize, scratch_scope

_DRAW_BITS = 60
_BUCKET_BITS = 12


@dataclass(frozen=True)
class Mix:
    """A per-source sampling plan.

    ``plan`` has one row per ``share`` and ``source``, with the ``source_size``, the ``target`` size, the number of full
    ``epochs``, and the hash ``threshold`` below which a document gets one extra copy.
    """

    plan: DataFrame
    shares: tuple[float, ...]
    seed: int

    def copies(self, docs: DataFrame, share: float = 1.0) -> DataFrame:
        """Return each document as a ``row`` struct with its ``source_size``, ``target`` and number of ``copies``."""
        if share not in self.shares:
            raise ValueError(
                f"the mix was planned for the shares {self.shares}, not for {share}"
            )
        plan = self.plan.filter(F.col("share") == share)
        hashed_docs = docs.select(
            F.struct("*").alias("row"),
            "source",
            _sampling_hash(self.seed).alias("draw"),
        )
        if is_small(plan):
            joined = join_on_keys(hashed_docs, F.broadcast(plan), ["source"], "left")
        else:
            joined = salted_lookup_join(hashed_docs, plan, ["source"], spread_by="draw")
        copies_expr = "coalesce(epochs + int(draw < threshold), 0) AS copies"
        return joined.selectExpr("row", "source_size", "target", copies_expr)

    def apply(self, docs: DataFrame, share: float = 1.0) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy and all columns preserved."""
        repeated = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
        return (
            self.copies(docs, share).select("row", F.explode(repeated)).select("row.*")
        )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    shares: Sequence[float] = (1.0,),
    max_epochs: float = 3,
    seed: int = 0,
) -> Mix:
    """Plan a mix of documents (``doc_id``, ``source``, ``size``) by ``weights`` (``source``, ``weight``).

    Each value in ``shares`` is a budget, as a multiple of the total size. It is allocated to sources by weight, with
    each source capped at ``max_epochs`` times its size and any excess redistributed by weight. A source's sampled size
    differs from its target by at most half the size of the document at the threshold. ``sizes`` is scanned three times.

    Null is treated as a regular source. Null sizes and null, negative or missing weights count as 0; duplicate weights
    for a source are summed. Rows with the same id, including null, are sampled together.
    """
    if not shares or min(shares) < 0 or max_epochs < 0:
        raise ValueError(
            "a mix needs at least one share, and neither shares nor max_epochs may be negative"
        )
    shares = tuple(dict.fromkeys(map(float, shares)))
    with scratch_scope() as keep:
        hashed_docs = sizes.select(
            "source",
            _sampling_hash(seed).alias("draw"),
            F.greatest("size", F.lit(0)).alias("size"),
        )
        weights = weights.groupBy("source").agg(
            F.sum(F.greatest(finite("weight"), F.lit(0.0))).alias("weight")
        )
        sources = join_on_keys(
            hashed_docs.groupBy("source").agg(total("size").alias("source_size")),
            weights,
            ["source"],
            "left",
        )
        sources = materialize(sources.fillna({"weight": 0.0}))
        targets = union_all(
            _compute_target_sizes(sources, share, float(max_epochs)) for share in shares
        ).selectExpr(
            "*",
            "bigint(target + 0.5) div greatest(source_size, 1) AS epochs",
            "bigint(target + 0.5) % greatest(source_size, 1) AS needed",
        )
        plan = join_on_keys(
            targets.drop("needed"),
            _find_sampling_thresholds(hashed_docs, targets),
            ["share", "source"],
            "left",
        )
        return Mix(keep(plan.fillna({"threshold": 0})), shares, seed)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    ranked = add_row_number(
        materialize(docs.select("source").distinct()), nulls_last("source"), "rank"
    )
    weight = F.get(
        F.lit([float(value) for value in weights]),
        (F.col("rank") % len(weights)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")), 64 - _DRAW_BITS
    )


def _compute_target_sizes(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by water-filling: increase the size per unit of weight until no more sources are capped."""
    weight = F.col("weight")
    max_size = F.col("source_size") * max_epochs
    scale, previous_n_capped = 0.0, -1
    while True:
        is_capped = weight * scale > max_size
        remaining_budget = total("source_size") * share - F.coalesce(
            F.sum(F.when(is_capped, max_size)), F.lit(0.0)
        )
        n_capped, next_scale = sources.agg(
            F.count_if(is_capped),
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight))),
        ).first()
        if n_capped == previous_n_capped or next_scale is None:
            target = F.least(weight * scale, max_size).alias("target")
            return sources.select(
                F.lit(share).alias("share"), "source", "source_size", target
            )
        scale = max(scale, next_scale)
        previous_n_capped = n_capped


def _find_sampling_thresholds(hashed_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Refine each boundary bucket to a single hash value, and include it if that gets closer to the target."""
    hashed_docs = hashed_docs.filter("size > 0")
    boundaries = targets.filter("needed > 0").selectExpr(
        "share", "source", "needed", "bigint(0) AS bucket"
    )
    # Each window partition holds one histogram of at most 2 ** _BUCKET_BITS rows.
    cumulative_size = F.sum("size").over(
        Window.partitionBy("share", "source").orderBy("finer")
    )
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        hashed_docs = hashed_docs.withColumn("bucket", F.shiftright("draw", shift))
        aggregations = [
            F.sum("size").alias("size"),
            F.min("draw").alias("first"),
            F.max("draw").alias("last"),
        ]
        histogram = hashed_docs.groupBy("source", F.col("bucket").alias("finer")).agg(
            *aggregations
        )
        histogram = histogram.withColumn("bucket", F.shiftright("finer", _BUCKET_BITS))
        parent_buckets = boundaries.select("share", "source", "needed", "bucket")
        child_buckets = join_on_keys(
            histogram, parent_buckets, ["source", "bucket"], "inner"
        )
        with_offsets = child_buckets.withColumn(
            "before", cumulative_size - F.col("size")
        )
        next_boundaries = with_offsets.filter(
            "before < needed AND needed <= before + size"
        )
        boundaries = materialize(
            next_boundaries.withColumns(
                {"needed": F.expr("needed - before"), "bucket": F.col("finer")}
            )
        )
        if boundaries.filter("first < last").isEmpty():
            break
        hashed_docs = materialize(
            join_on_keys(
                hashed_docs,
                boundaries.select("source", "bucket"),
                ["source", "bucket"],
                "left_semi",
            )
        )
    return boundaries.selectExpr(
        "share", "source", "first + int(2 * needed >= size) AS threshold"
    )
