"""Exact document self-join on the Jaccard similarity of word shingles.

1. Prefix filtering: count shingles across the corpus and order each set rarest first. Two sets can match only if their
   prefixes overlap, so documents whose prefix has only unique shingles (most documents) are pruned here.
2. Deduplication: collapse identical sets into one representative with a copy count.
3. Partitioning: index each set in one size-bounded cell, chosen so that similar sets are usually co-located. An
   inverted index from prefix tokens to cells determines which cells each set must probe.
4. Verification: each tile joins a cell's indexed sets with a bounded subset of its probe sets (see ``set_relations``).
   It emits only link counts and a spanning forest, never the matching pairs.

When only the connected components are needed, redundant links within a component can be skipped. Large clusters of
similar sets are then connected first using overlapping tiles, and step 3 skips probes between already connected sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.columns import total
from cardtrail.llm.set_relations import (
    IncrementalOverlapCounter,
    SkippingIndex,
    JaccardThreshold,
)
from cardtrail.llm.support.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_sums,
    find_runs,
    mix_hashes,
    sort_hashes,
)
from cardtrail.llm.support.batches import (
    BLOCK_BYTES,
    combine_batches,
    binary_cells,
    unpack_binary_array,
    iter_rows,
    to_list_array,
    map_batches,
)
from cardtrail.llm.support.components import connected_components
from cardtrail.llm.support.tables import choose_group_count, deduplicate_by_id
from cardtrail.llm.support.tally import read_totals, aggregate_counts
from cardtrail.llm.support.words import (
    unpack_word_block,
    ngram_hashes,
    build_word_blocks,
)
from cardtrail.storage.scratch import materialize, scratch_scope

CELL_VOLUME = 2**18

# Fixed volume added to each set's token count, so that the number of small sets per cell is also bounded.
_SET_OVERHEAD = 256

# A token packs the log2 of a shingle's frequency, followed by this many bits of the shingle's hash.
_HASH_BITS = 57

# For clusters spanning at most this many cells, a direct join costs about the same as connecting them first.
_HOT_TOKEN_CELLS = 8

_SET_SCHEMA = (
    "doc_id long, size long, fingerprint binary, top_frequency long, home long, volume long, "
    "prefix array<struct<token: long, reach: long>>, tokens binary"
)


def find_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    cell_volume: int = CELL_VOLUME,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (the number of other documents it matches directly). ASCII letters are lowercased, and
    shingles are identified by hash. A text with fewer than ``shingle_words`` words is a single shingle; a null or
    blank text has no shingles and matches nothing. Rows with a null id are dropped, and duplicate ids are resolved by
    keeping the greatest text.

    Identical sets add no comparisons, however many there are. A cluster of distinct but similar sets is split into
    tiles of about ``cell_volume`` tokens per side, but counting its links exactly is quadratic in the cluster size.
    ``find_near_duplicates`` finds the same components without that cost.
    """
    threshold = JaccardThreshold.of(similarity)
    with scratch_scope() as keep:
        sets = _build_ordered_sets(docs, shingle_words, threshold, block_bytes)
        members, distinct_sets = _deduplicate_sets(sets)
        edges = _find_edges_with_counts(distinct_sets, threshold, cell_volume)
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        grouped = members.join(
            materialize(link_counts.join(_find_components(edges), "node", "left")),
            "node",
            "left",
        )
        result = sets.select("doc_id", "size").join(grouped, "doc_id", "left")
        return keep(
            result.selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(root, node, doc_id) AS component_id",
                "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
            )
        )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    cell_volume: int = CELL_VOLUME,
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for the rows of ``find_similar_documents`` where the two differ.

    Components are still exact, and edge cases are handled the same way. Links are not counted, so the cost of a large
    near-duplicate cluster is linear in its size. Only a text that narrowly misses it is compared with every member.
    """
    threshold = JaccardThreshold.of(similarity)
    with scratch_scope() as keep:
        members, distinct_sets = _deduplicate_sets(
            _build_ordered_sets(docs, shingle_words, threshold, block_bytes)
        )
        grouped = members.join(
            _find_components(
                _find_spanning_edges(distinct_sets, threshold, cell_volume)
            ),
            "node",
            "left",
        )
        labelled = grouped.select(
            "doc_id", F.coalesce("root", "node").alias("component_id")
        )
        return keep(labelled.filter("doc_id != component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_similar_documents`` component, preserving all columns."""
    duplicates = find_near_duplicates(docs, shingle_words, similarity)
    unique_docs = deduplicate_by_id(docs, "doc_id", ["text"])
    return (
        unique_docs.select("doc_id", F.struct("*").alias("row"))
        .join(duplicates, "doc_id", "left_anti")
        .select("row.*")
    )


def _build_ordered_sets(
    docs: DataFrame, width: int, threshold: JaccardThreshold, block_bytes: int
) -> DataFrame:
    if width < 1:
        raise ValueError(f"a shingle needs at least one word, not {width}")
    with scratch_scope() as keep:
        unique_docs = deduplicate_by_id(docs, "doc_id", ["text"])
        blocks = build_word_blocks(
            unique_docs, {"doc_id": F.col("doc_id").cast("long")}, block_bytes
        )
        totals = aggregate_counts(
            blocks,
            partial(_count_block_shingles, width=width),
            blocks.agg(total("n_words")).first()[0],
        )
        return keep(
            map_batches(
                blocks.join(totals, "block", "left"),
                _order,
                _SET_SCHEMA,
                width=width,
                threshold=threshold,
            )
        )


def _extract_shingles(
    block: Mapping[str, pa.Scalar], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle, document index) pairs in a block, sorted by shingle."""
    words, lengths = unpack_word_block(block)
    skipped = np.clip(lengths - 1, 0, width - 1)
    full_ngrams = ngram_hashes(words, lengths, width)[
        concat_ranges(lengths_to_offsets(lengths)[:-1] + skipped, lengths - skipped)
    ]
    shingles, sort_indices = sort_hashes(full_ngrams)
    doc_indices = lengths_to_run_ids(lengths - skipped)[sort_indices]
    run_starts, _ = find_runs(shingles, doc_indices)
    return shingles[run_starts], doc_indices[run_starts]


def _count_block_shingles(
    block: Mapping[str, pa.Scalar], width: int
) -> tuple[np.ndarray, np.ndarray]:
    shingles, _ = _extract_shingles(block, width)
    run_starts, frequencies = find_runs(shingles)
    return shingles[run_starts], frequencies


def _order(
    batches: Iterable[pa.RecordBatch], width: int, threshold: JaccardThreshold
) -> Iterator[pa.RecordBatch]:
    for block in iter_rows(batches):
        doc_ids = block["doc_id"].values
        shingles, doc_indices = _extract_shingles(block, width)
        frequencies = np.repeat(read_totals(block["totals"]), find_runs(shingles)[1])
        sizes = np.bincount(doc_indices, minlength=len(doc_ids))
        lengths = np.bincount(doc_indices[frequencies > 1], minlength=len(doc_ids))
        lengths[lengths < threshold.smallest_partner(sizes)] = 0

        selected = np.flatnonzero((frequencies > 1) & (lengths > 0)[doc_indices])
        log_frequencies = np.frexp(frequencies[selected])[1].astype(np.int64)
        tokens = log_frequencies << _HASH_BITS | (
            shingles[selected] >> 64 - _HASH_BITS
        ).view(np.int64)
        sort_indices = np.lexsort((log_frequencies, doc_indices[selected]))
        selected = selected[sort_indices]
        tokens = tokens[sort_indices]

        # A set with a unique shingle cannot equal any other set, so salt its fingerprint with the document id.
        salts = np.where(
            lengths < sizes,
            mix_hashes(doc_ids.to_numpy().view(np.uint64)) | np.uint64(1),
            np.uint64(0),
        )
        checksums = [
            salts,
            run_sums(shingles[selected], lengths),
            run_sums(mix_hashes(shingles[selected]), lengths),
        ]
        fingerprints = binary_cells(
            np.column_stack(checksums).ravel(), np.full(len(sizes), len(checksums))
        )
        id_columns = {"doc_id": doc_ids, "size": sizes, "fingerprint": fingerprints}
        prefixes = _compute_prefixes(
            tokens, frequencies[selected], lengths, sizes, threshold
        )
        yield pa.record_batch(
            id_columns | prefixes | {"tokens": binary_cells(tokens, lengths)}
        )


def _compute_prefixes(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    lengths: np.ndarray,
    sizes: np.ndarray,
    threshold: JaccardThreshold,
) -> dict[str, np.ndarray | pa.Array]:
    """Compute each set's shared prefix tokens, their maximum frequency, and its partition key (``home``)."""
    prefix_lengths = np.where(
        lengths > 0, lengths - threshold.smallest_partner(sizes) + 1, 0
    )
    prefix_indices = concat_ranges(lengths_to_offsets(lengths)[:-1], prefix_lengths)
    doc_indices = lengths_to_run_ids(prefix_lengths)
    prefix = tokens[prefix_indices]
    max_match_sizes = threshold.reach(
        sizes[doc_indices], concat_ranges(sizes - lengths, prefix_lengths)
    )
    max_frequencies = np.zeros_like(sizes)
    partition_keys = np.zeros_like(sizes)
    np.maximum.at(max_frequencies, doc_indices, frequencies[prefix_indices])
    # Near duplicates differ in their rarest tokens but share the first token in the prefix's highest frequency bucket.
    np.maximum.at(partition_keys, doc_indices, prefix ^ (2**_HASH_BITS - 1))
    entries = to_list_array(
        pa.StructArray.from_arrays([prefix, max_match_sizes], ["token", "reach"]),
        prefix_lengths,
    )
    return {
        "top_frequency": max_frequencies,
        "home": partition_keys,
        "volume": lengths + _SET_OVERHEAD,
        "prefix": entries,
    }


def _deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each document's representative ``node``, and the representative sets that may match another set."""
    candidates = sets.filter("top_frequency > 1")
    groups = candidates.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")
    )
    members = materialize(
        candidates.select("doc_id", "fingerprint").join(
            materialize(groups), "fingerprint"
        )
    )
    representatives = members.filter("doc_id = node").select("doc_id", "copies")
    return members, materialize(
        candidates.join(representatives, "doc_id").filter("top_frequency > copies")
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.filter("node != root"))


def _find_edges_with_counts(
    sets: DataFrame, threshold: JaccardThreshold, cell_volume: int
) -> DataFrame:
    """Return edges from ``node`` to ``root``, where ``root <= node``, with partial link counts in ``links``."""
    entries = _explode_prefixes(sets, cell_volume).withColumn("root", F.col("doc_id"))
    candidate_cells = _find_candidate_cells(
        entries, _filter_index_entries(entries), ["token"]
    )
    return _join_tiles(
        _assign_tiles(candidate_cells, cell_volume), sets, threshold, count_links=True
    )


def _find_spanning_edges(
    sets: DataFrame, threshold: JaccardThreshold, cell_volume: int
) -> DataFrame:
    """Return enough (``node``, ``root``) edges to produce the same components as ``_find_edges_with_counts``."""
    hot_sets = sets.filter(
        (F.col("top_frequency") - F.col("copies")) * F.col("volume")
        > _HOT_TOKEN_CELLS * cell_volume
    )
    if hot_sets.isEmpty():
        return _find_edges_with_counts(sets, threshold, cell_volume)
    hot_components = _find_components(
        _join_tiles(
            _assign_hot_token_tiles(hot_sets, cell_volume),
            sets,
            threshold,
            count_links=False,
        )
    )
    entries = _explode_prefixes(
        sets.join(hot_components.withColumnRenamed("node", "doc_id"), "doc_id", "left"),
        cell_volume,
    )
    candidate_cells = _find_cross_group_candidate_cells(
        entries.withColumn("root", F.coalesce("root", "doc_id"))
    )
    return hot_components.unionByName(
        _join_tiles(
            _assign_tiles(candidate_cells, cell_volume),
            sets,
            threshold,
            count_links=False,
        ).drop("links")
    )


def _assign_hot_token_tiles(sets: DataFrame, cell_volume: int) -> DataFrame:
    """Hash each set to a tile for each of the first two tokens in its prefix's highest frequency bucket.

    The tiles overlap, so their links connect nearly all of a dense cluster. The set with the fewest rare tokens is
    replicated to every tile of a token, because variants that do not match each other often all match the original.
    """
    tokens = F.col("prefix.token")
    common_tokens = F.filter(
        tokens,
        lambda token: F.shiftright(token, _HASH_BITS)
        == F.shiftright("home", _HASH_BITS),
    )
    typicality = F.struct(F.size(common_tokens) / F.size(tokens), "doc_id").alias(
        "typicality"
    )
    cells = materialize(
        sets.select(
            "doc_id",
            "volume",
            typicality,
            F.explode(F.slice(common_tokens, 1, 2)).alias("cell"),
        )
    )
    partitioned = materialize(_split_by_volume(cells, "cell", cell_volume))
    representatives = partitioned.groupBy("cell", "parts").agg(
        F.max_by("doc_id", "typicality").alias("doc_id")
    )
    replicated = representatives.selectExpr(
        "doc_id", "cell", "explode(sequence(0, parts - 1)) AS part"
    )
    assignments = (
        partitioned.select("doc_id", "cell", "part").union(replicated).distinct()
    )
    return assignments.selectExpr(
        "doc_id",
        "doc_id AS root",
        "cell",
        "part AS tile",
        "true AS resides",
        "true AS probes",
    )


def _explode_prefixes(sets: DataFrame, cell_volume: int) -> DataFrame:
    """Return one row per prefix ``token`` of each set, with its ``reach`` and the set's ``home_cell``."""
    n_cells = choose_group_count(
        sets.sparkSession, sets.agg(total("volume")).first()[0], cell_volume
    )
    partitioned = _split_by_volume(sets.drop("tokens"), "home", cell_volume)
    return partitioned.select(
        "*",
        F.pmod(F.xxhash64("home", "part"), F.lit(n_cells)).alias("home_cell"),
        F.inline("prefix"),
    )


def _filter_index_entries(entries: DataFrame) -> DataFrame:
    """Keep the prefix entries needed to find a set when probing with one of equal or greater size."""
    return entries.filter("reach >= size")


def _find_candidate_cells(
    probe_entries: DataFrame, index_entries: DataFrame, join_keys: list[str]
) -> DataFrame:
    """For each set, find every ``cell`` whose ``index_entries`` match one of its ``probe_entries`` on ``join_keys``."""
    by_cell = index_entries.groupBy(*join_keys, F.col("home_cell").alias("cell"))
    cell_index = materialize(
        by_cell.agg(
            F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
        )
    )
    candidates = probe_entries.join(cell_index, join_keys).filter(
        "least_size <= least(size, reach) AND most_reach >= size"
    )
    return candidates.selectExpr(
        "doc_id", "root", "volume", "cell", "cell = home_cell AS resides"
    )


def _find_cross_group_candidate_cells(entries: DataFrame) -> DataFrame:
    """Like ``_find_candidate_cells``, but a token's largest known group probes only cells of sets outside it."""
    group_sizes = entries.filter("root != doc_id").groupBy("token", "root").count()
    largest_groups = materialize(
        group_sizes.groupBy("token").agg(
            F.max_by("root", F.struct("count", "root")).alias("largest")
        )
    )
    flagged = entries.join(largest_groups, "token", "left").withColumn(
        "inside", F.col("root").eqNullSafe(F.col("largest"))
    )
    probe_flags = F.when(
        F.col("root") != F.col("largest"), F.lit([False, True])
    ).otherwise(F.lit([False]))
    candidate_cells = _find_candidate_cells(
        flagged,
        _filter_index_entries(flagged).withColumn("inside", F.explode(probe_flags)),
        ["token", "inside"],
    )
    return candidate_cells.union(
        _filter_index_entries(entries).selectExpr(
            "doc_id", "root", "volume", "home_cell", "true"
        )
    )


def _assign_tiles(candidate_cells: DataFrame, cell_volume: int) -> DataFrame:
    """Partition each cell's probe sets into tiles and replicate its indexed sets to every tile."""
    tiles = F.when(
        F.col("resides"), F.sequence(F.lit(0), F.col("parts") - 1)
    ).otherwise(F.array("part"))
    tiled = _split_by_volume(
        materialize(candidate_cells.distinct()), "cell", cell_volume
    ).withColumn("tile", F.explode(tiles))
    return tiled.selectExpr(
        "doc_id", "root", "cell", "tile", "resides", "tile = part AS probes"
    )


def _join_tiles(
    assignments: DataFrame,
    sets: DataFrame,
    threshold: JaccardThreshold,
    count_links: bool,
) -> DataFrame:
    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, threshold, count_links)

    tiled_sets = assignments.join(
        sets.select("doc_id", "size", "copies", "home", "tokens"), "doc_id"
    )
    return materialize(
        tiled_sets.groupBy("cell", "tile").applyInArrow(
            join_tile, "node long, root long, links long"
        )
    )


def _split_by_volume(sets: DataFrame, key: str, target_volume: int) -> DataFrame:
    """Hash-partition each key's sets into enough ``parts`` to keep every ``part`` close to ``target_volume``."""
    part_counts = (
        sets.groupBy(key)
        .agg(F.ceil(F.sum("volume") / target_volume).alias("parts"))
        .filter("parts > 1")
    )
    with_part_counts = sets.join(materialize(part_counts), key, "left").fillna(
        {"parts": 1}
    )
    return with_part_counts.withColumn(
        "part", F.pmod(F.xxhash64("doc_id", key), "parts")
    )


def _join_tile(
    tile: pa.Table, threshold: JaccardThreshold, count_links: bool
) -> pa.Table:
    # This order puts similar sets next to each other, so a probe can reuse an earlier probe's overlap counts.
    sets = combine_batches(
        tile.sort_by([("home", "ascending"), ("size", "ascending")]).to_batches()
    )
    ids, sizes, copies = (
        sets[name].to_numpy() for name in ("doc_id", "size", "copies")
    )
    tokens, lengths = unpack_binary_array(sets["tokens"], np.int64)
    offsets = lengths_to_offsets(lengths)
    indexed_rows = np.flatnonzero(sets["resides"].to_numpy(zero_copy_only=False))
    indexed_tokens = tokens[concat_ranges(offsets[indexed_rows], lengths[indexed_rows])]
    index = SkippingIndex(
        indexed_tokens, lengths[indexed_rows], sizes[indexed_rows], threshold
    )
    overlaps = IncrementalOverlapCounter(indexed_tokens, lengths[indexed_rows])

    ranks = np.argsort(np.lexsort((ids, sizes)))
    roots = sets["root"].to_numpy().copy()
    link_counts = np.zeros(len(ids), np.int64)
    for probe in np.flatnonzero(sets["probes"].to_numpy(zero_copy_only=False)):
        probe_tokens = tokens[offsets[probe] : offsets[probe + 1]]
        candidates = index.candidates(probe_tokens, sizes[probe])
        candidates = candidates[ranks[indexed_rows[candidates]] < ranks[probe]]
        if not count_links:
            candidates = candidates[roots[indexed_rows[candidates]] != roots[probe]]
        if not len(candidates):
            continue
        candidate_rows = indexed_rows[candidates]
        matches = candidate_rows[
            threshold.is_met(
                overlaps.of(probe_tokens, candidates),
                sizes[probe],
                sizes[candidate_rows],
            )
        ]
        link_counts[probe] += copies[matches].sum()
        link_counts[matches] += copies[probe]
        if np.any(roots[matches] != roots[probe]):
            merged_roots = np.unique(np.append(roots[matches], roots[probe]))
            roots[np.isin(roots, merged_roots)] = merged_roots[0]
    return pa.table({"node": ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )
