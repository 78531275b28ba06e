"""Exact Jaccard self-join on word shingles, using a size-aware heavy-light join (Deng, Tao and Li, SIGMOD 2018).

Documents with identical shingle sets are deduplicated first. Two distinct sets that meet the similarity threshold share
two shingles in their prefixes (the rarest shingles of each set). Candidate pairs are generated in two ways:

- a *light* set enumerates the two-shingle subsets of its prefix and is paired with the light sets that share one;
- a *heavy* set scans the posting list of each prefix shingle and counts its overlap with every other set.

The number of subsets is quadratic in the set size, while scan cost grows with posting list length. The size threshold
between light and heavy is chosen to minimize the estimated cost for the input corpus.

Candidate pairs are never shuffled. Each posting list is anchored at its smallest set ID, and a set is shuffled once to
each of its anchors, where the lists are scanned and the candidates verified. Only link counts and a spanning forest are
returned. An anchor with too many sets for one task, such as a large near-duplicate cluster, is split into tiles.

Counting a cluster's links is quadratic in its size, but finding its members is not. When only groups are needed, a
first pass over three tiles per set connects most of each cluster. A second pass compares the remaining sets against all
others, so the only comparisons skipped are those that cannot change group membership.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    inline,
    lit,
    log,
    log2,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.functions.columns import or_zero, record
from tillroll.llm.arrays import sizes_to_offsets, from_binary, ranges
from tillroll.llm.expressions import null_to_empty
from tillroll.llm.frames import (
    identity,
    skew_safe_lookup_join,
    row_number,
    id_rank_nulls_last,
    checkpoint_to_parquet,
    checkpoint_in_small_batches,
    replicate_rows_by_identity,
)
from tillroll.llm.shingle_sets import PREFIX_OVERLAP, ShingleSets
from tillroll.llm.tally import CHUNK_BYTES, aggregate_corpus
from tillroll.llm.tiles import (
    TILE_KEYS,
    build_all_pairs_tiles,
    filter_anchors_beyond_ring,
    assign_blocks,
    build_cross_component_tiles,
    build_ring_tiles,
)
from tillroll.operators.components import connected_components
from tillroll.operators.skew import HotKeys, salted_join
from tillroll.session import get_shuffle_partitions

# Cost of shuffling one signature, relative to scanning one posting list entry in memory.
SIGNATURE_COST = 300.0


@dataclass(frozen=True)
class JaccardJoin:
    """Links two documents if the Jaccard similarity of their shingle sets is at least ``min_percent``.

    The remaining fields affect only speed and memory. ``heavy_from`` overrides the minimum size of a heavy set, each
    tile holds two blocks of about ``block_shingles`` shingles, and texts are shingled in chunks of ``chunk_bytes``.
    """

    shingle_words: int = 5
    min_percent: int = 80
    heavy_from: int | None = None
    block_shingles: int = 1 << 20
    chunk_bytes: int = CHUNK_BYTES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 < self.min_percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and a similarity is over 50 and up to 100 percent"
            )

    def groups(self, docs: DataFrame, *, count_links: bool = True) -> DataFrame:
        """Return each row's ``n_shingles``, its ``n_links`` to other rows, and its near-duplicate group.

        ``component_id`` is the smallest document ID in the group, and exactly one row with that ID is marked ``kept``.
        Null or blank texts have no links. Otherwise, duplicate rows link to each other like any identical texts. If
        ``count_links`` is false, ``n_links`` is omitted; the groups are the same, and large clusters are much cheaper.
        """
        texts = docs.select(identity(), null_to_empty("text").alias("text"))
        shingled = aggregate_corpus(
            ShingleSets(self.shingle_words, self.min_percent), texts, self.chunk_bytes
        )
        shingled = checkpoint_in_small_batches(
            shingled.select(row_number(), "*"), "shingle-sets"
        )

        doc_id = col("identity.doc_id")
        row_key = record(
            rank=id_rank_nulls_last(doc_id), identity="identity", row="row"
        )
        distinct_sets = shingled.dropna(subset=["fingerprint"]).groupBy("fingerprint")
        distinct_sets = distinct_sets.agg(
            F.min(row_key).alias("first"), F.sum("repeats").alias("copies")
        )
        distinct_sets = checkpoint_to_parquet(
            distinct_sets.withColumn("set_id", col("first.row")), "equal-sets"
        )

        linkable = shingled.dropna(subset=["postings"]).withColumnRenamed(
            "row", "set_id"
        )
        prefixes = linkable.select("set_id", "size", "prefix", "postings")
        sets = checkpoint_to_parquet(
            prefixes.join(distinct_sets.select("set_id", "copies"), "set_id"),
            "prefixes",
        )
        linked = self._linked_sets(
            sets, linkable.select("set_id", "shingles"), shingled.count(), count_links
        )

        with_groups = skew_safe_lookup_join(
            shingled,
            _assign_duplicate_groups(distinct_sets, linked),
            ["fingerprint"],
            "left",
            spread_by="row",
        )
        representative = coalesce("leader", row_key)
        return with_groups.withColumn(
            "repeat", explode(sequence(lit(1), "repeats"))
        ).select(
            doc_id.alias("doc_id"),
            col("size").alias("n_shingles"),
            representative["identity"]["doc_id"].alias("component_id"),
            *([or_zero("n_links").alias("n_links")] if count_links else []),
            ((representative["row"] == col("row")) & (col("repeat") == 1)).alias(
                "kept"
            ),
            "identity",
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Remove near duplicates, returning the rows that ``groups`` marks as ``kept``, unchanged."""
        groups = self.groups(docs, count_links=False)
        return replicate_rows_by_identity(
            docs, groups.select("identity", col("kept").cast("int").alias("copies"))
        )

    def _linked_sets(
        self, sets: DataFrame, shingles: DataFrame, num_docs: int, count_links: bool
    ) -> DataFrame:
        """Return each linked set with its ``component`` and, if counted, its number of linked documents (``links``)."""
        heavy_from = (
            choose_heavy_threshold(sets, num_docs)
            if self.heavy_from is None
            else self.heavy_from
        )
        sets = sets.withColumn("is_heavy", col("size") >= heavy_from)
        signatures = checkpoint_to_parquet(
            self._anchored_signatures(sets, heavy_from), "signatures"
        )
        set_anchors = signatures.select(
            "set_id",
            "size",
            "by_subset",
            explode(array_distinct("anchors")).alias("anchor"),
        )
        blocks = assign_blocks(set_anchors, self.block_shingles)
        matcher = _TileMatcher(
            sets, signatures, shingles, self.min_percent, count_links
        )
        if count_links:
            matches = matcher.matches(build_all_pairs_tiles(blocks))
            link_counts = matches.groupBy(col("node").alias("set_id")).agg(
                F.sum("links").alias("links")
            )
            return _find_components(matches).join(link_counts, "set_id")

        components = _find_components(matcher.matches(build_ring_tiles(blocks)))
        unresolved = filter_anchors_beyond_ring(blocks)
        if not unresolved.isEmpty():
            components = checkpoint_to_parquet(components, "components")
            cross_matches = matcher.matches(
                build_cross_component_tiles(unresolved, components, self.block_shingles)
            )
            components = _merge_components(components, _find_components(cross_matches))
        return components.withColumn("links", lit(None).cast("bigint"))

    def _anchored_signatures(self, sets: DataFrame, heavy_from: int) -> DataFrame:
        """Return ``signatures`` shared with a size-compatible set, and their ``anchors``, per set and signature type.

        Light sets use two-shingle subsets as signatures. Heavy sets, and light sets large enough to match them, use
        single shingles.
        """
        size = col("size")
        by_subset = record(
            by_subset=lit(True),
            signatures=when(~col("is_heavy"), _hash_prefix_pairs(col("prefix"))),
        )
        can_match_heavy = 100 * size >= self.min_percent * heavy_from
        by_shingle = record(
            by_subset=lit(False), signatures=when(can_match_heavy, col("prefix"))
        )
        # Two sets can meet the threshold only if their sizes fall in the same or adjacent bands.
        band = floor(log(size) / math.log(101 / self.min_percent))
        postings = sets.select(
            "set_id", size, band.alias("band"), inline(array(by_subset, by_shingle))
        )
        postings = postings.withColumn("signature", explode("signatures")).drop(
            "signatures"
        )

        signature_window = Window.partitionBy("by_subset", "signature")
        posting_lists = (
            postings.groupBy("by_subset", "signature", "band")
            .agg(count("*").alias("sets"), F.min("set_id").alias("anchor"))
            .withColumn(
                "sets",
                F.sum("sets").over(
                    signature_window.orderBy("band").rangeBetween(-1, 1)
                ),
            )
            .filter("sets > 1")
            .withColumn("anchor", F.min("anchor").over(signature_window))
        )
        anchored = skew_safe_lookup_join(
            postings,
            posting_lists,
            ["by_subset", "signature", "band"],
            spread_by="set_id",
        )
        entries = collect_list(struct("signature", "anchor"))
        return anchored.groupBy("set_id", "by_subset", "size").agg(
            entries["signature"].alias("signatures"), entries["anchor"].alias("anchors")
        )


@dataclass(frozen=True)
class _TileMatcher:
    """Joins each set's signatures, metadata and shingles to its tiles, then compares the sets within each tile."""

    sets: DataFrame
    signed: DataFrame
    shingles: DataFrame
    min_percent: int
    count_links: bool

    def matches(self, tiles: DataFrame) -> DataFrame:
        """Return a row per tile and matched ``node``: its linked document count (``links``) and a connected node."""
        join = partial(
            salted_join,
            how="inner",
            hot=HotKeys.find(tiles, "set_id"),
            spread_by=TILE_KEYS,
        )
        enriched = join(tiles, self.signed.drop("size"), ["set_id", "by_subset"])
        enriched = join(
            enriched,
            self.sets.select("set_id", "size", "copies", "is_heavy"),
            ["set_id"],
        )
        enriched = join(enriched, self.shingles, ["set_id"])
        min_percent = self.min_percent
        count_links = self.count_links

        def match_tile(tile: pa.Table) -> pa.Table:
            return _match_tile(tile, min_percent, count_links)

        # Tiles are compute-heavy relative to their byte size, so set the partition count instead of relying on AQE.
        repartitioned = enriched.repartition(
            get_shuffle_partitions(tiles.sparkSession), *TILE_KEYS
        )
        matched = repartitioned.groupBy(*TILE_KEYS).applyInArrow(
            match_tile, "node long, links long, connected_to long"
        )
        return checkpoint_in_small_batches(matched, "matches")


def choose_heavy_threshold(sets: DataFrame, num_docs: int) -> int:
    """Return the heavy-set size threshold with the lowest estimated cost, using four size buckets per power of two.

    A heavy set's cost covers its prefix shingles and their posting lists. A light set's cost covers its subsets and
    their posting lists, whose lengths are estimated by assuming that shingles occur independently.
    """
    prefix_length = F.size("prefix").cast("double")
    subset_postings = (col("postings") / prefix_length) ** 2 / max(num_docs, 1)
    light_cost = (
        prefix_length * (prefix_length - 1) / 2 * (SIGNATURE_COST + subset_postings)
    )
    heavy_cost = prefix_length * SIGNATURE_COST + col("postings")
    buckets = sorted(
        sets.groupBy(floor(4 * log2("size")))
        .agg(F.max("size") + 1, F.sum(light_cost - heavy_cost))
        .collect()
    )
    extra_costs = accumulate((cost_delta for _, _, cost_delta in buckets), initial=0.0)
    return min(zip(extra_costs, [0, *(boundary for _, boundary, _ in buckets)]))[1]


def _hash_prefix_pairs(prefix: Column) -> Column:
    """Hash every pair of shingles in a prefix. Prefixes share a global order, so equal pairs have equal hashes."""

    def hash_with_preceding(second: Column, position: Column) -> Column:
        return transform(
            F.slice(prefix, 1, position), lambda first: xxhash64(first, second)
        )

    return flatten(transform(prefix, hash_with_preceding))


def _find_components(matches: DataFrame) -> DataFrame:
    edges = matches.select(col("node").alias("a"), col("connected_to").alias("b"))
    return connected_components(edges).select(col("node").alias("set_id"), "component")


def _merge_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply ``merges``, which maps existing component IDs and previously unlinked set IDs to merged components."""
    merges = checkpoint_to_parquet(merges, "unions")
    relabeled = skew_safe_lookup_join(
        components,
        merges.toDF("component", "union"),
        ["component"],
        "left",
        spread_by="set_id",
    )
    newly_linked = merges.join(components, "set_id", "left_anti")
    return relabeled.select(
        "set_id", coalesce("union", "component").alias("component")
    ).unionByName(newly_linked)


def _assign_duplicate_groups(distinct_sets: DataFrame, linked: DataFrame) -> DataFrame:
    """Return each ``fingerprint`` with its per-document ``n_links`` and its group's representative (``leader``)."""
    members = checkpoint_to_parquet(
        linked.join(distinct_sets.select("set_id", "first"), "set_id"), "linked-sets"
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    with_representative = skew_safe_lookup_join(
        members.drop("first"), representatives, ["component"], spread_by="set_id"
    )
    return distinct_sets.join(with_representative, "set_id", "left").select(
        "fingerprint",
        (col("copies") - 1 + or_zero("links")).alias("n_links"),
        coalesce("leader", "first").alias("leader"),
    )


def _match_tile(tile: pa.Table, min_percent: int, count_links: bool) -> pa.Table:
    """Probe each set's posting lists for smaller sets in the other block, and verify those with enough overlap.

    A pair can occur under several anchors. It is counted only at the lowest one.
    """
    tile = tile.sort_by([("size", "ascending"), ("set_id", "ascending")])
    by_subset, anchor, low_block, high_block = (
        tile[name][0].as_py() for name in TILE_KEYS
    )
    nodes, sizes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "size", "copies", "block")
    )

    signatures, anchors = (
        tile[name].combine_chunks().flatten().to_numpy()
        for name in ("signatures", "anchors")
    )
    signature_counts = tile["signatures"].combine_chunks().value_lengths().to_numpy()
    sig_offsets = sizes_to_offsets(signature_counts)
    sort_order = np.argsort(signatures, kind="stable")
    postings = np.repeat(np.arange(len(sizes)), signature_counts)[sort_order]
    list_starts = np.searchsorted(signatures[sort_order], signatures)
    num_preceding = np.argsort(sort_order) - list_starts
    # Each set has three overlap counters: for posting lists with a lower anchor, this anchor and a higher anchor.
    counter_indices = 3 * postings + np.sign(anchors[sort_order] - anchor) + 1

    hashes, shingle_offsets = from_binary(tile["shingles"], np.int64)
    vocabulary, shingles = np.unique(hashes, return_inverse=True)
    lengths = np.diff(shingle_offsets)
    in_probe = np.zeros(len(vocabulary), bool)

    def verify_candidates(candidates: np.ndarray) -> np.ndarray:
        hits = in_probe[
            shingles[ranges(shingle_offsets[candidates], lengths[candidates])]
        ]
        overlap = np.add.reduceat(
            hits, sizes_to_offsets(lengths[candidates])[:-1], dtype=np.int64
        )
        return candidates[overlap >= min_overlap[candidates]]

    link_counts = np.zeros(len(sizes), np.int64)
    roots = np.arange(len(sizes))
    for probe in np.flatnonzero(tile["is_heavy"].to_numpy() | by_subset):
        entries = ranges(
            list_starts[sig_offsets[probe] : sig_offsets[probe + 1]],
            num_preceding[sig_offsets[probe] : sig_offsets[probe + 1]],
        )
        lower_hits, anchor_hits, higher_hits = (
            np.bincount(counter_indices[entries], minlength=3 * len(sizes))
            .reshape(-1, 3)
            .T
        )
        is_candidate = (
            (lower_hits == 0)
            & (anchor_hits > 0)
            & (anchor_hits + higher_hits >= (1 if by_subset else PREFIX_OVERLAP))
        )
        is_candidate &= (blocks != blocks[probe]) | (low_block == high_block)
        min_overlap = -(-min_percent * (sizes + sizes[probe]) // (100 + min_percent))
        candidates = np.flatnonzero(
            is_candidate & (np.minimum(lengths, lengths[probe]) >= min_overlap)
        )
        if not len(candidates):
            continue
        probe_shingles = shingles[shingle_offsets[probe] : shingle_offsets[probe + 1]]
        in_probe[probe_shingles] = True
        linked = (
            verify_candidates(candidates)
            if count_links
            else _find_match_per_root(candidates, roots, verify_candidates)
        )
        in_probe[probe_shingles] = False
        link_counts[probe] += copies[linked].sum()
        link_counts[linked] += copies[probe]
        roots[np.isin(roots, roots[linked])] = roots[probe]
    return pa.table(
        {"node": nodes, "links": link_counts, "connected_to": nodes[roots]}
    ).filter(link_counts > 0)


def _find_match_per_root(
    candidates: np.ndarray,
    roots: np.ndarray,
    verify_candidates: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return at least one match per root that has any. Verify one candidate per root, and the rest only if it fails."""
    _, first_indices = np.unique(roots[candidates], return_index=True)
    matched = verify_candidates(candidates[first_indices])
    remaining = np.delete(candidates, first_indices)
    remaining = remaining[~np.isin(roots[remaining], roots[matched])]
    return (
        np.concatenate([matched, verify_candidates(remaining)])
        if len(remaining)
        else matched
    )
