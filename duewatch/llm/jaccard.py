"""Exact Jaccard similarity self-join on documents' word n-gram sets, using prefix filtering and prefix trees.

1. Sort all sets in one global order, rarest n-grams first, so each set is a path in a corpus-wide trie.
   Identical sets are deduplicated.
2. Generate candidates by prefix filtering: similar sets must share a prefix key, a pair of consecutive n-grams near
   the start of the set. Each shared key maps to a bucket (the `home` column), identified by the minimum ID of the
   sets with that key. Each set is assigned to the buckets of its prefix keys. Near-duplicates share most keys, so
   a set lands in few buckets.
3. Build a prefix tree for each bucket and self-join its sets in one traversal. The output is a spanning forest
   of the similarity graph rather than every matching pair.
4. Split buckets that are too large for one task into blocks, and join each block with a pivot set. Sets connected
   to the pivot need no further comparison with each other, so the cost of a near-duplicate cluster is linear in its
   size. Only unresolved sets (the `open` column) are compared with all blocks. If many remain, the set with the most
   matches is tried as a second pivot, and exact counts prune sets that only share a passage or a template.
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from math import floor

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from duewatch.llm.blocks import to_list_array, map_texts, get_text_bytes
from duewatch.llm.frames import (
    TEXT_KEY,
    join_by_text,
    pack_row,
    skew_join,
    stored,
    stores_only_result,
    text_key,
    unpack_row,
)
from duewatch.llm.hashing import mix64
from duewatch.llm.prefix_tree import PrefixTree
from duewatch.llm.shingles import compute_frequency_levels, build_ordered_shingle_sets
from duewatch.scale.components import connected_components
from duewatch.scale.joins import lookup_join

# Approximate maximum number of sets per block, regardless of how small the sets are.
_SETS_PER_BLOCK = 1024


class JaccardJoin:
    """Match documents whose word n-gram sets meet a Jaccard similarity threshold.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than `n` words is treated as a
    single n-gram. A null text or one with no words has an empty set and matches nothing. Texts are never
    truncated. N-grams are compared by their 60-bit hashes.

    Args:
        n: Number of words per n-gram.
        threshold: Minimum similarity, interpreted as an exact decimal.
        block_ngrams: Number of n-grams per block. A task holds two blocks at a time.
        counter_bits: N-gram frequencies are estimated with 2 ** `counter_bits` counters, broadcast as one byte each.
            Neither this nor `block_ngrams` affects the result.
    """

    def __init__(
        self,
        n: int = 5,
        threshold: float = 0.8,
        block_ngrams: int = 1 << 19,
        counter_bits: int = 22,
    ) -> None:
        if n < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "n must be at least 1, and the threshold above 0 and at most 1"
            )
        self._n = n
        self._threshold = Fraction(threshold).limit_denominator(10**9)
        self._block_ngrams = block_ngrams
        self._counter_bits = counter_bits

    def classes(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum ID in its connected component.

        Duplicate rows match each other. Rows that share only an ID are separate documents. Non-null IDs take
        precedence, so `component_id` is null only if every ID in the component is null.

        Args:
            count_links: Also return `n_links`, the number of other rows that the row matches directly. This compares
                all block pairs in a large bucket, so the cost is quadratic in the bucket's distinct texts.
        """
        columns = ["doc_id", "n_shingles", F.col("keeper.doc_id").alias("component_id")]
        return self._classify(docs, count_links).select(
            *columns, *(["n_links"] if count_links else [])
        )

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping the full row with the minimum ID in each cluster.

        Rows with no words are always kept. Null IDs sort last, and ties are broken by row hashes.
        """
        representatives = self._classify(docs, count_links=False).filter(
            F.col("keeper").eqNullSafe(_document_sort_key())
        )
        retained_keys = representatives.groupBy(*TEXT_KEY).agg(
            (F.max("n_shingles") == 0).alias("wordless")
        )
        tiebreaker = F.xxhash64(F.to_json(pack_row().dropFields("text"))).alias("tie")
        row_id = F.monotonically_increasing_id().alias("place")
        rows = join_by_text(
            docs.select(pack_row(), *text_key(), tiebreaker, row_id), retained_keys
        )
        # Each row with no words gets its own window partition. A task shuffles only its first row per window partition.
        dedup_window = Window.partitionBy(
            *TEXT_KEY, F.when(F.col("wordless"), F.col("place"))
        ).orderBy("tie")
        return unpack_row(
            rows.withColumn("copy", F.row_number().over(dedup_window)).filter(
                "copy = 1"
            )
        )

    @stores_only_result
    def _classify(self, docs: DataFrame, count_links: bool) -> DataFrame:
        """Return each input row's keys, match count and cluster representative (`keeper`)."""
        texts = docs.select("doc_id", *text_key(), "text")
        levels = docs.sparkSession.sparkContext.broadcast(
            compute_frequency_levels(texts, self._n, self._counter_bits)
        )
        worker = _JaccardWorker(self._n, self._threshold, levels)
        summary_schema = "n_shingles long, digest binary, steps array<long>"
        summaries = stored(
            map_texts(texts, lambda: worker.describe, summary_schema, keep_text=False)
        )
        distinct_sets = stored(
            summaries.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(
                F.count("*").alias("copies"),
                F.min(_document_sort_key()).alias("keeper"),
            )
        )
        forests = self._join_homes(
            _build_set_assignments(summaries, distinct_sets, texts), worker, count_links
        )
        clusters = _assign_set_clusters(distinct_sets, forests)
        clustered = skew_join(
            summaries.drop("steps"), clusters, ["digest"], "left"
        ).drop("digest")
        return clustered.withColumn(
            "keeper", F.coalesce("keeper", _document_sort_key())
        ).fillna(0, "n_links")

    def _join_homes(
        self, assignments: DataFrame, worker: _JaccardWorker, count_links: bool
    ) -> DataFrame:
        """Self-join each bucket and return the spanning forests. `links` is complete only if `count_links` is set."""
        is_pivot = _path() == F.col("home")
        assignments = assignments.withColumns(
            {"pivot": is_pivot, "open": is_pivot | F.lit(count_links)}
        )
        forests, large_buckets = self._join_tiles(assignments, worker)
        if count_links or large_buckets.isEmpty():
            return forests

        pending = stored(
            _update_assignments_after_pivot_join(
                lookup_join(assignments, large_buckets, "home", "semi"), forests
            )
        )
        pending, oversized = self._split_off_crowds(pending)
        if oversized is not None:
            hub_forests, _ = self._join_tiles(
                stored(self._with_hub_as_pivot(oversized)), worker
            )
            forests = forests.unionByName(hub_forests)
            reduced, oversized = self._split_off_crowds(
                stored(_update_assignments_after_pivot_join(oversized, hub_forests))
            )
            pending = pending.unionByName(reduced)
        if oversized is not None:
            pending = pending.unionByName(self._without_loners(oversized, worker))
        unresolved_buckets = stored(pending.filter("open").select("home").distinct())
        if unresolved_buckets.isEmpty():
            return forests
        return forests.unionByName(
            self._join_tiles(
                lookup_join(pending, unresolved_buckets, "home", "semi"), worker
            )[0]
        )

    def _split_off_crowds(
        self, assignments: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split assignments into buckets whose unresolved sets fit in one block and the rest (None if empty)."""
        oversized = stored(
            self._loads(assignments).filter("open_blocks > 1").select("home")
        )
        if oversized.isEmpty():
            return assignments, None
        return lookup_join(assignments, oversized, "home", "anti"), lookup_join(
            assignments, oversized, "home", "semi"
        )

    def _with_hub_as_pivot(self, assignments: DataFrame) -> DataFrame:
        """Use each bucket's hub as its pivot, dropping buckets that have none.

        The hub is the highest-degree set among those that matched at least a quarter of their block. This handles
        edited copies that all match the original but not each other.
        """
        hub_candidates = assignments.filter(F.col("partners") * self._load() >= 1 / 4)
        hubs = hub_candidates.groupBy("home").agg(
            F.max_by(_path(), F.struct("partners", "digest")).alias("hub")
        )
        is_hub = _path() == F.col("hub")
        return (
            lookup_join(assignments, hubs, "home", "inner")
            .withColumns({"pivot": is_hub, "open": is_hub})
            .drop("hub")
        )

    def _without_loners(
        self, assignments: DataFrame, worker: _JaccardWorker
    ) -> DataFrame:
        """Prune sets that cannot match any other set in their bucket.

        N-grams unique to one set in a bucket count toward every union with it but never the intersection. Any other
        set adds at least the bucket's minimum number of unshared n-grams, which gives an upper bound on similarity.
        """
        members = assignments.select("home", "digest", "n_shingles", "text")
        shingle_sets = map_texts(
            members, lambda: worker.list_items, "items array<long>", keep_text=False
        )
        shingles = shingle_sets.select(
            "home", _path().alias("path"), "items"
        ).withColumn("items", F.explode("items"))
        frequencies = shingles.groupBy("home", "items").agg(
            F.count("*").alias("holders"), F.min("path").alias("path")
        )
        unshared = (
            frequencies.filter("holders = 1")
            .groupBy("home", "path")
            .agg(F.count("*").alias("unshared"))
        )
        set_stats = (
            members.drop("text")
            .withColumn("path", _path())
            .join(unshared, ["home", "path"], "left")
        )
        set_stats = stored(set_stats.fillna(0, "unshared"))

        min_unshared = set_stats.groupBy("home").agg(F.min("unshared").alias("fewest"))
        max_overlap = F.col("n_shingles") - F.col("unshared")
        min_union = F.col("n_shingles") + F.col("fewest")
        below_threshold = (
            max_overlap * self._threshold.denominator
            < min_union * self._threshold.numerator
        )
        unmatchable = lookup_join(set_stats, min_unshared, "home", "inner").filter(
            below_threshold
        )
        return stored(assignments.join(unmatchable, ["digest", "home"], "anti"))

    def _load(self) -> Column:
        """Return the fraction of a block that a set occupies."""
        return F.least(
            F.greatest(
                F.col("n_shingles") / self._block_ngrams, F.lit(1 / _SETS_PER_BLOCK)
            ),
            F.lit(1),
        )

    def _loads(self, assignments: DataFrame) -> DataFrame:
        """Return each bucket's total `load` in blocks, and the block counts for its unresolved and resolved sets."""
        load = self._load()
        return assignments.groupBy("home").agg(
            F.sum(load).alias("load"),
            F.ceil(F.sum(F.when(F.col("open"), load).otherwise(0))).alias(
                "open_blocks"
            ),
            F.ceil(F.sum(F.when(F.col("open"), 0).otherwise(load))).alias(
                "other_blocks"
            ),
        )

    def _join_tiles(
        self, assignments: DataFrame, worker: _JaccardWorker
    ) -> tuple[DataFrame, DataFrame]:
        """Compare each `open` set with all sets in its bucket. Return the forests and the buckets that were split.

        A small bucket is a single tile. In a large bucket, each tile pairs a block of `open` sets with any one block.
        """
        large_buckets = stored(self._loads(assignments).filter("load > 2").drop("load"))
        with_block_counts = lookup_join(assignments, large_buckets, "home", "left")

        is_open = F.col("open")
        open_blocks = F.col("open_blocks")
        other_blocks = F.col("other_blocks")
        block = F.when(is_open, F.pmod(_path(), open_blocks)).otherwise(
            open_blocks + F.pmod(_path(), other_blocks)
        )
        n_replicas = F.coalesce(
            F.when(is_open, open_blocks + other_blocks).otherwise(open_blocks), F.lit(1)
        )
        replicated = with_block_counts.filter(n_replicas > 0).withColumn(
            "block", F.coalesce(block, F.lit(0))
        )
        replicated = replicated.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), n_replicas - 1))
        )
        tiles = replicated.withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        forest_schema = "home long, digest binary, root binary, partners long, links long, connected boolean"
        forests = tiles.groupBy("home", "low", "high").applyInArrow(
            lambda tile: worker.join_tile(tile), forest_schema
        )
        return stored(forests), large_buckets


class _JaccardWorker:
    """Executor-side Python functions for processing text batches and tiles."""

    def __init__(self, n: int, threshold: Fraction, levels: Broadcast) -> None:
        self._n = n
        self._threshold = threshold
        self._levels = levels

    def describe(self, texts: list[bytes]) -> list:
        """Return the size, digest and prefix keys of each text's shingle set."""
        sets = build_ordered_shingle_sets(texts, self._n, self._levels.value)
        prefix_keys = to_list_array(
            [prefix_filter_keys(items, self._threshold) for items in sets]
        )
        return [
            [len(items) for items in sets],
            [xxh3_128_digest(items) for items in sets],
            prefix_keys,
        ]

    def list_items(self, texts: list[bytes]) -> list:
        """Return the full shingle set of each text."""
        return [
            to_list_array(
                [
                    items.view(np.int64)
                    for items in build_ordered_shingle_sets(
                        texts, self._n, self._levels.value
                    )
                ]
            )
        ]

    def join_tile(self, tile: pa.Table) -> pa.Table:
        """Return each set's component `root`, its degree (`partners`) and whether it is `connected` to the pivot.

        `links` counts the rows of matching sets. To avoid double counting, each pair is counted in only one tile
        of the first bucket that the two sets share.
        """
        bucket = tile["home"][0].as_py()
        is_cross_block = tile["low"][0] != tile["high"][0]
        blocks = tile["block"].to_numpy()
        row_counts = tile["copies"].to_numpy()
        earlier_buckets = tile["earlier_homes"].to_pylist()
        bucket_masks = defaultdict(lambda: np.zeros(len(tile), bool))
        for set_idx, buckets in enumerate(earlier_buckets):
            for earlier_bucket in buckets:
                bucket_masks[earlier_bucket][set_idx] = True

        roots, (degrees, links) = np.arange(len(tile)), np.zeros(
            (2, len(tile)), np.int64
        )
        tree = PrefixTree(
            build_ordered_shingle_sets(
                get_text_bytes(tile), self._n, self._levels.value
            )
        )
        for set_idx, matches in tree.similar(self._threshold):
            if (roots[matches] != roots[set_idx]).any():
                roots[np.isin(roots, roots[matches])] = roots[set_idx]
            degrees[set_idx] += len(matches)
            degrees[matches] += 1
            if is_cross_block:
                matches = matches[blocks[matches] != blocks[set_idx]]
            for earlier_bucket in earlier_buckets[set_idx]:
                matches = matches[~bucket_masks[earlier_bucket][matches]]
            links[set_idx] += row_counts[matches].sum()
            links[matches] += row_counts[set_idx]

        connected = np.isin(roots, roots[tile["pivot"].to_numpy()])
        columns = [
            np.full(len(tile), bucket),
            tile["digest"],
            tile["digest"].take(roots),
            degrees,
            links,
            connected,
        ]
        return pa.table(
            columns, names=["home", "digest", "root", "partners", "links", "connected"]
        )


def prefix_filter_keys(items: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the prefix keys of an ordered set. Any two sets that meet the threshold share at least one key.

    A key is a hash of two consecutive items. If a matching set lacks a of this set's n items and has b others, then
    a + threshold * b <= (1 - threshold) * n, and it misses at most 2 * a + b of the keys. For thresholds above 0.5
    that is at most 2 * (1 - threshold) * n, which bounds the position of the first shared key. Unrelated texts are
    far less likely to share a pair than a single item. At or below 0.5 only a shared item is guaranteed, so single
    items are used as keys.
    """
    slack = (1 - threshold) * len(items)
    if 2 * threshold <= 1:
        return items[: floor(slack) + 1].view(np.int64)
    prefix = np.append(items, np.uint64(0))[: floor(2 * slack) + 2]
    return (mix64(prefix[:-1]) + prefix[1:]).view(np.int64)


def _path() -> Column:
    """Return a 64-bit set ID, which only needs to be unique among sets that share a prefix key."""
    return F.xxhash64("digest")


def _document_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", *TEXT_KEY)


def _build_set_assignments(
    summaries: DataFrame, distinct_sets: DataFrame, texts: DataFrame
) -> DataFrame:
    """Assign distinct sets to buckets, returning one row per set and bucket with a representative text."""
    prefix_keys = summaries.select(_path().alias("path"), "steps").select(
        "path", F.explode("steps").alias("step")
    )
    set_id_ranges = prefix_keys.groupBy("step").agg(
        F.min("path").alias("home"), F.max("path").alias("last")
    )
    shared_keys = stored(set_id_ranges.filter("home != last").drop("last"))
    buckets_by_set = skew_join(prefix_keys, shared_keys, ["step"], "inner").groupBy(
        "path"
    )
    buckets_by_set = buckets_by_set.agg(
        F.sort_array(F.collect_set("home")).alias("homes")
    )
    candidates = distinct_sets.withColumn("path", _path()).join(buckets_by_set, "path")
    join_keys = [F.col("keeper")[name].alias(name) for name in TEXT_KEY]
    keyed_candidates = stored(
        candidates.select("digest", "n_shingles", "copies", "homes", *join_keys)
    )
    members = stored(
        join_by_text(texts.drop("doc_id"), keyed_candidates)
        .dropDuplicates(TEXT_KEY)
        .drop(*TEXT_KEY)
    )
    assignments = members.select("*", F.posexplode("homes").alias("place", "home"))
    return assignments.withColumn(
        "earlier_homes", F.slice("homes", 1, F.col("place"))
    ).drop("homes", "place")


def _update_assignments_after_pivot_join(
    assignments: DataFrame, forests: DataFrame
) -> DataFrame:
    """Update `partners` for sets included in a pivot join, and mark them `open` unless connected to the pivot."""
    pivot_results = forests.groupBy("digest", "home").agg(
        F.max("partners").alias("partners"), F.bool_or("connected").alias("connected")
    )
    joined = assignments.drop("partners").join(
        pivot_results, ["digest", "home"], "left"
    )
    return joined.withColumn("open", F.coalesce(~F.col("connected"), "open")).drop(
        "connected"
    )


def _assign_set_clusters(distinct_sets: DataFrame, forests: DataFrame) -> DataFrame:
    """Return the cluster representative and per-row match count for each distinct set."""
    components = connected_components(
        forests.select(F.col("digest").alias("node"), F.col("root").alias("other"))
    )
    links = forests.groupBy("digest").agg(F.sum("links").alias("links"))
    joined = distinct_sets.join(
        components.toDF("digest", "class"), "digest", "left"
    ).join(links, "digest", "left")
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    cluster_id = F.coalesce("class", "digest")
    labelled = stored(
        joined.select(
            "digest", "keeper", cluster_id.alias("class"), n_links.alias("n_links")
        )
    )
    representatives = labelled.groupBy("class").agg(F.min("keeper").alias("keeper"))
    return skew_join(labelled.drop("keeper"), representatives, ["class"], "inner").drop(
        "class"
    )
