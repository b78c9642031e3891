"""Exact n-gram Jaccard self-join and near-duplicate grouping.

Texts are blocked into candidate pools, such that similar texts always share a pool, and each pool is split
into tiles for comparison. Within a tile, popcounts of hashed bitmap signatures give an upper bound on each
pair's overlap. Sorted shingle arrays are intersected only for pairs that can still reach the threshold.

1. Prefix filter: similar texts share several of their rarest shingles, so texts that share too few are pruned.
   Texts sharing a shingle form a neighbourhood keyed by one member, so near-duplicates fall into only a few.
2. Length filter: a pool is one size band of a neighbourhood plus the next band up.
3. Bitmap filter: small pools are filtered by signature first. Shingle arrays are built only for the remaining texts.
4. In a large pool, adjacent tiles are compared first, which connects most of a near-duplicate group at
   linear cost. Texts outside that group are then compared against every tile, so no edge is missed.

Exact duplicates are treated as one text. The corpus is scanned three times because storing its shingles would
take twice its size. Only candidate texts are shuffled, unless there are too many to broadcast their digests.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.llm.batches import (
    find_sorted,
    build_list_array,
    map_groups,
    map_texts,
    apply_text_udf,
)
from civicpanel.llm.columns import (
    pack_row_struct,
    digest,
    unpack_row_struct,
    sanitise_text,
)
from civicpanel.llm.components import connected_components
from civicpanel.llm.frequent import most_frequent
from civicpanel.llm.shingles import JaccardSimilarity, signature
from civicpanel.operators.joins import join_lookup
from civicpanel.sources.tables import materialise

# A text occupies one tile slot per this many shingles, with a minimum of one slot.
_SHINGLES_PER_SLOT = 2048
# A short signature is enough to prune unrelated texts. A longer one is worth shuffling alongside the shingles.
_FINE_SIGNATURE_BITS = 4
_PROFILE_SCHEMA = "size long, band long, needed long, signature binary, repeated array<struct<shingle: long, count: long>>"
_POSTING_SCHEMA = "key long, shingle long, common int"


class JaccardJoin:
    """Jaccard similarity self-join. The constructor eagerly runs the stages shared by all outputs.

    Each document is represented by its set of ``width``-word shingles, with ASCII letters lowercased; a
    shorter text is a single shingle. Two documents match if their Jaccard similarity is greater than or
    equal to ``threshold``. Shingles are compared by 64-bit hash.

    ``tile_texts`` limits the tile size and ``common_shingles`` limits the broadcast list of frequent
    shingles to avoid in prefixes. Both affect performance only, not the result.

    Null texts and texts with no words have an empty set and never match, even each other. Long texts are
    not truncated. Rows are keyed by text, so ids may be duplicated or null, and duplicate rows match each
    other. Other columns are ignored. Empty input produces empty output.
    """

    def __init__(
        self,
        documents: DataFrame,
        *,
        width: int = 5,
        threshold: float = 0.75,
        tile_texts: int = 512,
        common_shingles: int = 1 << 20,
    ):
        self._documents = documents
        self._tile_texts = tile_texts
        self._similarity = JaccardSimilarity(width, threshold)
        self._profiles = materialise(_profiles(documents, self._similarity))
        self._texts = materialise(_deduplicate_texts(self._profiles))
        postings = _build_prefix_postings(
            documents,
            self._similarity,
            _find_common_shingles(self._profiles, common_shingles),
        )
        self._pools = materialise(
            self._screened(self._banded(_build_neighbourhoods(postings)))
        )
        candidate_texts = self._texts.join(self._pools, "digest", "left_semi")
        self._sets = materialise(
            _build_shingle_sets(documents, self._similarity, candidate_texts)
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each document.

        Groups are the connected components of the match graph, identified by their smallest non-null ``doc_id``.
        """
        rows = self._profiles.select("doc_id", "digest", "size")
        return join_lookup(
            rows, self._grouped_texts(), ["digest"], frequency="copies", how="left"
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("component_size", F.lit(1)).alias("component_size"),
        )

    def deduplicated(self) -> DataFrame:
        """Return one document per component, choosing the smallest id and preserving all columns."""
        rows = pack_row_struct(
            self._documents, doc_id=F.col("doc_id"), digest=digest(sanitise_text())
        )
        joined = join_lookup(
            rows, self._grouped_texts(), ["digest"], frequency="copies", how="left"
        )
        singletons = joined.filter(F.col("leads").isNull())
        representatives = joined.filter(
            F.col("leads") & F.col("doc_id").eqNullSafe(F.col("component_id"))
        )
        return unpack_row_struct(
            singletons.unionByName(representatives.dropDuplicates(["digest"]))
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` for every matching pair of distinct texts.

        Each text is identified by the smallest id among its exact duplicates. Unlike :meth:`groups`, this
        is quadratic in the size of a near-duplicate group.
        """
        similarity = self._similarity

        def find_edges(
            digests: Sequence[bytes], signatures: Sequence[bytes], sets: Sequence[bytes]
        ) -> Iterator[tuple]:
            for left, right, score in similarity.all_links(signatures, sets):
                yield *sorted((digests[left], digests[right])), score

        cells = self._open_tile_pairs(self._pools.withColumn("settled", F.lit(False)))
        edges = map_groups(
            self._with_sets(cells),
            "cell",
            find_edges,
            "a binary, b binary, similarity double",
        ).distinct()
        for side in "ab":
            edges = edges.join(
                self._texts.select(
                    F.col("digest").alias(side), F.col("doc_id").alias(f"{side}_id")
                ),
                side,
            )
        ids = F.sort_array(F.array("a_id", "b_id"))
        return edges.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
        )

    def _tiles(self, condition: Column) -> Column:
        """Return an aggregate expression for the number of tiles needed by a pool's texts matching ``condition``."""
        slots = F.least(
            F.ceil(F.col("size") / _SHINGLES_PER_SLOT), F.lit(self._tile_texts)
        )
        return F.ceil(F.sum(F.when(condition, slots).otherwise(0)) / self._tile_texts)

    def _banded(self, neighbourhoods: DataFrame) -> DataFrame:
        """Return ``pool``, ``digest``, ``size`` and ``tiles`` rows for size-banded pools that have a candidate pair."""
        texts = self._texts.select(_posting_key(), "digest", "size", "band", "needed")
        total_shared = F.sum("shared").over(Window.partitionBy("key"))
        members = (
            neighbourhoods.withColumn("shared", total_shared)
            .join(texts, "key")
            .filter("shared >= needed")
        )
        replicated = materialise(members).withColumn("below", F.explode(F.lit([0, 1])))
        pooled = replicated.withColumn(
            "pool", F.xxhash64("neighbourhood", F.col("band") - F.col("below"))
        )
        pool_stats = pooled.groupBy("pool").agg(
            F.count("*").alias("texts"),
            F.min("below").alias("nearest"),
            self._tiles(F.lit(True)).alias("tiles"),
        )
        candidate_pools = pool_stats.filter(
            (F.col("texts") > 1) & (F.col("nearest") == 0)
        ).drop("nearest")
        tiled = join_lookup(pooled, candidate_pools, ["pool"], frequency="texts")
        return materialise(tiled.select("pool", "digest", "size", "tiles"))

    def _screened(self, pools: DataFrame) -> DataFrame:
        """Prune texts whose signature rules out any match in a small pool, then deduplicate the pruned pools."""
        similarity = self._similarity

        def prune_pool(
            digests: Sequence[bytes], sizes: Sequence[int], signatures: Sequence[bytes]
        ) -> Iterator[tuple]:
            is_candidate = np.zeros(len(digests), bool)
            for index, match_indices in similarity.candidates(sizes, signatures):
                is_candidate[index] = is_candidate[match_indices] = True
            candidates = sorted(
                (digests[i], sizes[i]) for i in np.flatnonzero(is_candidate)
            )
            pool_id = (
                xxhash.xxh3_64_intdigest(
                    b"".join(text_digest for text_digest, _ in candidates)
                )
                >> 1
            )
            return ((pool_id, text_digest, size, 1) for text_digest, size in candidates)

        small_pools = pools.filter(F.col("tiles") <= 2).select("pool", "digest")
        with_signatures = small_pools.join(self._texts, "digest").select(
            "pool", "digest", "size", "signature"
        )
        pruned = map_groups(
            with_signatures,
            "pool",
            prune_pool,
            "pool long, digest binary, size long, tiles long",
        )
        return pruned.distinct().unionByName(pools.filter(F.col("tiles") > 2))

    def _grouped_texts(self) -> DataFrame:
        """Return texts in multi-row components with the component id and size. ``leads`` flags the representative."""
        texts = _with_root(self._texts, self._components())
        representative = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest"))
        components = texts.groupBy("root").agg(
            representative.doc_id.alias("component_id"),
            representative.digest.alias("leader"),
            F.sum("copies").alias("component_size"),
        )
        grouped = join_lookup(
            texts,
            components.filter("component_size > 1"),
            ["root"],
            frequency="component_size",
        )
        is_representative = (F.col("digest") == F.col("leader")).alias("leads")
        return grouped.select(
            "digest", "copies", "component_id", "component_size", is_representative
        )

    def _components(self) -> DataFrame:
        tile = _assign_tile(F.col("tiles"))
        # Pair adjacent tiles within each pool: link n covers tiles n and n + 1.
        first = F.greatest(tile - 1, F.lit(0))
        last = F.least(tile, F.greatest(F.col("tiles") - 2, F.lit(0)))
        adjacent_tiles = self._pools.withColumn(
            "link", F.explode(F.sequence(first, last))
        )
        components = connected_components(
            self._links(adjacent_tiles.withColumn("cell", F.xxhash64("pool", "link")))
        )

        large_pools = self._pools.filter(F.col("tiles") > 2)
        if large_pools.isEmpty():
            return components
        members = materialise(_with_root(large_pools, components))
        component_sizes = members.groupBy("pool", "root").agg(
            F.count("*").alias("texts")
        )
        largest_components = component_sizes.groupBy("pool").agg(
            F.max_by("root", "texts").alias("core"), F.sum("texts").alias("texts")
        )
        joined = join_lookup(members, largest_components, ["pool"], frequency="texts")
        cells = self._open_tile_pairs(
            joined.select(
                *large_pools.columns, (F.col("root") == F.col("core")).alias("settled")
            )
        )
        return connected_components(self._links(cells).union(components))

    def _open_tile_pairs(self, members: DataFrame) -> DataFrame:
        """Replicate each text to every tile pair (``cell``) containing it, skipping pairs of ``settled`` tiles."""
        settled = F.col("settled")
        unsettled_tiles = F.col("unsettled_tiles")
        settled_tiles = F.col("settled_tiles")
        pool_stats = members.groupBy("pool").agg(
            F.count("*").alias("texts"),
            self._tiles(~settled).alias("unsettled_tiles"),
            self._tiles(settled).alias("settled_tiles"),
        )
        with_stats = join_lookup(
            members, pool_stats.filter(unsettled_tiles > 0), ["pool"], frequency="texts"
        )
        tile = F.when(settled, unsettled_tiles + _assign_tile(settled_tiles)).otherwise(
            _assign_tile(unsettled_tiles)
        )
        partner_tiles = F.sequence(
            F.lit(0),
            F.when(settled, unsettled_tiles).otherwise(unsettled_tiles + settled_tiles)
            - 1,
        )
        paired = with_stats.select(
            "pool",
            "digest",
            tile.alias("tile"),
            F.explode(partner_tiles).alias("partner"),
        )
        return paired.withColumn(
            "cell",
            F.xxhash64(
                "pool", F.least("tile", "partner"), F.greatest("tile", "partner")
            ),
        )

    def _with_sets(self, cells: DataFrame) -> DataFrame:
        assignments = cells.select("cell", "digest", F.lit(1).alias("sets"))
        joined = join_lookup(self._sets, assignments, ["digest"], frequency="sets")
        return joined.select("cell", "digest", "signature", "shingles")

    def _links(self, cells: DataFrame) -> DataFrame:
        """Return a spanning forest of each cell's match graph, so a cell emits fewer edges than it has texts."""
        similarity = self._similarity

        def find_spanning_edges(*columns: Sequence[bytes]) -> Iterator[tuple]:
            digests, signatures, sets = zip(*sorted(zip(*columns)))
            return (
                (digests[node], digests[root])
                for node, root in similarity.spanning_links(signatures, sets)
            )

        return map_groups(
            self._with_sets(cells), "cell", find_spanning_edges, "a binary, b binary"
        )


def _posting_key(text_digest: Column | str = "digest") -> Column:
    """Hash a text digest to a compact posting key. Collisions only put texts in extra pools."""
    return F.xxhash64(text_digest).alias("key")


def _assign_tile(num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("pool", "digest"), num_tiles)


def _with_root(texts: DataFrame, components: DataFrame) -> DataFrame:
    joined = texts.join(
        components.withColumnRenamed("node", "digest"), "digest", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "digest"))


def _profiles(documents: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Compute each document's set size, band, signature and minimum prefix overlap for a match (``needed``).

    Shingles found in multiple texts of a batch are listed in ``repeated`` on the first of those texts.
    Any sufficiently frequent shingle will be listed.
    """

    def profile_batch(texts: pa.Array) -> pa.Array:
        sets = similarity.sets(texts)
        fields = {
            "size": pa.array(map(len, sets), pa.int64()),
            "band": pa.array(
                (similarity.band(len(shingles)) for shingles in sets), pa.int64()
            ),
            "needed": pa.array(
                (similarity.prefix(len(shingles))[1] for shingles in sets), pa.int64()
            ),
            "signature": pa.array(map(signature, sets), pa.binary()),
            "repeated": _find_repeated_shingles(sets),
        }
        return pa.record_batch(fields).to_struct_array()

    profiled = documents.withColumns(
        {
            "digest": digest(sanitise_text()),
            "profile": apply_text_udf(profile_batch, _PROFILE_SCHEMA),
        }
    )
    return profiled.select("doc_id", "digest", "profile.*")


def _find_repeated_shingles(sets: list[np.ndarray]) -> pa.Array:
    shingles = np.concatenate(sets)
    row_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    order = np.argsort(shingles)
    distinct, starts, counts = np.unique(
        shingles[order], return_index=True, return_counts=True
    )
    first_rows = np.minimum.reduceat(row_indices[order], starts)
    repeated = (
        pa.record_batch({"shingle": distinct, "count": counts, "first": first_rows})
        .filter(counts > 1)
        .sort_by("first")
    )
    return build_list_array(
        repeated.drop_columns("first").to_struct_array(),
        repeated["first"].to_numpy(),
        len(sets),
    )


def _find_common_shingles(profiles: DataFrame, limit: int) -> list[np.ndarray]:
    """Return the most frequent shingles sorted by hash, their observed document counts, and one text key for each."""
    by_shingle = profiles.select(_posting_key(), F.inline("repeated")).groupBy(
        "shingle"
    )
    counts = materialise(
        by_shingle.agg(F.sum("count").alias("count"), F.min("key").alias("holder"))
    )
    return [
        column.to_numpy()
        for column in most_frequent(counts, limit).sort_by("shingle").columns
    ]


def _build_prefix_postings(
    documents: DataFrame,
    similarity: JaccardSimilarity,
    common_shingles: list[np.ndarray],
) -> DataFrame:
    """Build (``key``, ``shingle``) postings for each text's prefix, which consists of its rarest shingles.

    Common shingles are replaced by a representative text's key, and ``common`` counts the shingles it replaces.
    """
    common_broadcast = documents.sparkSession.sparkContext.broadcast(common_shingles)

    def build_prefix(key: int, shingles: np.ndarray) -> tuple[np.ndarray, ...]:
        common_hashes, counts, representative_keys = common_broadcast.value
        prefix_length = similarity.prefix(len(shingles))[0]
        indices = find_sorted(common_hashes, shingles)
        rare = shingles[indices < 0][:prefix_length]
        indices = indices[indices >= 0]
        least_common = indices[
            np.argsort(counts[indices], kind="stable")[: prefix_length - len(rare)]
        ]
        distinct_keys, key_counts = np.unique(
            representative_keys[least_common], return_counts=True
        )
        entries = np.append(rare, distinct_keys)
        return (
            np.full(len(entries), key),
            entries,
            np.append(np.zeros(len(rare), int), key_counts).astype(np.int32),
        )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, first_rows = np.unique(batch["key"].to_numpy(), return_index=True)
            prefixes = map(
                build_prefix, keys, similarity.sets(batch["text"].take(first_rows))
            )
            yield pa.record_batch(
                list(map(np.concatenate, zip(*prefixes))), ["key", "shingle", "common"]
            )

    return map_texts(
        documents, emit_postings, _POSTING_SCHEMA, _posting_key(digest(sanitise_text()))
    )


def _deduplicate_texts(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct text containing words, with its smallest ``doc_id`` and row count (``copies``)."""
    by_text = profiles.filter(F.col("size") > 0).groupBy(
        "digest", "size", "band", "needed", "signature"
    )
    return by_text.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))


def _build_neighbourhoods(postings: DataFrame) -> DataFrame:
    """Count the ``shared`` prefix shingles per ``neighbourhood`` and ``key``.

    Texts with overlapping prefixes share at least one neighbourhood. A common shingle is already known to be
    shared and its representative key identifies the neighbourhood, so its postings need not be co-located
    and are spread across partitions to avoid skew.
    """
    is_common = F.col("common") > 0
    window = Window.partitionBy("meeting")
    keyed = postings.select(
        "key",
        F.when(is_common, F.xxhash64("key", F.spark_partition_id()))
        .otherwise(F.col("shingle"))
        .alias("meeting"),
        F.when(is_common, F.struct("shingle", "common")).alias("known"),
    )
    with_key_range = keyed.withColumns(
        {"first": F.min("key").over(window), "last": F.max("key").over(window)}
    )
    shared = with_key_range.filter(
        F.col("known").isNotNull() | (F.col("first") != F.col("last"))
    )
    members = shared.groupBy(
        F.coalesce("known.shingle", "first").alias("neighbourhood"), "key"
    )
    return members.agg(F.sum(F.coalesce("known.common", F.lit(1))).alias("shared"))


def _build_shingle_sets(
    documents: DataFrame, similarity: JaccardSimilarity, texts: DataFrame
) -> DataFrame:
    """Compute the ``signature`` and serialised ``shingles`` for the given texts."""

    def serialise_sets(batch: pa.Array) -> pa.Array:
        sets = similarity.sets(batch)
        signatures = pa.array(
            (signature(shingles, _FINE_SIGNATURE_BITS) for shingles in sets),
            pa.binary(),
        )
        serialised = pa.array((shingles.tobytes() for shingles in sets), pa.binary())
        return pa.StructArray.from_arrays(
            [signatures, serialised], ["signature", "shingles"]
        )

    with_digest = documents.select("text", digest(sanitise_text()).alias("digest"))
    candidates = join_lookup(
        with_digest, texts.select("digest", "copies"), ["digest"], frequency="copies"
    )
    sets = candidates.dropDuplicates(["digest"]).withColumn(
        "set", apply_text_udf(serialise_sets, "signature binary, shingles binary")
    )
    return sets.select("digest", "set.*")
