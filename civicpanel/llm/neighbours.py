"""Approximate nearest-neighbour search by cosine similarity, using binary quantisation.

Every vector is indexed. Each query block is paired with each index block to form a tile, in which all
similarities are estimated from the codes. The top estimates are scored exactly to set a threshold, then
every vector whose upper bound reaches that threshold is reranked exactly. Each tile emits only its top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.llm.batches import map_batches
from civicpanel.llm.bit_codes import BinaryCodes, Quantiser
from civicpanel.sources.tables import materialise

_CODE_SCHEMA = "bits binary, scale float, error float, shift float"
_ESTIMATES_PER_BATCH = 1 << 21
# Number of top estimates scored exactly, per requested neighbour, to set the rerank threshold.
_INITIAL_RERANK_FACTOR = 4
# Allows for rounding error in single-precision estimates, so that all exact ties are reranked.
_ROUNDING_TOLERANCE = 1e-5
_EMPTY_IDS = np.empty(0, np.int64)


@dataclass(frozen=True)
class BitIndex:
    """A materialised table of ``vec_id``, ``embedding`` and binary codes, with its quantiser parameters."""

    table: DataFrame
    centres: dict[int, np.ndarray]
    bits: int
    seed: int

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        *,
        confidence: float = 2.5,
        block_values: int = 1 << 20,
    ) -> DataFrame:
        """Return the top ``k`` neighbours found per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``queries`` must have ``vec_id`` and ``embedding``. The score is the exact double-precision cosine
        similarity, with ties broken by ascending id. A vector is reranked if its estimate is within
        ``confidence`` standard errors of the threshold; at 2.5, under 1% of true neighbours are missed.
        Each block holds about ``block_values`` vector components.

        Candidates are vectors with the query's dimension and a different id; if there are fewer than ``k``,
        all are returned. Invalid queries (see :func:`build_index`) produce no rows. Duplicate queries each
        get their own results, and duplicate candidates can appear more than once.
        """
        centroids = self.centres
        bits = self.bits
        seed = self.seed

        def search_tile(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
            results = [
                pa.table(
                    {
                        "query": _EMPTY_IDS,
                        "query_id": _EMPTY_IDS,
                        "vec_id": _EMPTY_IDS,
                        "score": np.empty(0),
                    }
                )
            ]
            for dimension in set(_distinct_dimensions(query_block)) & set(
                _distinct_dimensions(index_block)
            ):
                blocks = _filter_by_dimension(
                    query_block, dimension
                ), _filter_by_dimension(index_block, dimension)
                results += _search_tile(
                    *blocks, Quantiser(centroids[dimension], bits, seed), k, confidence
                )
            return pa.concat_tables(results)

        valid_queries = materialise(
            _filter_valid_vectors(queries).withColumn(
                "serial", F.monotonically_increasing_id()
            )
        )
        n_query_blocks = _count_blocks(valid_queries, block_values)
        n_index_blocks = _count_blocks(self.table, block_values)
        left = valid_queries.withColumn(
            "row", _assign_block(n_query_blocks)
        ).withColumn("column", _explode_blocks(n_index_blocks))
        right = self.table.withColumn(
            "row", _explode_blocks(n_query_blocks)
        ).withColumn("column", _assign_block(n_index_blocks))
        tiles = left.groupBy("row", "column").cogroup(right.groupBy("row", "column"))
        candidates = tiles.applyInArrow(
            search_tile, "query long, query_id long, vec_id long, score double"
        )
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        )
        return (
            candidates.withColumn("rank", rank)
            .filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score")
        )


def build_index(vectors: DataFrame, *, bits: int = 256, seed: int = 0) -> BitIndex:
    """Quantise and index every valid row of ``vec_id`` and ``embedding``. More bits give tighter error bounds.

    A row is invalid if its id or vector is null, or the vector is empty, all zeros or contains a null or
    non-finite value. Vectors may differ in dimension; each dimension's centroid is the mean of its unit
    vectors. Other columns are ignored, and empty input gives an index that returns no results.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    centroids = _compute_centroids(valid_vectors)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension in _distinct_dimensions(batch):
                rows = _filter_by_dimension(batch, dimension)
                codes = Quantiser(centroids[dimension], bits, seed).encode(
                    _l2_normalise(_to_scaled_matrix(rows))
                )
                packed = pa.array(map(bytes, codes.bits), pa.binary())
                yield pa.record_batch(
                    [*rows.columns, packed, *codes[1:]],
                    [*rows.column_names, *BinaryCodes._fields],
                )

    encoded = map_batches(
        valid_vectors,
        encode,
        f"vec_id long, embedding {dict(valid_vectors.dtypes)['embedding']}, {_CODE_SCHEMA}",
    )
    return BitIndex(
        materialise(encoded.withColumn("serial", F.monotonically_increasing_id())),
        centroids,
        bits,
        seed,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding"
    ).filter(is_valid)


def _compute_centroids(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Compute the mean unit vector per dimension, rounded so that summation order does not affect it."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension in _distinct_dimensions(batch):
                unit_vectors = _l2_normalise(
                    _to_scaled_matrix(_filter_by_dimension(batch, dimension))
                )
                yield pa.record_batch(
                    {"rows": [len(unit_vectors)], "sums": [unit_vectors.sum(axis=0)]}
                )

    partial_sums = map_batches(
        vectors, compute_partial_sums, "rows long, sums array<double>"
    )
    components = partial_sums.select(
        F.size("sums").alias("dimension"),
        "rows",
        F.posexplode("sums").alias("place", "sum"),
    )
    means = components.groupBy("dimension", "place").agg(
        F.round(F.sum("sum") / F.sum("rows"), 4)
    )
    centroids: dict[int, np.ndarray] = {}
    for dimension, position, mean in means.collect():
        centroids.setdefault(dimension, np.zeros(dimension))[position] = mean
    return centroids


def _count_blocks(vectors: DataFrame, block_values: int) -> int:
    return math.ceil(
        (vectors.agg(F.sum(F.size("embedding"))).first()[0] or 1) / block_values
    )


def _assign_block(n_blocks: int) -> Column:
    """Assign blocks by hashing the materialised ``serial``, so duplicate vectors and ids do not cause skew."""
    return F.pmod(F.xxhash64("serial"), F.lit(n_blocks)).cast("int")


def _explode_blocks(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _distinct_dimensions(rows: pa.Table | pa.RecordBatch) -> list[int]:
    return pc.unique(pc.list_value_length(rows["embedding"])).to_pylist()


def _filter_by_dimension(
    rows: pa.Table | pa.RecordBatch, dimension: int
) -> pa.Table | pa.RecordBatch:
    return rows.filter(pc.equal(pc.list_value_length(rows["embedding"]), dimension))


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack equal-length vectors as float64, scaling each by a power of two to avoid overflow when squared."""
    values = (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _search_tile(
    query_block: pa.Table,
    index_block: pa.Table,
    quantiser: Quantiser,
    k: int,
    confidence: float,
) -> Iterator[pa.Table]:
    """Yield the top ``k`` neighbours of each query within one tile."""
    ids = index_block["vec_id"].to_numpy()
    vectors = _to_scaled_matrix(index_block)
    packed = np.frombuffer(b"".join(index_block["bits"].to_pylist()), np.uint8).reshape(
        len(ids), -1
    )
    codes = BinaryCodes(
        packed, *(index_block[name].to_numpy() for name in BinaryCodes._fields[1:])
    )
    batch_size = max(1, _ESTIMATES_PER_BATCH // len(ids))
    shortlist_size = min(_INITIAL_RERANK_FACTOR * k, len(ids))
    for start in range(0, len(query_block), batch_size):
        batch = query_block.slice(start, batch_size)
        query_ids = batch["vec_id"].to_numpy()
        queries = _to_scaled_matrix(batch)
        estimates, errors = quantiser.estimate(_l2_normalise(queries), codes)
        is_candidate = query_ids[:, None] != ids

        shortlist = np.argpartition(
            np.where(is_candidate, -estimates, np.inf), shortlist_size - 1, axis=1
        )[:, :shortlist_size]
        rows = np.repeat(np.arange(len(batch)), shortlist_size)
        exact_scores = np.where(
            is_candidate[rows, shortlist.ravel()],
            _exact_cosine_similarities(queries, rows, vectors, shortlist.ravel()),
            -np.inf,
        )
        threshold = np.sort(exact_scores.reshape(shortlist.shape), axis=1)[
            :, [-min(k, shortlist_size)]
        ]

        rerank_mask = estimates + confidence * errors + _ROUNDING_TOLERANCE >= threshold
        np.put_along_axis(rerank_mask, shortlist, True, axis=1)
        rows, columns = np.nonzero(rerank_mask & is_candidate)
        scores = _exact_cosine_similarities(queries, rows, vectors, columns)
        order = np.lexsort((ids[columns], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        query_keys = {
            "query": batch["serial"].to_numpy()[rows[top_k]],
            "query_id": query_ids[rows[top_k]],
        }
        yield pa.table(
            {**query_keys, "vec_id": ids[columns[top_k]], "score": scores[top_k]}
        )


def _exact_cosine_similarities(
    queries: np.ndarray, rows: np.ndarray, vectors: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute exact cosine similarities, summing each pair separately so equal vectors get bit-identical scores."""
    scores = np.empty(len(rows))
    batch_size = max(1, _ESTIMATES_PER_BATCH // 4 // queries.shape[1])
    for start in range(0, len(rows), batch_size):
        left = queries[rows[start : start + batch_size]]
        right = vectors[columns[start : start + batch_size]]
        norm_products = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
        scores[start : start + batch_size] = (left * right).sum(axis=1) / norm_products
    return scores
