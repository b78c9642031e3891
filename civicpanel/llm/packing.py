"""Harmonic packing of documents into training sequences.

With sequences of ``capacity`` tokens, a piece of length in ``(capacity / (k + 1), capacity / k]`` is of
class ``k``, and a sequence of that class takes exactly ``k`` pieces. A task therefore keeps one open
sequence per class and needs to know nothing of other tasks: there is no sort and no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.llm.batches import arrow_schema, as_batches, map_texts
from civicpanel.llm.tokenizer import load_encoder

ID_TYPE = np.dtype("<u4")
_SEQUENCE = (
    "n_tokens long, token_ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
_TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A run of a document's ids."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    *,
    end_id: int,
    capacity: int = 4096,
    max_waste: int = 32,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize the documents, end each with ``end_id`` and pack them. Returns one row per sequence.

    ``sequence_id`` is unique but has gaps. ``token_ids`` holds little-endian 32-bit ids: ``n_tokens``
    real ones, then padding up to the capacity unless ``n_tokens`` is a power of two. ``pieces`` says
    which ``length`` ids, from ``start`` among a document's ``doc_tokens``, lie at which ``offset``.

    A document is cut if it is longer than a sequence, or if it would leave more than ``max_waste``
    tokens of its share of one empty. With ``max_waste=capacity`` only the former are cut.

    A null or empty text is its end id alone. A repeated row is packed again, a null ``doc_id`` stays
    null, and pieces of one class keep their order of arrival. Other columns are ignored, and an empty
    table gives no sequence.
    """
    if capacity < 1 or max_waste < 0:
        raise ValueError("capacity must be positive and max_waste not negative")
    encoder = documents.sparkSession.sparkContext.broadcast(load_encoder(tokenizer))
    schema = arrow_schema(_SEQUENCE)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            ids, offsets = encoder.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE)
            bounds = pairwise((offsets + np.arange(len(offsets))).tolist())
            for doc_id, (first, last) in zip(batch["doc_id"].to_pylist(), bounds):
                for start, end in pairwise(
                    cut_points(last - first, capacity, max_waste)
                ):
                    yield Piece(
                        doc_id,
                        start,
                        end - start,
                        last - first,
                        ids[first + start : first + end].tobytes(),
                    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = (
            _sequence(content, capacity, pad_id)
            for content in harmonic_bins(pieces(batches), capacity)
        )
        return as_batches(sequences, schema, max(1, _TOKENS_PER_BATCH // capacity))

    packed = map_texts(
        documents, pack, _SEQUENCE, F.col("doc_id").cast("long").alias("doc_id")
    )
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of the sequences, with its ``sequence_id`` and its own ``token_ids``."""
    pieces = sequences.select("sequence_id", "token_ids", F.inline("pieces"))
    first = F.col("offset") * ID_TYPE.itemsize + 1
    size = F.col("length") * ID_TYPE.itemsize
    return pieces.withColumn(
        "token_ids", F.substring("token_ids", first.cast("int"), size.cast("int"))
    )


def cut_points(length: int, capacity: int, max_waste: int) -> Iterator[int]:
    """Where a document's pieces begin and end. All pieces but the last fill their class's share exactly."""
    left = length
    yield 0
    while left:
        harmonic_class = capacity // left
        fits = harmonic_class and capacity // harmonic_class - left <= max_waste
        left -= left if fits else capacity // (harmonic_class + 1)
        yield length - left


def harmonic_bins(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Bins of ``k`` pieces of class ``k`` each.

    There are at most ``2 * sqrt(capacity)`` classes. Their unfinished bins are merged at the end.
    """
    unfinished: dict[int, list[Piece]] = defaultdict(list)
    for piece in pieces:
        harmonic_class = capacity // piece.length
        unfinished[harmonic_class].append(piece)
        if len(unfinished[harmonic_class]) == harmonic_class:
            yield unfinished.pop(harmonic_class)
    longest_first = (
        piece
        for harmonic_class in sorted(unfinished)
        for piece in unfinished[harmonic_class]
    )
    yield from _first_fit(longest_first, capacity)


def _first_fit(pieces: Iterable[Piece], capacity: int) -> list[list[Piece]]:
    bins: list[list[Piece]] = []
    rooms: list[int] = []
    for piece in pieces:
        place = next(
            (place for place, room in enumerate(rooms) if room >= piece.length),
            len(bins),
        )
        if place == len(bins):
            bins.append([])
            rooms.append(capacity)
        bins[place].append(piece)
        rooms[place] -= piece.length
    return bins


def _sequence(pieces: list[Piece], capacity: int, pad_id: int) -> tuple:
    *offsets, used = accumulate((piece.length for piece in pieces), initial=0)
    padding = np.full(
        0 if used.bit_count() == 1 else capacity - used, pad_id, ID_TYPE
    ).tobytes()
    places = [
        (piece.doc_id, piece.start, piece.length, piece.doc_tokens, at)
        for piece, at in zip(pieces, offsets)
    ]
    return used, b"".join(piece.ids for piece in pieces) + padding, places
