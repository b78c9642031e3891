"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicpanel.llm.columns import sanitise_text

BATCH_BYTES = 4 << 20
_OUTPUT_BATCH_ROWS = 10_000

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives batches of non-null texts and returns one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _slice_by_bytes(texts)]
        )
        _release_memory()
        return results

    _add_library_to_worker_path(SparkSession.active())
    return F.arrow_udf(apply, return_type)(sanitise_text(text))


def map_texts(
    df: DataFrame, func: BatchFunction, schema: str, *extra_cols: Column
) -> DataFrame:
    """Apply ``func`` to each partition's batches, which contain the sanitised ``text`` and ``extra_cols``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch[row_slice]
            for batch in batches
            for row_slice in _slice_by_bytes(batch["text"])
        )

    return map_batches(
        df.select(sanitise_text().alias("text"), *extra_cols), apply, schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Group by ``key`` and flat-map ``func`` over the groups, passing one tuple per non-key column.

    Group sizes must be bounded. Groups share Arrow batches, so millions of small groups add little overhead.
    """
    arrow_schema = spark_to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record for batch in batches for record in zip(*batch.to_pydict().values())
        )
        groups = (list(zip(*group))[1:] for _, group in groupby(records, itemgetter(0)))
        yield from rows_to_batches(
            (row for columns in groups for row in func(*columns)), arrow_schema
        )

    value_cols = [name for name in df.columns if name != key]
    return map_batches(
        df.select(key, *value_cols).repartition(key).sortWithinPartitions(key),
        apply,
        schema,
    )


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Run ``mapInArrow`` with this library on the worker path, then release unused Arrow memory."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    _add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(apply, schema)


def spark_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema to an Arrow schema. Requires a SparkSession, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(schema))


def rows_to_batches(
    rows: Iterator[tuple], schema: pa.Schema, batch_size: int = _OUTPUT_BATCH_ROWS
) -> Iterator[pa.RecordBatch]:
    """Convert an iterator of rows into Arrow record batches of at most ``batch_size`` rows."""
    while chunk := list(islice(rows, batch_size)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def _slice_by_bytes(texts: pa.Array) -> list[slice]:
    """Return contiguous slices of at most ``BATCH_BYTES`` each, not counting the last text in the slice."""
    offsets = texts_to_bytes(texts)[1]
    boundaries = np.flatnonzero(np.diff(offsets[:-1] // BATCH_BYTES)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def _add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the library to the ``PYTHONPATH`` of local workers. Remote workers need it installed or shipped."""
    root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> WordBatch:
        """Build a batch from a flat array of words and each text's offset into it."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def counts(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        return np.bincount(self.codes, minlength=len(self.distinct))


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return WordBatch.of(word_lists.flatten(), word_lists.offsets.to_numpy())


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all ASCII-lowercased words and each text's offset into that array."""
    words = split_words(pc.ascii_lower(texts))
    return hash_strings(words.distinct)[words.codes], words.offsets


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each string, deterministic across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
    ).view(np.int64)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their byte offsets."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of :func:`texts_to_bytes`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the source row index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def build_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Build one list per row from values that are already sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than ``np.unique`` for 64-bit integers."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def find_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    # Search in sorted order for better cache locality.
    order = np.argsort(values)
    indices = np.empty(len(values), np.int64)
    indices[order] = np.searchsorted(sorted_keys, values[order])
    return np.where(sorted_keys.take(indices, mode="clip") == values, indices, -1)
