"""Small test corpora. All text is synthetic, including credentials and low-quality samples."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from civicpanel.sources.tables import create_small_dataframe

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "digest",
    "count",
    "rows",
    "group",
    "serial",
    "leads",
    "before",
    "_slice",
    "a.b",
    "c`d",
]

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sa",
    "té",
    "vo",
    "zü",
    "an",
    "er",
    "is",
    "on",
    "dra",
    "pli",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words((text or "").translate(_LOWER))


def generate_prose(seed, num_words=80):
    """Generate sentences of random synthetic words, three sentences per line."""
    rng, parts = random.Random(seed), []
    for index in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3, 4])))
        separator = ".\n" if index % 30 == 29 else ". " if index % 10 == 9 else " "
        parts.append((word.title() if index % 10 == 0 else word) + separator)
    return "".join(parts).rstrip(". \n") + "."


def replace_random_words(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, parts = random.Random(seed), words(text)
    for index in rng.sample(range(len(parts)), num_edits):
        parts[index] = f"edit{seed}x{index}"
    return " ".join(parts)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "one",
    " two  words ",
    "trailing space ",
    "tab\tline\nfeed\r\nend\x0bvertical\x1cseparator\x00nul",
    "no\u00a0break \u00a0 em\u2003space\u0085next ▁low ▁ \u3000 line\u2028break",
    "CAFÉ Café Cafe\u0301 \u0301 İstanbul ΟΔΟΣ ß ǅ J\u030c",
    "emoji 😀 👩\u200d👩\u200d👧 and 東京 𝔘𝔫𝔦",
    "<s> a </s> <unk> <|endoftext|> b<|startoftext|>c <|ENDOFTEXT|>",
    "it's ~ we'll ~~ a~b 1984 3.14 ''s ~",
    "same line\nsame line\n\n \nsame line\nsame line ",
    "spam " * 40,
    "x" * 20_000,
    generate_prose(1, 30_000),
]


def make_document(doc_id, text, source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": None,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_edge_case_documents():
    """Build prose and edge-case documents with null and duplicate ids, duplicate rows and texts, and a null source."""
    texts = (
        EDGE_CASE_TEXTS
        + [generate_prose(seed, 20 + 13 * seed) for seed in range(2, 40)]
        + [generate_prose(5, 85)] * 3
    )
    sources = ["web", "web", "Books", None, "", "é", "code"]
    rows = [
        make_document(index, text, sources[index % len(sources)])
        for index, text in enumerate(texts)
    ]
    return (
        rows
        + [rows[20]] * 2
        + [
            make_document(doc_id, generate_prose(f"id {doc_id}"))
            for doc_id in (21, None, -(2**63))
        ]
    )


def write_tables(directory, **tables) -> str:
    """Write each table as a single Parquet file. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            Path(directory, f"{name}.parquet"),
        )
    return str(directory)


def read_rows(directory, table_name="documents"):
    return pq.read_table(Path(directory, f"{table_name}.parquet")).to_pylist()


def make_documents_df(spark, texts):
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_small_dataframe(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(documents_df, *output_columns):
    """Add ``CONFLICTING_COLUMNS`` and an operator's ``output_columns``, each with its own name as its value."""
    return documents_df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)),
    )


def assert_conflicting_columns_preserved(result_df):
    rows = result_df.collect()
    assert rows and len(set(result_df.columns)) == len(result_df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
