"""Turn raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes the session, the previous stage's output and the input directory. All stages except the
last preserve their input columns, and every stage returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.llm import jobs
from civicpanel.llm.jaccard import JaccardJoin
from civicpanel.llm.mixing import assign_cyclic_weights, mix_documents
from civicpanel.llm.packing import pack_documents
from civicpanel.llm.quality import drop_low_quality
from civicpanel.llm.secret_scan import redact_secrets
from civicpanel.sources.tables import materialise


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts. Identical texts get the same result."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of exact and near duplicates."""
    return JaccardJoin(docs).deduplicated()


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows. Null texts and texts without secrets are unchanged."""
    return _refresh_n_chars(redact_secrets(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source, including null, has its weighted share of the total word count.

    Upsampling adds rows with the same id. At most one text per source is truncated.
    """
    return _refresh_n_chars(
        mix_documents(docs, assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences and return the pieces with their ``token_ids``.

    A null or empty text becomes a single EOS token, and a long text spans multiple sequences.
    """
    sequences = pack_documents(
        docs, jobs.PACKING_TOKENIZER, end_id=jobs.END_ID, capacity=jobs.SEQUENCE_TOKENS
    )
    return jobs.list_pieces(sequences)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising intermediate results as Parquet in the shared directory."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute non-null ``n_chars`` values from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn(
        "n_chars",
        F.when(F.col("n_chars").isNotNull(), F.coalesce(text_length, "n_chars")),
    )
