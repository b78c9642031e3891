"""Jobs that run the corpus operators with production settings over full tables in a source directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.llm.columns import digest, sanitise_text, word_count
from civicpanel.llm.jaccard import JaccardJoin
from civicpanel.llm.language_model import fit_language_model
from civicpanel.llm.mixing import assign_cyclic_weights, plan_mix
from civicpanel.llm.neighbours import build_index
from civicpanel.llm.packing import pack_documents, unpack_pieces
from civicpanel.llm.quality import score_quality
from civicpanel.llm.secret_scan import BASE_RULES, find_secrets, format_spans
from civicpanel.llm.sharding import assign_shards, stored_size
from civicpanel.llm.token_counts import count_tokens
from civicpanel.llm.toxicity import fit_toxicity
from civicpanel.sources.filesystem import size_in_bytes
from civicpanel.sources.tables import materialise, table_path

__all__ = [
    "packed_pieces",
    "toxicity_scores",
    "nearest_vectors",
    "secret_spans",
    "quality_verdicts",
    "near_duplicate_groups",
    "token_counts",
    "source_mix",
    "document_shards",
    "language_model_scores",
]

SEQUENCE_TOKENS = 4096
PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
_BYTES_WORTH_A_TASK = 1 << 20
_SMALL_TABLE_BYTES = 128 << 20


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the ``documents`` table.

    A small table with too few files to use the available cores is repartitioned, then sorted within
    partitions for a deterministic row order.
    """
    path = table_path(source_dir, "documents")
    documents = spark.read.parquet(path)
    table_bytes = size_in_bytes(spark, path)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, table_bytes // _BYTES_WORTH_A_TASK
    )
    if (
        table_bytes > _SMALL_TABLE_BYTES
        or len(documents.inputFiles()) >= num_partitions
    ):
        return documents
    return documents.repartition(num_partitions).sortWithinPartitions("doc_id", "text")


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer: str = PACKING_TOKENIZER
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the position of each piece.

    A piece is a slice of ``length`` token ids from index ``start`` of a document with ``doc_tokens`` tokens,
    stored at ``offset`` in its sequence. ``ids_crc32`` is the checksum of the ids as stored.
    """
    sequences = pack_documents(
        read_documents(spark, source_dir),
        tokenizer,
        end_id=END_ID,
        capacity=SEQUENCE_TOKENS,
    )
    return list_pieces(sequences).drop("token_ids")


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece with the :func:`packed_pieces` columns plus ``token_ids``."""
    pieces = unpack_pieces(sequences).withColumn("ids_crc32", F.crc32("token_ids"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def toxicity_scores(
    spark: SparkSession, source_dir: str, sample_rows: int = 20_000
) -> DataFrame:
    """Train a toxicity model on the texts and the ``labels`` table, then score every document.

    One fifth of the documents are ``held_out``: neither their labels nor their texts are used in training.
    """
    documents = read_documents(spark, source_dir)
    held_out = _in_fold(5, 0)
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    model = fit_toxicity(
        documents.filter(~held_out), labels.filter(~held_out), sample_rows=sample_rows
    )
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def nearest_vectors(
    spark: SparkSession, source_dir: str, neighbours: int = 5, query_every: int = 50
) -> DataFrame:
    """Find cosine nearest neighbours in ``embeddings`` for each vector whose id is divisible by ``query_every``."""
    embeddings = spark.read.parquet(table_path(source_dir, "embeddings"))
    return build_index(embeddings).search(
        embeddings.filter(F.col("vec_id") % query_every == 0), neighbours
    )


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the secrets found in each document without exposing their values.

    ``spans`` lists every match as ``kind:start:end``. The three base kinds are also counted, and
    ``base_sha256`` is the digest of their span list.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_documents(spark, source_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(
    spark: SparkSession, source_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Flag the documents that pass the quality filter, with the main signal counts and the posterior ``quality``."""
    documents = read_documents(spark, source_dir).select("doc_id", "text")
    scored = score_quality(documents, threshold=threshold, keep_text=False)
    count_columns = [
        f"signals.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def near_duplicate_groups(
    spark: SparkSession, source_dir: str, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    return JaccardJoin(
        read_documents(spark, source_dir), width=width, threshold=threshold
    ).groups()


def token_counts(
    spark: SparkSession, source_dir: str, tokenizer: str = COUNTING_TOKENIZER
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the sequence length."""
    return count_tokens(read_documents(spark, source_dir), tokenizer).select(
        "doc_id",
        F.octet_length(sanitise_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def source_mix(spark: SparkSession, source_dir: str, seed: int = 0) -> DataFrame:
    """Compute how many words to sample from each document for a data mix the size of the corpus.

    Weights cycle through 5, 2, 1 over the sources in name order. Each source is capped at three epochs.
    """
    documents = read_documents(spark, source_dir)
    word_counts = materialise(
        documents.select("doc_id", "source", word_count(sanitise_text()).alias("size"))
    )
    mix_plan = plan_mix(
        word_counts,
        assign_cyclic_weights(word_counts, SOURCE_WEIGHTS),
        F.col("size"),
        seed=seed,
    )
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, source_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts.

    ``law`` names the balancing metric. ``grown_shard`` is null because bin packing does not define where
    a document would go if a shard were added.
    """
    text = sanitise_text()
    metadata_columns = {
        "size": stored_size(),
        "text_crc32": F.crc32(text.cast("binary")),
        "digest": digest(text),
    }
    metadata = (
        read_documents(spark, source_dir)
        .withColumns(metadata_columns)
        .select("doc_id", *metadata_columns)
    )
    sharded = assign_shards(
        materialise(metadata), F.col("size"), F.col("digest"), shards=shards
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a language model and return each document's log10 probability. One seventh are ``held_out``."""
    documents = read_documents(spark, source_dir).select(
        "doc_id", _in_fold(7, 2).alias("held_out"), "text"
    )
    return fit_language_model(documents.filter(~F.col("held_out"))).score(documents)


def _in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC32 of the id string modulo ``num_folds`` equals ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
