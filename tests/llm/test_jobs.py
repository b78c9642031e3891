"""Test behaviour shared by all corpus jobs: the CLI, batch size limits and task retries."""

import math
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicpanel import cli
from civicpanel.llm import batches, jobs
from civicpanel.llm.__main__ import JOBS
from civicpanel.operators import joins
from civicpanel.session import overridden
from tests.checks import assert_same_rows
from tests.llm import corpus


def test_job_runs_from_cli(spark, odd_corpus, output_dir):
    cli.main(
        ["document_shards", odd_corpus, "--shards", "2", "--save", output_dir], JOBS
    )
    assert {row.shard for row in spark.read.parquet(output_dir).collect()} == {0, 1}


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[2] / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_text_udf_limits_batch_bytes_and_replaces_invalid_utf8(spark):
    def describe_batch(texts):
        return pa.array([f"{text[:2]} of {len(texts)}" for text in texts.to_pylist()])

    # The first text is deliberately invalid UTF-8.
    text_col = F.when(F.col("id") == 0, F.lit(b"\xffa").cast("string")).otherwise(
        F.repeat(F.lit("x"), batches.BATCH_BYTES)
    )
    result_df = spark.range(4, numPartitions=1).select(
        batches.apply_text_udf(describe_batch, "string", text_col)
    )
    assert [row[0] for row in result_df.collect()] == [
        "\ufffda of 2",
        "xx of 2",
        "xx of 1",
        "xx of 1",
    ]


@pytest.mark.parametrize("job", [jobs.packed_pieces, jobs.language_model_scores])
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(jobs, "_BYTES_WORTH_A_TASK", 1_000)
    input_dir = corpus.write_tables(
        tmp_path,
        documents=[
            corpus.make_document(n, corpus.generate_prose(n, n)) for n in range(1, 300)
        ],
    )
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result_df = job(spark, input_dir)
        expected = result_df.collect()
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize(
    "job", [jobs.near_duplicate_groups, jobs.source_mix, jobs.document_shards]
)
def test_results_are_unchanged_when_lookups_are_too_large_to_broadcast(
    spark, tmp_path, monkeypatch, job
):
    near_duplicates = [
        corpus.make_document(
            100 + n,
            corpus.replace_random_words(corpus.generate_prose(1, 100), n, 1 + n % 3),
        )
        for n in range(30)
    ]
    input_dir = corpus.write_tables(
        tmp_path, documents=corpus.make_edge_case_documents() + near_duplicates
    )
    expected = job(spark, input_dir).collect()
    monkeypatch.setattr(joins, "measured_bytes", lambda _: math.inf)
    assert_same_rows(job(spark, input_dir), expected)
