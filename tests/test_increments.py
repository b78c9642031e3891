"""Tests that incremental processing cost scales with delivery or micro-batch size rather than table size."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from civicpanel.plans import deliveries
from civicpanel.sources import keyed
from civicpanel.sources.tables import create_small_dataframe
from civicpanel.streaming import arrivals, jobs, sinks
from tests import made_up
from tests.checks import assert_same_rows
from tests.test_restarts import Stopped, inject_failure, tear_the_write


def _row_counts_by_file(directory):
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(directory).rglob("part-*.parquet")
    }


@pytest.fixture(scope="module")
def many_requests(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("many")
    return made_up.add_part_file(
        source_dir, "service_requests", [made_up.request(key) for key in range(250_000)]
    )


@pytest.mark.parametrize(
    "job",
    [
        deliveries.upsert_request_updates,
        deliveries.merge_daily_count_changes,
        jobs.stream_request_upserts,
    ],
)
def test_updates_have_bounded_write_amplification(
    spark, many_requests, tmp_path, output_dir, job
):
    (tmp_path / "service_requests.parquet").symlink_to(
        f"{many_requests}/service_requests.parquet"
    )
    job(spark, made_up.add_part_file(tmp_path, "request_updates", []), output_dir)
    files_before = _row_counts_by_file(output_dir)

    updates = [
        made_up.request(key, borough="BRONX", fetched=1)
        for key in range(0, 250_000, 2_500)
    ]
    bronx_df = job(
        spark, made_up.add_part_file(tmp_path, "request_updates", updates), output_dir
    ).filter("borough = 'BRONX'")
    assert (
        bronx_df.first().count_after
        if "count_after" in bronx_df.columns
        else bronx_df.count()
    ) == 100
    assert (
        100
        <= sum(
            count
            for path, count in _row_counts_by_file(output_dir).items()
            if path not in files_before
        )
        < 250
    )


def test_delta_compaction_recovers_from_failure_without_data_loss(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(keyed, "_LEAST_FOLDED_BYTES", 0)
    rng = random.Random(1)
    schema = "key long, time int, change int"
    expected = {key: (key, 1, -1) for key in range(10)}

    def open_table():
        return keyed.KeyedTable(
            output_dir,
            ["key"],
            create_small_dataframe(spark, expected.values(), schema),
            ["time"],
        )

    open_table()
    for change_id in range(6):
        rows = [(key, rng.randrange(3), change_id) for key in rng.sample(range(40), 30)]
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            inject_failure(patch, keyed, "write_table", 1, tear_the_write)
            open_table().append(
                f"change-{change_id}", create_small_dataframe(spark, rows, schema)
            )
        assert_same_rows(open_table().read(), expected.values())
        open_table().append(
            f"change-{change_id}", create_small_dataframe(spark, rows, schema)
        )
        expected |= {
            row[0]: row for row in rows if row[1] >= expected.get(row[0], row)[1]
        }

    open_table().append("change-0", create_small_dataframe(spark, [(99, 9, 9)], schema))
    assert_same_rows(open_table().read(), expected.values())
    assert (
        Path(output_dir, "base-0").exists()
        and len(list(Path(output_dir).rglob("delta=*"))) < 6
    )


def test_distinct_arrests_shuffle_size_does_not_grow_across_batches(
    spark, tmp_path, monkeypatch, capsys
):
    original_write = sinks.write_table
    shuffle_row_counts = []

    def measure_and_write(rows, path):
        rows.collect()
        rows.explain("formatted")
        stage_row_counts = re.findall(
            r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
        )
        shuffle_row_counts.append(sum(map(float, stage_row_counts)))
        return original_write(rows, path)

    monkeypatch.setattr(sinks, "write_table", measure_and_write)
    for batch in range(10):
        made_up.add_part_file(
            tmp_path,
            "arrests",
            [made_up.arrest(key) for key in (-1, *range(batch, 5_000, 10))],
        )
    assert (
        jobs.stream_distinct_arrests(spark, str(tmp_path), batches=10).count() == 5_001
    )
    assert shuffle_row_counts == [501] + [502] * 9


def test_batch_bytes_are_capped_regardless_of_backlog(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(arrivals, "BATCH_BYTES_PER_CORE", 1)
    for key in range(4):
        made_up.add_part_file(tmp_path, "arrests", [made_up.arrest(key)])
    assert (
        jobs.stream_distinct_arrests(
            spark, str(tmp_path), output_dir, batches=1
        ).count()
        == 4
    )
    assert len(list(Path(output_dir).rglob("batch_no=*"))) == 4


def test_single_file_is_split_into_requested_batches_despite_column_pruning(
    spark, sample_dir, output_dir
):
    jobs.stream_distinct_arrests(spark, sample_dir, output_dir, batches=4)
    assert len(list(Path(output_dir).rglob("batch_no=*"))) == 4
