"""Check each streaming job against its reference SQL, with shuffled input, restarts and a replayed micro-batch."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotelake import schemas
from quotelake.jobs.extract import extract
from quotelake.operators.gold import compute_daily_totals
from quotelake.plans import streams_sql
from quotelake.sources.export import TABLE_SCHEMAS, Export
from quotelake.sources.lake import GOLD, STREAMS, Lake
from quotelake.streaming import gold, records, responses, uploads
from tests.comparing import assert_matches_sql
from tests.samples import (
    RUN_TIMESTAMP,
    make_arrow_table,
    get_file_mtimes,
    write_bronze_file,
    payload,
    record,
    collect_sorted_rows,
    silver,
    silver_rows,
    table,
    make_bronze_json,
)


class IncrementalTableWriter:
    """Writes one export table in batches to simulate a streaming source."""

    def __init__(
        self, lake: Lake, export_dir: str, source_dir: Path, name: str
    ) -> None:
        self.lake = lake
        self.folder = source_dir
        self.name = name
        self.rows = pq.read_table(Path(export_dir, f"{name}.parquet"))
        source_dir.mkdir()

    def stream(self):
        return self.lake.spark.readStream.schema(TABLE_SCHEMAS[self.name]).parquet(
            str(self.folder)
        )

    def deliver(self, batch: pa.Table) -> None:
        if self.name == "bronze_uploads":
            for upload in batch.to_pylist():
                write_bronze_file(
                    self.lake, Path(upload["source_file"]).name, upload["body"]
                )
        else:
            pq.write_table(
                batch, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
            )

    def play(self, job: Callable[[], object]):
        """Write the shuffled rows in two halves, running ``job`` after each.

        The first micro-batch's checkpoint commit is deleted so that the restart replays it.
        A final run with no new input must not add or remove data files; its result is returned.
        """
        first_indices, second_indices = np.array_split(
            np.random.default_rng(3).permutation(len(self.rows)), 2
        )
        self.deliver(self.rows.take(first_indices))
        job()
        commit_files = list(
            Path(self.lake.path(STREAMS)).glob("*/checkpoint/commits/*0*")
        )
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        self.deliver(self.rows.take(second_indices))
        job()
        files_before_rerun = self._data_files()
        result = job()
        assert self._data_files() == files_before_rerun
        return result

    def _data_files(self) -> set[str]:
        return {
            name
            for name in get_file_mtimes(self.lake.root)
            if name.endswith((".parquet", ".json"))
        }


@pytest.fixture
def feed_of(lake, export_dir, tmp_path):
    return lambda name: IncrementalTableWriter(
        lake, export_dir, tmp_path / "feed", name
    )


def test_responses_are_written_to_bronze_exactly_once(spark, lake, export_dir, feed_of):
    writer = feed_of("api_responses")
    writer.play(
        lambda: responses.extract_continuously(spark, lake.root, writer.stream())
    )
    assert_matches_sql(
        lake.bronze.read_batches(), streams_sql.STREAMED_BRONZE, export_dir
    )


def test_multi_file_table_is_streamed_in_multiple_batches(
    spark, lake, export_dir, tmp_path
):
    multi_file_export = Export(spark, str(tmp_path))
    Export(spark, export_dir).table("bronze_quotes").repartition(3).write.parquet(
        multi_file_export.path("bronze_quotes")
    )
    quotes_df = records.deduplicate_quote_stream(
        spark, lake.root, multi_file_export.stream("bronze_quotes", batch_bytes=1)
    )
    assert_matches_sql(quotes_df, streams_sql.DISTINCT_QUOTES, export_dir)
    assert any("batch_id=2" in path for path in quotes_df.inputFiles())


def test_late_responses_are_counted_in_their_event_time_hour(
    spark, lake, export_dir, feed_of
):
    writer = feed_of("api_responses")
    hourly_health_df = writer.play(
        lambda: responses.monitor_extraction(spark, lake.root, writer.stream())
    )
    assert_matches_sql(hourly_health_df, streams_sql.HOURLY_HEALTH, export_dir)


def test_upsert_keeps_higher_priority_record_regardless_of_arrival_order(
    spark, lake, export_dir, feed_of
):
    lake.silver.attach(f"{export_dir}/silver_quotes.parquet")
    writer = feed_of("bronze_quotes")
    writer.play(lambda: records.upsert_stream(spark, lake.root, writer.stream()))
    assert_matches_sql(
        lake.silver.read().drop("processed_at"),
        streams_sql.SILVER_WITH_RECORDS,
        export_dir,
    )


def test_quotes_are_deduplicated_regardless_of_arrival_delay(
    spark, lake, export_dir, feed_of
):
    writer = feed_of("bronze_quotes")
    quotes_df = writer.play(
        lambda: records.deduplicate_quote_stream(spark, lake.root, writer.stream())
    )
    assert_matches_sql(quotes_df, streams_sql.DISTINCT_QUOTES, export_dir)


def test_marts_exclude_superseded_records(spark, lake, export_dir, feed_of):
    writer = feed_of("bronze_quotes")
    writer.play(lambda: records.maintain_marts(spark, lake.root, writer.stream()))
    assert_matches_sql(lake.read_marts(), streams_sql.MARTS_FROM_RECORDS, export_dir)


def test_marts_retain_months_not_in_batch(spark, lake, feed_of):
    lake.silver.replace(silver(spark, {"A": [10]}))
    writer = feed_of("bronze_quotes")
    for quote in (
        record("a", "A", "2024-02-01", "20"),
        record("b", "A", "2024-03-01", "60"),
    ):
        writer.deliver(make_arrow_table([quote], schemas.BRONZE_RECORDS))
        records.maintain_marts(spark, lake.root, writer.stream())
    assert collect_sorted_rows(lake.read_marts()) == [
        ("A", 30.0, 102.0, 10.0, 60.0, 500.0)
    ]


def test_each_upload_is_merged_once(spark, lake, export_dir, feed_of):
    lake.silver.attach(f"{export_dir}/silver_quotes.parquet")
    report_df = feed_of("bronze_uploads").play(
        lambda: uploads.ingest_uploads(spark, lake.root)
    )
    assert_matches_sql(
        lake.silver.read().drop("processed_at"),
        streams_sql.SILVER_WITH_UPLOADS,
        export_dir,
    )
    assert_matches_sql(report_df, streams_sql.UPLOAD_COUNTS, export_dir)


def test_ingest_folder_loads_batches_and_uploads_regardless_of_mtime(spark, lake):
    write_bronze_file(
        lake, "first.json", make_bronze_json(("A", "2024-01-01", "1", "1"))
    )
    uploads.ingest_folder(spark, lake.root)
    extract(
        spark,
        lake.root,
        table(
            spark,
            [(1, "B", RUN_TIMESTAMP, payload({"2024-01-01": "2"}))],
            schemas.RESPONSES,
        ),
    )
    write_bronze_file(
        lake, "late.json", make_bronze_json(("C", "2024-01-01", "3", "1"))
    )
    os.utime(Path(lake.bronze.path, "late.json"), (1e9, 1e9))
    report_df = uploads.ingest_folder(spark, lake.root)
    assert collect_sorted_rows(lake.silver.read(), "symbol", "source_file") == [
        ("A", "01-bronze/first.json"),
        ("B", "01-bronze/quotes_20250405.json"),
        ("C", "01-bronze/late.json"),
    ]
    assert collect_sorted_rows(report_df, "readable") == [(True,), (True,)]


def test_each_upload_is_counted_once(spark, lake, export_dir, feed_of):
    report_df = feed_of("bronze_uploads").play(
        lambda: uploads.count_uploads(spark, lake.root)
    )
    assert_matches_sql(report_df, streams_sql.UPLOAD_COUNTS, export_dir)


def test_gold_partition_retains_rows_from_earlier_batches(
    spark, lake, export_dir, feed_of
):
    writer = feed_of("silver_quotes")
    writer.play(lambda: gold.maintain_gold(spark, lake.root, writer.stream()))
    assert_matches_sql(
        compute_daily_totals(lake.read_gold()), streams_sql.GOLD_DAY_TOTALS, export_dir
    )


def test_batch_rewrites_only_affected_gold_partitions(spark, lake, feed_of):
    writer = feed_of("silver_quotes")
    first_partition_path = lake.path(GOLD, "year=2024/month=01/day=01")
    mtimes_per_batch = []
    for prices in ({"A": [1, 2]}, {"B": [None, 3]}):
        writer.deliver(make_arrow_table(silver_rows(prices), schemas.SILVER))
        gold.maintain_gold(spark, lake.root, writer.stream())
        mtimes_per_batch.append(get_file_mtimes(first_partition_path))
    assert mtimes_per_batch[0] == mtimes_per_batch[1] != {}
    assert collect_sorted_rows(lake.read_gold(), "day", "symbol") == [
        (1, "A"),
        (2, "A"),
        (2, "B"),
    ]
