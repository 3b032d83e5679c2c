"""Tests for snapshot tables, the Bronze directory and the scratch directory. Malformed files are synthetic."""

import json
import os
import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from quotelake import schemas
from quotelake.errors import ConcurrentWriteError, LakeError, MissingLayerError
from quotelake.sources import json_arrays, snapshots
from quotelake.sources.export import Export
from quotelake.sources.scratch import materialize, materialized, get_checkpoint_dir
from quotelake.sources.snapshots import MonthlyTable, SnapshotTable
from tests.samples import (
    day,
    get_file_mtimes,
    write_bronze_file,
    collect_sorted_rows,
    table,
    make_bronze_json,
)

DATE_VALUE_SCHEMA = "date date, value int"


def add(stored, incoming):
    return stored.unionByName(incoming, allowMissingColumns=True)


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = SnapshotTable(spark, str(tmp_path / "none"), DATE_VALUE_SCHEMA)
    assert not missing_table.exists()
    assert (missing_table.read().columns, missing_table.read().count()) == (
        ["date", "value"],
        0,
    )


def test_append_compacts_small_parts_without_losing_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_SMALL_PARTS", 2)
    snapshot_table = SnapshotTable(spark, str(tmp_path), DATE_VALUE_SCHEMA)
    for value in range(4):
        snapshot_table.append(table(spark, [(day(0), value)], DATE_VALUE_SCHEMA))
    assert collect_sorted_rows(snapshot_table.read(), "value") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert len(snapshot_table.current().parts) == 2


def test_compaction_skips_large_parts_and_empty_append_is_noop(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "MAX_SMALL_PARTS", 2)
    monkeypatch.setattr(snapshots, "SMALL_PART_BYTES", 5_000)
    snapshot_table = SnapshotTable(spark, str(tmp_path), DATE_VALUE_SCHEMA)
    snapshot_table.append(
        table(spark, [(day(0), value) for value in range(5_000)], DATE_VALUE_SCHEMA)
    )
    large_parts = snapshot_table.current().parts
    for value in range(3):
        snapshot_table.append(table(spark, [(day(0), value)], DATE_VALUE_SCHEMA))
    assert (
        large_parts.items() < snapshot_table.current().parts.items()
        and len(snapshot_table.current().parts) == 2
    )
    mtimes_before = get_file_mtimes(str(tmp_path))
    snapshot_table.append(table(spark, [], DATE_VALUE_SCHEMA))
    assert (
        get_file_mtimes(str(tmp_path)) == mtimes_before
        and snapshot_table.read().count() == 5_003
    )


def test_merge_rewrites_only_affected_months_and_supports_schema_evolution(
    spark, tmp_path
):
    monthly_table = MonthlyTable(spark, str(tmp_path), DATE_VALUE_SCHEMA)
    monthly_table.replace(table(spark, [(day(0), 1), (day(40), 2)], DATE_VALUE_SCHEMA))
    first_snapshot = monthly_table.current()
    monthly_table.merge(
        table(spark, [(day(41), 3, "new")], f"{DATE_VALUE_SCHEMA}, note string"), add
    )
    assert list(monthly_table.current().without(first_snapshot).parts) == ["2024-02"]
    assert collect_sorted_rows(monthly_table.read()) == [
        (day(0), 1, None),
        (day(40), 2, None),
        (day(41), 3, "new"),
    ]
    assert collect_sorted_rows(monthly_table.read(first_snapshot)) == [
        (day(0), 1),
        (day(40), 2),
    ]


def test_second_concurrent_write_is_rejected(spark, tmp_path):
    monthly_table = MonthlyTable(spark, str(tmp_path), DATE_VALUE_SCHEMA)
    first_write, second_write = (
        monthly_table.stage_merge(
            table(spark, [(day(0), value)], DATE_VALUE_SCHEMA), add
        )
        for value in (1, 2)
    )
    monthly_table.publish(first_write)
    with pytest.raises(ConcurrentWriteError):
        monthly_table.publish(second_write)
    assert collect_sorted_rows(monthly_table.read(), "value") == [(1,)]


def test_attached_data_is_not_modified_and_table_can_be_copied(spark, tmp_path):
    source_path = str(tmp_path / "source")
    table(spark, [(day(0), 1)], DATE_VALUE_SCHEMA).write.parquet(source_path)
    mtimes_before = get_file_mtimes(source_path)
    monthly_table = MonthlyTable(spark, str(tmp_path / "table"), DATE_VALUE_SCHEMA)
    monthly_table.attach(source_path)
    monthly_table.merge(table(spark, [(day(40), 2)], DATE_VALUE_SCHEMA), add)
    copied_df = MonthlyTable(
        spark,
        shutil.copytree(monthly_table.path, str(tmp_path / "copy")),
        DATE_VALUE_SCHEMA,
    ).read()
    assert get_file_mtimes(source_path) == mtimes_before
    assert collect_sorted_rows(copied_df, "value") == [(1,), (2,)]
    assert all("/copy/" in path for path in copied_df.inputFiles())


def test_write_uploads_preserves_names_and_prevents_path_traversal(
    spark, lake, tmp_path
):
    names = [
        "01-bronze/plain_1.json",
        "01-bronze/_hidden",
        "01-bronze/a b+%20é.json ",
        "../outside",
        "a:b*[c].gz",
        "",
    ]
    body = make_bronze_json(("A", "2024-01-01", "1", "1"))
    lake.bronze.write_uploads(
        table(spark, [(name, body) for name in names], schemas.UPLOADS)
    )
    assert collect_sorted_rows(lake.bronze.read(), "source_file", "symbol") == [
        (name, "A") for name in sorted(names)
    ]
    assert (
        len(get_file_mtimes(lake.bronze.path))
        == len(get_file_mtimes(str(tmp_path)))
        == len(names)
    )


def test_each_unreadable_file_yields_one_flagged_row(lake):
    valid_json = make_bronze_json(
        ("A", "2024-01-01", "1", "1"), ("B", "2024-01-01", "1", "1")
    )
    not_utf8 = valid_json.replace("A", "é").encode("latin-1")
    malformed_files = {
        "cut": valid_json[:-20],
        "zero": "",
        "object": "{}",
        "tail": valid_json + "x",
        "latin": not_utf8,
    }
    for name, body in {
        "sub/good +1%.txt": valid_json,
        "none.json": "[]",
        **malformed_files,
    }.items():
        write_bronze_file(lake, name, body)
    assert lake.bronze.listing().count() == 7
    assert set(
        collect_sorted_rows(lake.bronze.read(), "source_file", "readable", "symbol")
    ) == {
        ("01-bronze/sub/good +1%.txt", True, "A"),
        ("01-bronze/sub/good +1%.txt", True, "B"),
        *((f"01-bronze/{name}", False, None) for name in malformed_files),
    }


@pytest.mark.parametrize("stretch_bytes", [7, 150])
def test_reading_uploads_in_splits_matches_json_parser(
    lake, monkeypatch, stretch_bytes
):
    valid_json = make_bronze_json(
        *((f"É{index}", "2024-01-01", "1", str(index)) for index in range(12))
    )
    bodies = {
        "good.txt": valid_json,
        "not_compressed.gz": valid_json,
        "pretty": json.dumps(json.loads(valid_json), indent=2, ensure_ascii=False)
        + "\r\n",
        "in_strings": make_bronze_json(
            *(
                ('"}, {],['.join(["\\" * count] * 2), "", "1", "1")
                for count in (0, 1, 2, 3, 70)
            )
        ),
        "nested": valid_json.replace("{", '{"more": {"a": [1, {"b": 2}], "c": 3}, '),
        "blank": "[" + " " * 200 + "]",
        "cut": valid_json[:-30],
        "no_end": valid_json[:-1],
        "brace": valid_json + "}",
        "marked": "\ufeff" + valid_json,
        "no_comma": valid_json.replace("}, {", "} {", 1),
        "two_commas": valid_json.replace("}, {", "}," + " " * 200 + ", {", 1),
        "last_comma": valid_json[:-1] + " " * 200 + ",]",
        "two_arrays": f"{valid_json},{valid_json}",
        "open_string": valid_json.replace('"1"', '"1', 1),
    }
    expected = []
    for name, body in bodies.items():
        write_bronze_file(lake, name, body)
        try:
            expected += [
                (f"01-bronze/{name}", True, quote["symbol"])
                for quote in json.loads(body)
            ]
        except ValueError:
            expected.append((f"01-bronze/{name}", False, None))
    monkeypatch.setattr(json_arrays, "STRETCH_BYTES", stretch_bytes)
    monkeypatch.setattr(json_arrays, "tasks_for", lambda *_: 4)
    assert collect_sorted_rows(
        lake.bronze.read(), "source_file", "readable", "symbol"
    ) == sorted(expected)


def test_large_upload_splits_do_not_greatly_exceed_target_size(lake, monkeypatch):
    write_bronze_file(
        lake,
        "large.txt",
        make_bronze_json(
            *((f"S}},{{{index}", "2024-01-01", "1", "1") for index in range(200))
        ),
    )
    monkeypatch.setattr(json_arrays, "STRETCH_BYTES", 1_000)
    splits_df = json_arrays.plan_file_splits(lake.bronze.listing(), lake.root, tasks=4)
    split_sizes = [
        end - start for start, end in collect_sorted_rows(splits_df, "start", "end")
    ]
    assert len(split_sizes) > 15 and max(split_sizes) < 1_100


def test_listing_includes_underscore_names_and_excludes_writer_artifacts(lake):
    for name in (
        "_q.json",
        "_drop/q.json",
        "_SUCCESS",
        ".q.json.crc",
        "_temporary/0/part",
        "q.json._COPYING_",
    ):
        write_bronze_file(lake, name, "[]")
    assert collect_sorted_rows(lake.bronze.listing(), "source_file") == [
        ("01-bronze/_drop/q.json",),
        ("01-bronze/_q.json",),
    ]


def test_incremental_read_does_not_open_old_files(lake):
    write_bronze_file(lake, "old", make_bronze_json(("OLD", "2024-01-01", "1", "1")))
    write_bronze_file(lake, "new", make_bronze_json(("NEW", "2024-01-01", "1", "1")))
    old_path = Path(lake.bronze.path, "old")
    os.utime(old_path, (1e9, 1e9))
    records_df = lake.bronze.read(
        materialize(lake.bronze.listing().filter("source_file = '01-bronze/new'"))
    )
    old_path.unlink()
    assert collect_sorted_rows(records_df, "symbol") == [("NEW",)]


def test_file_overwritten_after_listing_is_still_read(lake):
    write_bronze_file(lake, "a", make_bronze_json(("A", "2024-01-01", "1", "1")))
    os.utime(Path(lake.bronze.path, "a"), (1e9, 1e9))
    bronze = lake.bronze
    listing_df = materialize(bronze.listing())
    write_bronze_file(lake, "a", make_bronze_json(("B", "2024-01-01", "1", "1")))
    assert collect_sorted_rows(bronze.read(listing_df), "symbol") == [("B",)]


def test_streaming_missing_table_raises(spark, tmp_path):
    with pytest.raises(MissingLayerError):
        Export(spark, str(tmp_path)).stream("bronze_quotes")


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with materialized(spark.range(3)) as stored:
        path = Path(urlparse(stored.inputFiles()[0]).path)
        assert (
            path.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
            and stored.count() == 3
        )
    assert not path.exists()


def test_checkpoint_dir_is_required_unless_session_is_local():
    def make_stub_session(master, conf):
        spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        get_checkpoint_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert get_checkpoint_dir(make_stub_session("local[2]", {})).startswith("file:")
    with pytest.raises(LakeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn", {}))
