"""Tests that table and CSV storage is lossless and that failed writes leave existing data intact."""

import csv
import random
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from morrow.session import broadcast_if_small, get_shared_path
from morrow.sources.folders import (
    Folder,
    require_current_version,
    resolve_output_folder,
    list_superseded_versions,
)
from morrow.sources.tables import AppendOnlyTable, KeyedTable, load_table, save, staging
from tests.support import day, to_sorted_tuples

COUNTS_SCHEMA = "id bigint, date date, n bigint"


def read_csv_rows(folder, pattern: str = "**/*.csv") -> list[list[list[str]]]:
    return [
        list(csv.reader(path.read_text().splitlines()))
        for path in sorted(Path(folder.path).glob(pattern))
    ]


def add_up(rows):
    return rows.groupBy("id", "date").agg(F.sum("n").alias("n"))


def counts(spark, ids, *years: int, n: int = 1):
    return spark.createDataFrame(
        [(key, day(f"{year}-01-01"), n) for key in ids for year in years], COUNTS_SCHEMA
    )


def get_totals_by_id(table: KeyedTable) -> list[int]:
    return [
        total
        for _, total in to_sorted_tuples(
            load_table(table.folder).groupBy("id").sum("n")
        )
    ]


def list_current_partitions(table: KeyedTable) -> list[str]:
    return [
        name
        for name in require_current_version(table.folder).folder.names()
        if name.startswith("part=")
    ]


@pytest.fixture
def counters(spark, out):
    table = KeyedTable(out, COUNTS_SCHEMA, ("id",), "date", buckets=2)
    table.merge(counts(spark, range(6), 2023, 2024, 2025), add_up)
    return table


def test_failed_write_preserves_previous_version(spark, out):
    save(spark.range(3), out)
    with pytest.raises(Exception, match="stop"):
        save(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id"), out
        )
    assert load_table(out).count() == 3
    save(spark.range(5), out)
    assert load_table(out).count() == 5


def test_empty_table_preserves_columns_and_missing_table_raises(spark, out):
    save(
        spark.range(0).selectExpr("id", "1 AS part"), out / "empty", partition_by="part"
    )
    assert (load_table(out / "empty").columns, load_table(out / "empty").count()) == (
        ["id", "part"],
        0,
    )
    with pytest.raises(FileNotFoundError):
        load_table(out / "missing")


def test_incremental_merge_rewrites_one_year_and_backfill_rewrites_one_bucket(
    spark, counters
):
    counters.merge(counts(spark, range(6), 2025), add_up)
    assert list_current_partitions(counters) == ["part=0_2025", "part=1_2025"]
    counters.merge(counts(spark, [3], 2023, 2024, 2025), add_up)
    assert [partition[-4:] for partition in list_current_partitions(counters)] == [
        "2023",
        "2024",
        "2025",
    ]
    assert get_totals_by_id(counters) == [4, 4, 4, 7, 4, 4]


def test_version_is_superseded_when_its_partitions_are_unreferenced(spark, counters):
    for _ in range(2):
        counters.merge(counts(spark, range(6), 2025), add_up)
    assert list_superseded_versions(counters.folder) == [counters.folder / "v00000002"]


def test_merge_is_idempotent_per_batch_id(spark, counters):
    for batch_id in (0, 0, 1, 0):
        counters.merge(counts(spark, [0], 2025, n=10), add_up, batch_id)
    assert to_sorted_tuples(counters.rows_of(spark.range(1)), "n") == [
        (1,),
        (1,),
        (21,),
    ]


def test_replacing_series_drops_its_other_years_and_can_empty_partition(
    spark, counters
):
    counters.replace(spark.range(5), counts(spark, [1], 2026, n=9))
    assert get_totals_by_id(counters) == [9, 3]


def test_table_preserves_initial_bucket_count(spark, counters):
    replace(counters, buckets=7).merge(counts(spark, range(6), 2024), add_up)
    assert (get_totals_by_id(counters), counters.read().count()) == ([4] * 6, 18)


def test_small_appends_are_compacted_after_growth_threshold(spark, out):
    table = AppendOnlyTable(out, COUNTS_SCHEMA)
    for ids, expected_count in ((range(10), 10), (range(2), 12), (range(2), 10)):
        table.append(counts(spark, ids, 2025))
        table.compact(add_up, growth=0.25)
        assert load_table(out).count() == expected_count
        assert any("/v00000001/" in file for file in table.read().inputFiles()) == (
            len(out.names()) < 6
        )
    assert to_sorted_tuples(table.read(), "n") == [(1,)] * 8 + [(3,)] * 2


def test_staging_cleans_up_tables_on_exception(spark):
    shared_folder = Folder(spark, get_shared_path(spark))
    initial_names = set(shared_folder.names())
    with pytest.raises(InterruptedError), staging(spark) as stage:
        assert to_sorted_tuples(
            stage(spark.range(2).selectExpr("id % 2 AS half", "id"), "half")
        ) == [(0, 0), (1, 1)]
        raise InterruptedError
    assert set(shared_folder.names()) <= initial_names


def test_default_output_folders_are_unique_and_under_shared_path(spark):
    first = resolve_output_folder(spark, None)
    second = resolve_output_folder(spark, None)
    assert first != second
    assert first.path.startswith(get_shared_path(spark))


def test_shared_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        conf={},
        sparkContext=Mock(master="yarn", **{"getCheckpointDir.return_value": None}),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_path(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_shared_path(cluster_session) == "hdfs:///shared"
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )


@pytest.mark.parametrize(("rows", "hinted"), [(5, True), (6, False)])
def test_broadcast_hint_is_applied_only_within_row_limit(spark, capsys, rows, hinted):
    spark.range(9).join(
        broadcast_if_small(spark.range(rows), max_rows=5), "id"
    ).explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == hinted
