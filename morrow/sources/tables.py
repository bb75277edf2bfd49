"""Versioned Parquet tables supporting full overwrites, appends and partition-level upserts."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from morrow.session import checkpoint, releasing_shuffles, run_concurrently
from morrow.sources.folders import (
    Folder,
    require_current_version,
    find_current_version,
    new_version,
    scratch_folder,
)

Transform = Callable[[DataFrame], DataFrame]

# Tables with a date column are also partitioned by year, so their default bucket count is divided by this factor.
TYPICAL_YEARS = 8
BUCKETS_CONFIG_KEY = "spark.morrow.table.buckets"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimiser can recognise as empty."""
    return spark.createDataFrame([], schema).limit(0)


def save(rows: DataFrame, table: Folder, partition_by: str | None = None) -> DataFrame:
    """Overwrite a table with ``rows`` and return a DataFrame that reads the written files."""
    writer = (
        rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
        if partition_by
        else rows.write
    )
    with new_version(table) as version:
        writer.parquet(version.folder.path)
        version.facts["schema"] = rows.schema.jsonValue()
    return rows.sparkSession.read.schema(rows.schema).parquet(version.folder.path)


def save_tables(out: Folder, **tables: DataFrame) -> dict[str, DataFrame]:
    """Save independent tables concurrently, using each keyword as the table name."""
    save_tasks = [partial(save, df, out / name) for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(out.spark, save_tasks)))


def load_table(table: Folder) -> DataFrame:
    """Load the current version of any table written by a job."""
    version = require_current_version(table)
    schema = StructType.fromJson(version.facts["schema"])
    if "parts" in version.facts:
        return _read_partitions(table, schema, list(version.facts["parts"].values()))
    return table.spark.read.schema(schema).parquet(version.folder.path)


def resolve_input_table(spark: SparkSession, table: str | DataFrame) -> DataFrame:
    """Resolve a user-supplied input: a DataFrame, a path to a versioned table, or a path to plain Parquet files."""
    if isinstance(table, DataFrame):
        return table
    folder = Folder(spark, table)
    return (
        load_table(folder)
        if find_current_version(folder)
        else spark.read.parquet(table)
    )


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function ``stage(rows, *partition_by)`` that materialises rows as a staging table in the shared folder.

    Unlike a checkpoint, a staging table is columnar and has size statistics, so downstream reads can be
    pruned and joins on it can split skewed keys. The tables are deleted on exit.
    """
    table_ids = count()
    with scratch_folder(spark) as folder:

        def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
            path = (folder / str(next(table_ids))).path
            with releasing_shuffles(spark):
                rows.write.parquet(path, partitionBy=list(partition_by) or None)
            return spark.read.schema(rows.schema).parquet(path).select(rows.columns)

        yield stage


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table whose appends add new files without reading or rewriting existing data."""

    folder: Folder
    schema: StructType | str
    compression: str | None = None

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame before the first write."""
        return _read_partitions(self.folder, self.schema, list(self._sizes()))

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` atomically."""
        self._write(rows, self._sizes())

    def compact(self, combine: Transform, growth: float) -> None:
        """Rewrite the table using ``combine`` if the appended row count exceeds ``growth`` times the first write's."""
        base_count, *appended_counts = self._sizes().values()
        if sum(appended_counts) > growth * base_count:
            self._write(combine(self.read()), {})

    def _sizes(self) -> dict[str, int]:
        if not (version := find_current_version(self.folder)):
            return {}
        return dict.fromkeys(version.facts["parts"].values(), 0) | version.facts.get(
            "rows", {}
        )

    def _write(self, rows: DataFrame, retained_counts: dict[str, int]) -> None:
        schema = create_empty_df(self.folder.spark, self.schema).schema
        with new_version(self.folder) as version:
            rows.select(schema.names).write.parquet(
                version.folder.path, compression=self.compression
            )
            row_counts = retained_counts | {
                version.name: _read_partitions(
                    self.folder, schema, [version.name]
                ).count()
            }
            version.facts.update(
                schema=schema.jsonValue(),
                parts={path: path for path in row_counts},
                rows=row_counts,
            )


@dataclass(frozen=True)
class KeyedTable:
    """A table with atomic updates that rewrite only the affected partitions.

    Rows are partitioned by a hash bucket of ``keys`` and, if ``dated`` names a date column, by its year.
    A nightly load of all series therefore rewrites one year, and a backfill of one series rewrites one bucket.
    The number of ``buckets`` is fixed at the first write. It defaults to the session's
    ``spark.morrow.table.buckets``, falling back to a value derived from the cluster's default parallelism.
    """

    folder: Folder
    schema: StructType | str
    keys: tuple[str, ...]
    dated: str | None = None
    buckets: int | None = None

    def read(self, since: date | None = None) -> DataFrame:
        """Return all rows, or those on or after ``since`` with earlier years pruned. Empty before the first update."""
        state = self._state()
        if since is None:
            return self._read(state, state["parts"])
        recent_parts = [
            part for part in state["parts"] if _parse_partition(part)[1] >= since.year
        ]
        return self._read(state, recent_parts).filter(F.col(self.dated) >= since)

    def rows_from(self, start_dates: DataFrame) -> DataFrame:
        """Return each series' rows on or after its date in ``start_dates``, reading only the relevant partitions."""
        state = self._state()
        min_years = dict(
            sorted(
                map(_parse_partition, self._touched(state, start_dates)), reverse=True
            )
        )
        parts = [
            part
            for part in state["parts"]
            if _parse_partition(part)[1]
            >= min_years.get(_parse_partition(part)[0], math.inf)
        ]
        df = self._read(state, parts).join(
            start_dates.withColumnRenamed(self.dated, "start"), list(self.keys)
        )
        return df.filter(F.col(self.dated) >= F.col("start")).drop("start")

    def last_before(self, start_dates: DataFrame) -> DataFrame:
        """Return each series' latest row before its date in ``start_dates``, scanning earlier years only as needed."""
        state, keys = self._state(), list(self.keys)
        result, pending_buckets = self._read(state, []), dict(
            sorted(map(_parse_partition, self._touched(state, start_dates)))
        )
        partition_values = {part: _parse_partition(part) for part in state["parts"]}
        for year in sorted(
            {year for _, year in partition_values.values()}, reverse=True
        ):
            if parts := [
                part
                for part, (bucket, part_year) in partition_values.items()
                if part_year == year <= pending_buckets.get(bucket, 0)
            ]:
                df = self._read(state, parts).join(
                    start_dates.withColumnRenamed(self.dated, "start"), keys
                )
                last_row = F.max_by(F.struct(*result.columns), self.dated).alias("last")
                latest_df = (
                    df.filter(F.col(self.dated) < F.col("start"))
                    .groupBy(keys)
                    .agg(last_row)
                    .select("last.*")
                )
                result = result.unionByName(checkpoint(latest_df))
                start_dates = start_dates.join(result, keys, "anti")
                pending_buckets = dict(
                    sorted(map(_parse_partition, self._touched(state, start_dates)))
                )
        return result

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, reading only the relevant partitions."""
        state = self._state()
        return self._read(
            state, _filter_partitions(state["parts"], self._touched(state, keys))
        ).join(keys, keys.columns, "semi")

    def merge(
        self, rows: DataFrame, combine: Transform, batch_id: int | None = None
    ) -> None:
        """Upsert ``rows``, using ``combine`` to reduce existing and new rows to one per key.

        For non-idempotent merges, pass an increasing ``batch_id`` so that already merged batches are skipped.
        """
        state = self._state()
        if batch_id is not None:
            if batch_id <= state.get("batch_id", -1):
                return
            state["batch_id"] = batch_id
        self._rewrite(
            state,
            rows,
            lambda existing: combine(
                existing.unionByName(rows.select(existing.columns))
            ),
        )

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Delete the existing rows matching ``keys`` and insert ``rows``, each of which must also match ``keys``."""
        self._rewrite(
            self._state(),
            keys,
            lambda existing: rows.unionByName(
                existing.join(keys, keys.columns, "anti")
            ),
        )

    def _state(self) -> dict:
        if version := find_current_version(self.folder):
            return version.facts
        spark = self.folder.spark
        default_buckets = math.ceil(
            spark.sparkContext.defaultParallelism / (TYPICAL_YEARS if self.dated else 1)
        )
        return {
            "buckets": self.buckets
            or int(spark.conf.get(BUCKETS_CONFIG_KEY, str(default_buckets))),
            "parts": {},
        }

    def _bucket(self, state: dict) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(state["buckets"]))

    def _part(self, state: dict, rows: DataFrame) -> Column:
        """Build the partition value: '7_2025' for bucket 7 in 2025, or '7' (the whole bucket) for undated rows."""
        return F.concat_ws(
            "_",
            self._bucket(state),
            F.year(self.dated) if self.dated in rows.columns else F.lit(None),
        )

    def _touched(self, state: dict, rows: DataFrame) -> set[str]:
        return {
            f"part={part}"
            for (part,) in rows.select(self._part(state, rows)).distinct().collect()
        }

    def _read(self, state: dict, parts: Iterable[str]) -> DataFrame:
        return _read_partitions(
            self.folder, self.schema, [state["parts"][part] for part in parts]
        )

    def _rewrite(
        self, state: dict, affected_keys: DataFrame, transform: Transform
    ) -> None:
        affected_parts = self._touched(state, affected_keys)
        if not affected_parts and find_current_version(self.folder):
            return
        stale_parts = _filter_partitions(state["parts"], affected_parts)
        existing = self._read(state, stale_parts)
        updated = transform(existing).withColumn("part", self._part(state, existing))
        with new_version(self.folder) as version:
            updated.hint("rebalance", "part").write.partitionBy("part").parquet(
                version.folder.path
            )
            retained_parts = {
                part: path
                for part, path in state["parts"].items()
                if part not in stale_parts
            }
            new_parts = {
                part: f"{version.name}/{part}"
                for part in _filter_partitions(version.folder.names(), affected_parts)
            }
            version.facts.update(
                state,
                schema=existing.schema.jsonValue(),
                parts=retained_parts | new_parts,
            )


def _parse_partition(part: str) -> tuple[str, int]:
    """Parse a partition name of a year-partitioned table into its bucket and year."""
    bucket, _, year = part.partition("_")
    return bucket, int(year)


def _filter_partitions(parts: Iterable[str], affected_parts: set[str]) -> set[str]:
    return {
        part
        for part in parts
        if part in affected_parts or part.partition("_")[0] in affected_parts
    }


def _read_partitions(
    table: Folder, schema: StructType | str, parts: list[str]
) -> DataFrame:
    paths = [(table / part).path for part in parts]
    return (
        table.spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(table.spark, schema)
    )
