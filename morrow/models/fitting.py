"""Distribute large numbers of small model fits across Spark tasks."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from morrow.session import checkpoint

Fit = Callable[..., Mapping[str, Sequence]]


def repartition_by_fits(
    df: DataFrame, fits_per_row: Column, fewest: int, most: int
) -> DataFrame:
    """Repartition rows evenly, targeting between ``fewest`` and ``most`` fits per task.

    Spark sizes partitions by bytes, so it would put a few megabytes that take hours to fit into a single task.
    """
    df = checkpoint(df)
    total_fits = df.agg(F.sum(fits_per_row)).first()[0] or 1
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        min(
            math.ceil(total_fits / fewest),
            cores * math.ceil(total_fits / (cores * most)),
        )
    )


def fit_windows(
    blocks: DataFrame,
    fit: Fit,
    result_ddl: str,
    shape: tuple[int, int],
    batch_size: int,
) -> DataFrame:
    """Apply ``fit`` to each window in the blocks from ``pack_windows``, returning one row per forecast origin.

    Each row has the block's columns, the origin's columns and the columns in ``result_ddl``. ``fit`` receives
    up to ``batch_size`` windows of ``shape`` (rows, values per row) as one array, each left-padded with NaN.
    If the blocks have an ``options`` column, its fields are passed as keyword arguments.
    """
    passthrough_schema = blocks.drop("history", "origins").schema
    passthrough_cols = passthrough_schema.names
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for options, group in _group_by_options(batches):
            origins = group["origins"]
            windows = [
                window
                for history, count in zip(
                    group["history"], origins.value_lengths().to_pylist()
                )
                for window in _last_windows(
                    history.values.to_numpy(zero_copy_only=False), shape, count
                )
            ]
            chunk_size = math.ceil(len(windows) / math.ceil(len(windows) / batch_size))
            fitted = [
                fit(np.stack(windows[i : i + chunk_size]), **options)
                for i in range(0, len(windows), chunk_size)
            ]
            yield _concat_columns(
                group.select(passthrough_cols).take(pc.list_parent_indices(origins)),
                pa.RecordBatch.from_struct_array(origins.flatten()),
                pa.concat_batches(
                    [_to_arrow(columns, arrow_schema) for columns in fitted]
                ),
            )

    return blocks.mapInArrow(
        fit_partition,
        StructType(
            [
                *passthrough_schema,
                *blocks.schema["origins"].dataType.elementType,
                *result_schema,
            ]
        ),
    )


def fit_series(series: DataFrame, fit: Fit, result_ddl: str) -> DataFrame:
    """Apply ``fit`` to each row's ``history`` and ``options``, replacing ``history`` with rows of ``result_ddl``."""
    passthrough_schema = series.drop("history").schema
    passthrough_cols = passthrough_schema.names
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for options, group in _group_by_options(batches):
            histories = (
                history.values.to_numpy(zero_copy_only=False)
                for history in group["history"]
            )
            fitted = [
                _to_arrow(fit(history, **options), arrow_schema)
                for history in histories
            ]
            parent_indices = np.repeat(
                np.arange(len(fitted)), [len(rows) for rows in fitted]
            )
            yield _concat_columns(
                group.select(passthrough_cols).take(parent_indices),
                pa.concat_batches(fitted),
            )

    return series.mapInArrow(
        fit_partition, StructType([*passthrough_schema, *result_schema])
    )


def _group_by_options(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    for batch in batches:
        options = (
            batch["options"].to_pylist()
            if "options" in batch.schema.names
            else [{}] * len(batch)
        )
        indices_by_options = {}
        for i, row_options in enumerate(options):
            indices_by_options.setdefault(repr(row_options), []).append(i)
        for indices in indices_by_options.values():
            yield options[indices[0]], batch.take(indices)


def _last_windows(
    history: np.ndarray, shape: tuple[int, int], count: int
) -> np.ndarray:
    padded = np.pad(
        history.reshape(-1, shape[1]),
        ((shape[0] - 1, 0), (0, 0)),
        constant_values=np.nan,
    )
    return sliding_window_view(padded, shape)[-count:, 0]


def _to_arrow(columns: Mapping[str, Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Convert columns to a record batch, mapping NaN to null and each row of a 2-D array to a list."""
    arrays = [
        pa.array(list(columns[field.name]), from_pandas=True).cast(field.type)
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _concat_columns(*batches: pa.RecordBatch) -> pa.RecordBatch:
    names = [name for batch in batches for name in batch.schema.names]
    return pa.RecordBatch.from_arrays(
        [column for batch in batches for column in batch.columns], names
    )
