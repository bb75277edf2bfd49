"""Store a corpus as a single stream of token ids, split into independent entropy-coded blocks.

An output consists of Parquet files with one block per row, plus JSON metadata shared by all blocks: the token
``frequencies``, the coder's ``lanes`` and ``steps``, and the ``run_starts``. Each block stores whole documents, with
their ``doc_ids`` and ``lengths``, as the fields of ``morrow.llm.kernels.rans.EncodedBlock``. Its first token is at
stream position ``run_starts[run] + offset``. Parquet is used only as a container, so any file system is supported.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from morrow.llm.documents import text_bytes
from morrow.llm.kernels.arrays import regroup_batches, lengths_to_offsets
from morrow.llm.kernels.rans import (
    EncodedBlock,
    RansCoder,
    CorruptBlockError,
    normalise_frequencies,
)
from morrow.llm.kernels.texts import iter_text_chunks
from morrow.llm.kernels.tokenizing import TextEncoder, TokenizerFile
from morrow.sources.folders import Folder, Version, require_current_version, new_version
from morrow.sources.tables import staging

CHUNK_BYTES = 1 << 23

BLOCK_SCHEMA = """run int, offset long, first_id long, last_id long, doc_ids array<long>, lengths array<long>,
    words binary, states binary, cursors array<long>, checksums array<long>"""


@dataclass(frozen=True)
class BlockSettings:
    """Block size and entropy coder settings.

    A block contains the documents that start within a span of ``block_tokens`` tokens, encoded by ``lanes``
    interleaved coders. Decoding can start from any checkpoint; one is stored every ``steps`` tokens per lane and
    takes eight bytes per lane.
    """

    block_tokens: int = 1 << 19
    lanes: int = 256
    steps: int = 256

    def __post_init__(self):
        if min(self.block_tokens, self.lanes, self.steps) < 1:
            raise ValueError(f"sizes must be positive, got {self}")


def write_token_blocks(
    documents: DataFrame,
    output: Folder,
    tokenizer_path: str,
    end_id: int,
    settings: BlockSettings = BlockSettings(),
) -> None:
    """Tokenise each full text, append ``end_id``, and overwrite ``output`` with the ids in ascending ``doc_id`` order.

    ``tokenizer_path`` points to a ``tokenizers`` library file and is read only on the driver. No special tokens are
    added. Texts are tokenised once, and the token ids are shuffled once.

    A null or empty text produces only the end id, and a very long text produces an oversized block. Null ``doc_id``
    values sort last. Duplicate ids and rows are all written, ordered by content hash. Columns other than ``doc_id``
    and ``text`` are ignored. Empty input produces an output with no blocks.
    """
    if end_id < 0:
        raise ValueError(f"an id cannot be negative, got {end_id}")
    tokenizer = TokenizerFile.parse(Path(tokenizer_path).read_text(encoding="utf-8"))
    vocab_size = max(len(tokenizer.id_bytes), end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)
    with staging(output.spark) as stage, new_version(output) as version:
        tokens = stage(_tokenise_documents(documents, tokenizer, id_dtype, end_id))
        frequencies = normalise_frequencies(_count_ids(tokens, id_dtype, vocab_size))
        # The last key is a tiebreaker that avoids skew by letting duplicate rows span multiple range partitions.
        sort_keys = F.asc_nulls_last("doc_id"), "content", "row"
        runs = tokens.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        blocks = _encode_blocks(
            runs,
            RansCoder(frequencies, settings.lanes, settings.steps),
            id_dtype,
            settings.block_tokens,
        )
        blocks.write.option("parquet.enable.dictionary", False).parquet(
            version.folder.path, compression="none"
        )

        run_sizes = dict(
            _read_blocks(version)
            .select("run", F.explode("lengths"))
            .groupBy("run")
            .sum("col")
            .collect()
        )
        run_starts = lengths_to_offsets(
            [run_sizes.get(run, 0) for run in range(max(run_sizes, default=-1) + 1)]
        )
        version.facts.update(
            frequencies=frequencies.tolist(), lanes=settings.lanes, steps=settings.steps
        )
        version.facts.update(run_starts=run_starts.tolist(), end_id=end_id)


def read_token_blocks(
    output: Folder, ids_between: tuple[int, int] | None = None
) -> DataFrame:
    """Decode the token blocks into one row per document.

    The columns are ``doc_id``, ``start`` (the stream offset), ``n_tokens`` and ``ids`` (little-endian 32-bit integers).
    If ``ids_between`` is set, only documents in that inclusive ``doc_id`` range are decoded, starting from the
    preceding checkpoint. No shuffle is required. A checksum mismatch raises ``CorruptBlockError``.
    """
    version = require_current_version(output)
    metadata = version.facts
    blocks = _read_blocks(version)
    coder = RansCoder(
        np.array(metadata["frequencies"]), metadata["lanes"], metadata["steps"]
    )
    run_starts = metadata["run_starts"]
    if ids_between:
        blocks = blocks.where(
            (F.col("last_id") >= ids_between[0]) & (F.col("first_id") <= ids_between[1])
        )

    def decode_block(row: dict) -> pa.RecordBatch:
        doc_ids, starts = pa.array(row["doc_ids"], pa.int64()), lengths_to_offsets(
            row["lengths"]
        )
        first, end = (
            _find_id_range(doc_ids, *ids_between) if ids_between else (0, len(doc_ids))
        )
        try:
            tokens = coder.decode(
                EncodedBlock(*map(row.get, EncodedBlock._fields)),
                starts[-1],
                starts[first],
                starts[end],
            )
        except ValueError as error:
            raise CorruptBlockError(
                f"the block of documents {row['first_id']} to {row['last_id']} is damaged"
            ) from error
        starts = starts[first : end + 1]
        ids = pa.array(
            [
                doc_tokens.tobytes()
                for doc_tokens in np.split(tokens, starts[1:] - starts[0])[:-1]
            ],
            pa.binary(),
        )
        columns = [
            doc_ids[first:end],
            run_starts[row["run"]] + row["offset"] + starts[:-1],
            np.diff(starts),
            ids,
        ]
        return pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            decode_block(*batch.slice(i, 1).to_pylist())
            for batch in batches
            for i in range(len(batch))
        )

    return blocks.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_blocks(version: Version) -> DataFrame:
    return version.output.spark.read.schema(BLOCK_SCHEMA).parquet(version.folder.path)


def _find_id_range(doc_ids: pa.Array, low: int, high: int) -> tuple[int, int]:
    non_null_ids = doc_ids.drop_null().to_numpy()
    first = int(non_null_ids.searchsorted(low))
    return first, max(first, int(non_null_ids.searchsorted(high, "right")))


def _tokenise_documents(
    documents: DataFrame, tokenizer: TokenizerFile, id_dtype: np.dtype, end_id: int
) -> DataFrame:
    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each Spark task is allocated one core, regardless of how many the machine has.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch in batches:
            for offset, texts in iter_text_chunks(batch["text"], CHUNK_BYTES):
                encoder = encoder or TextEncoder(tokenizer, id_dtype)
                ids = encoder.encode(texts).cast(pa.binary())
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"].slice(offset, len(texts)), "ids": ids}
                )

    texts = documents.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts.mapInArrow(tokenise_partition, "doc_id long, ids binary").select(
        "doc_id",
        F.concat("ids", F.lit(np.array(end_id, id_dtype).tobytes())).alias("ids"),
        F.xxhash64("ids").alias("content"),
        F.monotonically_increasing_id().alias("row"),
    )


def _count_ids(tokens: DataFrame, id_dtype: np.dtype, vocab_size: int) -> np.ndarray:
    """Count token ids, pre-aggregating per partition. The driver collects at most one row per vocabulary id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for _, ids in iter_text_chunks(batch["ids"], CHUNK_BYTES):
                counts += np.bincount(
                    np.frombuffer(b"".join(ids), id_dtype), minlength=vocab_size
                )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        tokens.select("ids")
        .mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(totals["id"].to_numpy(), totals["n"].to_numpy(), vocab_size)


def _encode_blocks(
    runs: DataFrame, coder: RansCoder, id_dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Encode sorted partitions into ``BLOCK_SCHEMA`` rows. Each partition is one run."""
    schema = to_arrow_schema(StructType.fromDDL(BLOCK_SCHEMA))

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_offset = 0
        for batch in batches:
            starts = next_offset + lengths_to_offsets(
                pc.binary_length(batch["ids"]).to_numpy() // id_dtype.itemsize
            )
            next_offset = starts[-1]
            offsets = pa.array(starts[:-1])
            yield batch.append_column("offset", offsets).append_column(
                "block", pc.divide(offsets, block_tokens)
            )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in regroup_batches(assign_blocks(batches), "block"):
            ids, (first_id, last_id) = (
                rows["ids"].to_pylist(),
                pc.min_max(rows["doc_id"]).as_py().values(),
            )
            header = (
                rows["run"][0].as_py(),
                rows["offset"][0].as_py(),
                first_id,
                last_id,
            )
            doc_index = rows["doc_id"].to_pylist(), [
                len(doc_bytes) // id_dtype.itemsize for doc_bytes in ids
            ]
            block = coder.encode(np.frombuffer(b"".join(ids), id_dtype))
            yield pa.record_batch(
                [[value] for value in (*header, *doc_index, *block)], schema=schema
            )

    return runs.select(F.spark_partition_id().alias("run"), "doc_id", "ids").mapInArrow(
        encode_partition, BLOCK_SCHEMA
    )
