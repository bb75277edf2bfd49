"""A reproducible shuffle of a corpus into shards of equal row counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrow.llm.documents import tie_break_key
from morrow.llm.ordering import permute_index, integer_divide, with_running_total


def assign_shards(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard``, from 0 to ``shards`` - 1, and ``slot``, gapless from 0 within each shard.

    Rows get global numbers that depend on their content alone. A Feistel permutation chosen by ``seed`` turns a
    number into a position, and positions are dealt to the shards in turn, so counts are at most one apart. Neither
    the input's order nor its partitioning changes the result.

    Every row gets a place of its own, whatever its text's length: repeated rows, and rows with nulls, too.
    No rows give no rows.
    """
    if shards < 1:
        raise ValueError(f"need at least one shard, got {shards}")
    # Columns go by position meanwhile, so that none clashes and those that nobody selects are not shuffled.
    documents = documents.drop("shard", "slot")
    given = [f"given_{place}" for place in range(len(documents.columns))]
    order = F.xxhash64("doc_id", "text"), F.hash("text"), tie_break_key(F.struct("*"))
    rows = documents.select("*", *order).toDF(*given, "draw", "check", "rest")
    numbered = with_running_total(rows, F.lit(1), ties=["check", "rest"])
    placed = numbered.withColumn(
        "position", permute_index(F.col("before"), F.col("total"), F.lit(seed))
    )
    shard = (F.col("position") % shards).cast("int")
    slot = integer_divide(F.col("position"), shards)
    return placed.select(*given, shard, slot).toDF(*documents.columns, "shard", "slot")


def write_shards(placed: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the rows of ``assign_shards`` to a new Parquet folder as ``shard=S/part=P``, each file in slot order.

    Slot ``n`` is row ``n % rows_per_file`` of part ``n // rows_per_file``. No task writes a whole shard. If the rows
    have a column ``part`` of their own, it stays, and the folders are named ``part_=P``. No rows give no files.
    """
    part = "part"
    taken = {name.lower() for name in placed.columns}
    while part in taken:
        part += "_"
    parts = placed.withColumn(part, integer_divide(F.col("slot"), rows_per_file))
    in_order = parts.repartition("shard", part).sortWithinPartitions(
        "shard", part, "slot"
    )
    in_order.write.partitionBy("shard", part).parquet(path)
