"""Synthetic test corpora and naive reference implementations of the operators."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "row_key",
    "rank",
    "draw",
    "before",
    "stream",
    "size",
    "home",
    "cut",
    "lane",
    "with.dot",
)

_SYLLABLES = "ba co de fi gu ha jé ki lo mu na öp qui ra se ti ur ve wa zy".split()
_STOP_WORDS = "the of and a to in is it that for".split()


def generate_words(seed: int, count: int) -> list[str]:
    """Generate synthetic words from random syllables; duplicates are rare."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    return " ".join(generate_words(seed, count))


def prose(seed: int, count: int = 120) -> str:
    """Generate synthetic sentences with stop words, capitalization and periods."""
    rng = random.Random(seed)
    words = [
        rng.choice(_STOP_WORDS) if rng.random() < 0.3 else word
        for word in generate_words(seed, count)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly selected words in the text with new words."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_documents_df(spark, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(partitions)


def enumerate_texts(texts: list[str | None]) -> list[tuple]:
    return list(enumerate(texts))


def add_conflicting_columns(documents_df: DataFrame) -> DataFrame:
    extended_df = documents_df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )
    return extended_df.withColumn("tags", F.create_map(F.lit("a"), F.lit(1)))


def has_its_columns(row) -> bool:
    return all(row[name] == "mine" for name in CONFLICTING_COLUMNS) and row.tags == {
        "a": 1
    }


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, blank and very long texts, a duplicate row and a duplicate ID."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\v\f", "a"),
        (4, "Word", "b"),
        (5, "no\u00a0break\u2003spaces \x00 \x1c \x85 😀 É", "b"),
        (6, prose(6, 60_000), "a"),
        (7, prose(7), "é"),
        (7, prose(7), "é"),
        (8, prose(8), "b"),
        (8, prose(9), None),
        (None, prose(8), "a"),
        (None, prose(10), None),
        (None, None, None),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def mark_repeated_windows(sequences: list, window_size: int) -> list[list[bool]]:
    """Return a mask per sequence (bytes or tuple), flagging the symbols in any window that occurs more than once."""
    window_starts = [range(len(sequence) - window_size + 1) for sequence in sequences]
    counts = Counter(
        sequence[i : i + window_size]
        for sequence, starts in zip(sequences, window_starts)
        for i in starts
    )
    masks = [[False] * len(sequence) for sequence in sequences]
    for sequence, starts, mask in zip(sequences, window_starts, masks):
        for i in starts:
            if counts[sequence[i : i + window_size]] > 1:
                mask[i : i + window_size] = [True] * window_size
    return masks


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def smallest_reachable(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def near_duplicate_components(texts: list[str | None], width: int) -> dict[int, int]:
    shingle_sets = [shingle_set(text, width) for text in texts]
    pairs = combinations([i for i, shingles in enumerate(shingle_sets) if shingles], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    return smallest_reachable(range(len(texts)), edges)
