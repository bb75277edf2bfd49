"""Tokenise texts and match the tokens against a lexicon.

Texts are split on ASCII whitespace. Each token is stripped of leading and trailing ASCII punctuation
and looked up in lower case. The lexicon is sent to every task, so tokens are never shuffled.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrow.functions.text import LOWER_CASE_LETTER

# Tens of megabytes, and hundreds of times the size of a typical sentiment lexicon.
MAX_BROADCAST_ENTRIES = 2_000_000

_MATCH_SCHEMA = "struct<position: int, kind: string, weight: double, shouted: boolean>"


def match_lexicon(
    df: DataFrame,
    text_col: str,
    lexicon: DataFrame,
    max_shipped: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Add each text's ``token_count`` and its lexicon ``matches``, ordered by position.

    A match has the token's ``position``, the entry's ``kind`` and ``weight``, and a ``shouted`` flag,
    set when the token has no lower-case letter but the text does. Raises ``ValueError`` if the lexicon
    has more than ``max_shipped`` entries.
    """
    entries = (
        lexicon.select("token", "kind", "weight")
        .filter("token != ''")
        .limit(max_shipped + 1)
        .toArrow()
    )
    if entries.num_rows > max_shipped:
        raise ValueError(
            f"the lexicon has more than {max_shipped} entries, too many to send to every task"
        )

    @F.arrow_udf(f"token_count int, matches array<{_MATCH_SCHEMA}>")
    def lookup(texts: pa.Array) -> pa.Array:
        return _match_batch(texts.fill_null(""), entries)

    return df.withColumn("found", lookup(text_col)).select(*df.columns, "found.*")


def _match_batch(texts: pa.Array, entries: pa.Table) -> pa.StructArray:
    """Match a batch of texts, using dictionary encoding to strip and look up each distinct raw token once."""
    raw_tokens = pc.ascii_split_whitespace(texts)
    encoded = raw_tokens.flatten().dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    stripped = pc.ascii_trim(encoded.dictionary, string.punctuation).to_pylist()
    entry_indices = pc.index_in(
        pa.array(map(str.lower, stripped), entries["token"].type), entries["token"]
    )
    in_lexicon = entry_indices.is_valid().to_numpy(zero_copy_only=False)
    is_all_caps = ~_has_lower_case(encoded.dictionary)
    is_mixed_case = _has_lower_case(texts)

    # Tokens are flattened across texts; ``text_offsets`` and ``hit_offsets`` mark where each text's tokens and hits start.
    tokens_before = np.append(
        0, np.array([word != "" for word in stripped], bool)[token_ids].cumsum()
    ).astype(np.int32)
    text_offsets = raw_tokens.offsets.to_numpy()
    hits = np.flatnonzero(in_lexicon[token_ids])
    hit_offsets = np.searchsorted(hits, text_offsets).astype(np.int32)
    matched_entries = entries.take(entry_indices.take(token_ids[hits]))
    fields = {
        "position": pa.array(
            tokens_before[hits]
            - np.repeat(tokens_before[text_offsets[:-1]], np.diff(hit_offsets))
        ),
        "kind": matched_entries["kind"].combine_chunks(),
        "weight": matched_entries["weight"].combine_chunks(),
        "shouted": pa.array(
            is_all_caps[token_ids[hits]]
            & np.repeat(is_mixed_case, np.diff(hit_offsets))
        ),
    }
    matches = pa.ListArray.from_arrays(
        hit_offsets, pa.StructArray.from_arrays(fields.values(), fields)
    )
    return pa.StructArray.from_arrays(
        [np.diff(tokens_before[text_offsets]), matches], ["token_count", "matches"]
    )


def _has_lower_case(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, LOWER_CASE_LETTER).to_numpy(
        zero_copy_only=False
    )
