"""Allow or block pages by wildcard rules on the host and path of their URL."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrow.llm.documents import pack_documents, unpack_documents
from morrow.llm.kernels.shift_and import GlobAutomaton

ALLOW, BLOCK = "allow", "block"
# The automaton is shipped to every task and uses 64 bytes per pattern byte, so this caps it at 128 MB.
MAX_PATTERN_BYTES = 2_000_000

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
# Safe as a delimiter because it cannot occur in either the host or the path.
_HOST_PATH_SEPARATOR = "#"


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``.

    In both fields, ``*`` matches any sequence of characters and ``?`` matches a single character. Host matching is
    ASCII case-insensitive.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or _HOST_PATH_SEPARATOR in self.name:
            raise ValueError(
                f"a rule must allow or block, and cannot hold '{_HOST_PATH_SEPARATOR}', got {self}"
            )

    @property
    def name(self) -> str:
        """The name reported in the ``rule`` output column."""
        return self.host + self.path

    def pattern(self) -> bytes:
        """Return the rule as a glob over a full canonical URL: a dot, the host, the separator and the path."""
        return (
            b"*."
            + self.host.encode().lower()
            + f"{_HOST_PATH_SEPARATOR}{self.path}*".encode()
        )


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its longest matching ``rule``, and that rule's ``verdict``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path
    continues to the next ``?`` or ``#``. Block rules win ties on length. If no rule matches, ``rule`` is null and the
    verdict is ``default``. All rules are matched in a single pass over the URL, with no shuffle.

    A URL that is null or has no ``://`` gets an empty host and path. Every row, including duplicates, is evaluated
    independently and without truncating its URL. Empty input produces an empty result.
    """
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    patterns = [rule.pattern() for rule in ranked_rules]
    if (total_bytes := sum(map(len, patterns))) > MAX_PATTERN_BYTES:
        raise ValueError(
            f"the rules have {total_bytes} bytes, and one automaton holds {MAX_PATTERN_BYTES}"
        )
    automaton = GlobAutomaton(patterns, _HOST_PATH_SEPARATOR.encode())
    outcomes = pa.array(
        [
            {"rule": None, "verdict": default},
            *({"rule": rule.name, "verdict": rule.verdict} for rule in ranked_rules),
        ],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )

    @F.arrow_udf("rule string, verdict string")
    def match_rules(canonical_urls: pa.Array) -> pa.Array:
        return outcomes.take(automaton.first_matches(canonical_urls.to_pylist()) + 1)

    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    df = pack_documents(pages, host=F.translate(host, _UPPER, _LOWER), path=path)
    df = df.withColumn(
        "outcome",
        match_rules(
            F.concat(F.lit("."), "host", F.lit(_HOST_PATH_SEPARATOR), "path").cast(
                "binary"
            )
        ),
    )
    outcome = F.col("outcome")
    return unpack_documents(
        df,
        host=F.col("host"),
        path=F.col("path"),
        rule=outcome["rule"],
        verdict=outcome["verdict"],
    )
