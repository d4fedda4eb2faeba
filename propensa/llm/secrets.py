"""Find credentials in texts.

One Aho-Corasick pass over a text finds the keywords that any credential must
hold. The regular expressions run only where a keyword ends up, anchored there.
Token formats that carry a checksum are reported only if it is right.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "checked")

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Prefix, 30 random characters, then their CRC-32 as six base-62 digits.
CHECKED = re.compile(r"(?:gh[opsur]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
KEYWORDS = {
    **dict.fromkeys(["password", "passwd", "secret", "token", "apikey", "api_key"], "assign"),
    "akia": "access",
    **dict.fromkeys(["gho_", "ghp_", "ghs_", "ghu_", "ghr_", "npm_"], "checked"),
}
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
BASE_62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def checksum(body: str) -> str:
    """CRC-32 of a token's random part as six base-62 digits."""
    n, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        n, d = divmod(n, 62)
        digits = BASE_62[d] + digits
    return digits


def _accepted(kind: str, m: re.Match) -> bool:
    if kind == "assign":
        return len(m[1]) >= 12
    if kind == "access":
        return len(m[0]) >= 18
    return checksum(m[1]) == m[2]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        found.add_word(word, (len(word), kind))
    found.make_automaton()
    return found


def find_secrets(text: str | None, keywords: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each credential, in code points, by start and then kind.

    Within a kind, matches are taken from the left and do not overlap; one that
    is too short still uses up its text.
    """
    if not text:
        return []
    lowered = text.lower()
    if len(lowered) != len(text):  # a few letters change length
        lowered = text.translate(LOWER)
    patterns = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}
    hits = sorted((end - length + 1, kind) for end, (length, kind) in keywords.iter(lowered))
    free = dict.fromkeys(patterns, 0)
    spans = [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    for start, kind in hits:
        if start >= free[kind] and (m := patterns[kind].match(text, start)):
            free[kind] = m.end()
            if _accepted(kind, m):
                spans.append((kind, start, m.end()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``secrets``: the spans (kind, start, end) found in ``text``.

    Positions count code points, the end is exclusive. A null or empty text has
    no spans. The whole text is scanned, however long; every row keeps its other
    columns, and an existing column ``secrets`` is replaced.
    """
    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        keywords = _automaton()
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, keywords)] for t in texts])

    return docs.withColumn("secrets", spans("text"))


def redact_secrets(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with each run of characters covered by spans replaced by ``mark``."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, s: Column) -> Column:
        ahead = s["start"] >= done["at"]
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        # Spans that touch or overlap the last one extend it.
        joined = (done["at"] > 0) & (s["start"] <= done["at"])
        return F.struct(F.when(joined | ~ahead, done["out"]).otherwise(F.concat(done["out"], gap, F.lit(mark))).alias("out"), F.greatest(done["at"], s["end"]).alias("at"))

    return F.when(F.size(secrets) == 0, text).otherwise(
        F.aggregate(secrets, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    )


def span_list(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
