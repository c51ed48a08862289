"""Secrets in texts: known forms, and strings that compression cannot explain.

Three patterns find credentials by their form. Beyond them, every long token with
a sensitive word in its surroundings is measured by its *novelty*: how many bytes it adds
when it is compressed together with the surrounding text, with zstandard primed
by a dictionary of common identifiers. Names, paths and words share substrings
with that context and add little; random keys add almost their full length.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.shared import SPANS, SPANS_ARROW, per_text, redacted

KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Words that make the tokens around them sensitive.
SENSITIVE = ("secret", "token", "passw", "pwd", "credential", "bearer", "private", "api", "key", "auth")
SENSITIVE_WORD = re.compile("|".join(SENSITIVE), re.IGNORECASE | re.ASCII)
_BREAK = r"(?:[\x20\t]*(?:\r?\n|(?:\\r)?\\n)[\x20\t]*)"
_LINE = r"[A-Za-z0-9+/]{48,}+"
#: A long token. One of full lines goes on over them, and up to the end mark of a key block.
TOKEN = re.compile(
    rf"{_LINE}(?:{_BREAK}{_LINE})*+={{0,2}}(?![A-Za-z0-9+/_=-])(?:{_BREAK}[A-Za-z0-9+/]++={{0,2}}(?={_BREAK}-----END))?"
    r"|[A-Za-z0-9+/_=-]{16,}+", re.ASCII)
#: What stands before the value in NAME=value.
NAME = re.compile(r"(?:(?:[A-Za-z]*+[0-9]*+[_-])*+[A-Za-z]*+[0-9]*+=)+", re.ASCII)

#: Identifiers and words that are common in code and settings.
IDENTIFIERS = """
access account address application argument array async authentication authorization background boolean
buffer callback certificate character client collection column command component config configuration
connection constructor container content context controller credentials database default definition
description development directory document element endpoint environment exception export expression
extension filename format function generate handler header identifier implementation import index
information initialize instance integer interface iterator language length library localhost manager
message metadata method middleware module namespace number object operation option override package
parameter password permission private production property protected protocol provider public query
reference register repository request resource response result return schema secret select sequence
server service session settings signature source static status storage string subscription template
timeout timestamp token transaction transform undefined update username validate value variable version
""".split()


def _compressor(identifiers: tuple[str, ...]) -> zstandard.ZstdCompressor:
    words = " ".join(identifiers)
    known = zstandard.ZstdCompressionDict(f"{words.upper()} {words}".encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False)


def novelty(compressor: zstandard.ZstdCompressor, context: str, candidate: str, piece: int = 64) -> float:
    """Compressed bytes that ``candidate`` adds to ``context``, per byte of its own.

    A long candidate is measured in pieces, as its own letters would otherwise
    set the code that they are compressed with.
    """
    around = context.replace(candidate, " ").encode()
    alone = len(compressor.compress(around))
    size = -(-len(candidate) // -(-len(candidate) // piece))
    pieces = [candidate[k:k + size].encode() for k in range(0, len(candidate), size)]
    return sum(len(compressor.compress(around + b" " + p)) - alone for p in pieces) / len(candidate.encode())


def near_sensitive(text: str, tokens: list[tuple[int, int]], reach: int):
    """A function telling whether a sensitive word stands within ``reach`` characters before or after a span.

    Long tokens in between do not count as distance, nor do words inside the span itself.
    """
    words = [m.span() for m in SENSITIVE_WORD.finditer(text)]
    starts, ends = [a for a, _ in words], [b for _, b in words]
    token_starts = [a for a, _ in tokens]
    skipped = [0, *accumulate(b - a for a, b in tokens)]

    def place(at: int) -> int:
        k = bisect_right(token_starts, at)
        return at - skipped[k] + max(0, tokens[k - 1][1] - at) if k else at

    def near(start: int, end: int) -> bool:
        before, after = bisect_right(ends, start) - 1, bisect_left(starts, end)
        return (before >= 0 and place(start) - place(ends[before]) <= reach) or (after < len(words) and place(starts[after]) - place(end) <= reach)

    return near


def secret_finder(identifiers: tuple[str, ...] = tuple(IDENTIFIERS), around: int = 400, min_novelty: float = 0.8, reach: int = 48):
    """A function from a text to its secret spans, by start, then kind."""
    compressor = None

    def find(text: str) -> list[tuple]:
        nonlocal compressor
        lower = text.lower()
        spans = [("hex", *m.span(), m.start()) for m in HEX.finditer(text)]
        if "AKIA" in text:
            spans += [("access", *m.span(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
        if any(w in lower for w in ASSIGN_WORDS):
            spans += [("assign", *m.span(), m.start(2)) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 12]
        if any(w in lower for w in SENSITIVE):
            tokens = [m.span() for m in TOKEN.finditer(text)]
            near = near_sensitive(text, tokens, reach) if tokens else None
            known = bytearray(len(text))
            for _, start, end, _ in spans:
                known[start:end] = b"\1" * (end - start)
            for start, end in tokens:
                if (name := NAME.match(text, start, end)) and name.end() < end:
                    start = name.end()
                if end - start < 16 or known.find(0, start, end) < 0 or not near(start, end):
                    continue
                compressor = compressor or _compressor(identifiers)
                if novelty(compressor, text[max(0, start - around):start] + text[end:end + around], text[start:end]) >= min_novelty:
                    spans.append(("novel", start, end, start))
        order = (*KINDS, "novel")
        return sorted(spans, key=lambda s: (s[1], order.index(s[0])))

    return find


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """(id, spans) of every text: where its secrets are.

    One row per input row, repeated rows included; a null or empty text has no
    spans; other columns are not looked at. ``options`` go to
    :func:`secret_finder`.
    """
    find = per_text(secret_finder(**options), SPANS, SPANS_ARROW)
    return docs.select(id_col, find(F.col(text_col)).alias("spans"))


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]", **options) -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``; null texts stay null.

    Of an assignment only the value goes, not the name before it.
    """
    find = secret_finder(**options)

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array((None if (t := x.as_py()) is None else redacted(t, find(t), mark) for x in texts), pa.string(), size=len(texts))

    return docs.withColumn(text_col, clean(F.col(text_col)))
