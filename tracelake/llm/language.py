"""Language identification by prediction by partial matching.

For every language a context tree over bytes predicts the next byte from the up
to four bytes before it. A context that has not seen a byte escapes to the next
shorter one, with a probability that grows with the variety of bytes it has
seen. The statistics are frozen after training, so a text's code length under a
language is a sum of table entries, exact for any length of text. The language
with the shortest code wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
LETTER = re.compile(r"[^\W\d_]")
PREDICTION = "struct<lang:string,score:double,bits_per_byte:double>"
PREDICTION_ARROW = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("bits_per_byte", pa.float64())])


def _bytes_of(text: str) -> bytes:
    """Line breaks stand for what came before the text."""
    return b"\n" * ORDER + text.lower().encode()


@dataclass
class ContextTrees:
    """Context trees of all languages over one set of contexts.

    ``symbol``: number of each byte; bytes that training never saw share one.
    ``child``: for node and earlier symbol, the node of the longer context; in
    the second half of the nodes every step stays, which ends the walk.
    ``bits``: for node and next symbol, the code length under each language.
    """

    langs: list[str]
    symbol: np.ndarray
    child: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: list[str], piece: int = 1 << 20) -> np.ndarray:
        """Bits of each text under each language; texts are joined in pieces of about ``piece`` bytes."""
        out, k = np.zeros((len(texts), len(self.langs))), 0
        while k < len(texts):
            group, size = [], 0
            while k + len(group) < len(texts) and size < piece:
                group.append(_bytes_of(texts[k + len(group)]))
                size += len(group[-1])
            s = self.symbol[np.frombuffer(b"".join(group), np.uint8)]
            width, half = self.bits.shape[1], len(self.bits)
            node = np.zeros(len(s) - ORDER, np.int32)
            for back in range(1, ORDER + 1):
                node = self.child[node * width + s[ORDER - back:len(s) - back]]
            bits = self.bits.reshape(-1, len(self.langs))[node % half * width + s[ORDER:]]
            ends = np.cumsum([len(g) for g in group])
            total = np.vstack([np.zeros(len(self.langs)), np.cumsum(bits, axis=0, dtype=np.float64)])
            starts = np.concatenate([[0], ends[:-1]])
            out[k:k + len(group)] = total[ends - ORDER] - total[starts]
            k += len(group)
        return out

    def predict(self, texts: pa.Array) -> pa.Array:
        values = [t.as_py() or "" for t in texts]
        lettered = [i for i, t in enumerate(values) if LETTER.search(t)] if self.langs else []
        out = [{"lang": "und", "score": 0.0, "bits_per_byte": None}] * len(values)
        if lettered:
            lengths = self.code_lengths([values[i] for i in lettered])
            best = lengths.argmin(axis=1)
            score = 1 / np.exp2(np.maximum(lengths.min(axis=1, keepdims=True) - lengths, -1000)).sum(axis=1)
            for i, b, sure, bits in zip(lettered, best, score, lengths.min(axis=1)):
                out[i] = {"lang": self.langs[b], "score": float(sure), "bits_per_byte": float(bits / len(values[i].encode()))}
        return pa.array(out, PREDICTION_ARROW)


def _grams(rows: DataFrame) -> DataFrame:
    """(lang, context, symbol, n) of every context of 0 to ORDER bytes; contexts are written back to front."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for lang in sorted(set(langs)):
                own = np.frombuffer(b"".join(_bytes_of(t.as_py()) for x, t in zip(langs, batch.column(1)) if x == lang), np.uint8).astype(np.uint64)
                code = sum(own[ORDER - k:len(own) - k] << np.uint64(8 * (ORDER - k)) for k in range(ORDER + 1))
                found, n = np.unique(code, return_counts=True)
                raw = [int(x).to_bytes(ORDER + 1, "big") for x in found]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(raw)), pa.array([r[1:] for r in raw], pa.binary()), pa.array([r[0] for r in raw], pa.int32()), pa.array(n)], ["lang", "context", "symbol", "n"])

    full = rows.mapInArrow(count, "lang string, context binary, symbol int, n long").groupBy("lang", "context", "symbol").agg(F.sum("n").alias("n"))
    shorter = F.explode(F.sequence(F.lit(0), F.lit(ORDER)))
    return (full.select("lang", "symbol", "n", "context", shorter.alias("size"))
            .groupBy("lang", F.expr("substring(context, 1, size)").alias("context"), "symbol").agg(F.sum("n").alias("n")))


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 2_000, contexts: int = 4_000) -> ContextTrees:
    """Context trees from the rows of ``docs`` that have a text and a language.

    About ``texts_per_language`` texts of each language are used, chosen by
    their hash, and the ``contexts`` most frequent contexts are kept; together
    they bound the model's size.
    """
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return ContextTrees([], np.zeros(256, np.int32), np.zeros(2, np.int32), np.zeros((1, 1, 0), np.float32))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, int(1e6 * min(1.0, texts_per_language / n)))))
    grams = _grams(known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")])).persist()
    kept = grams.groupBy("context").agg(F.sum("n").alias("total")).orderBy(F.desc("total"), F.length("context"), "context").limit(contexts)
    rows = grams.join(F.broadcast(kept), "context").select("lang", "context", "symbol", "n").toPandas()
    grams.unpersist()

    langs = sorted(rows["lang"].unique())
    seen = sorted(rows["symbol"].unique())
    symbol = np.full(256, len(seen), np.int32)
    symbol[seen] = np.arange(len(seen))
    nodes = {c: i for i, c in enumerate(sorted({bytes(c) for c in rows["context"]}, key=lambda c: (len(c), c)))}
    width = len(seen) + 1
    counts = np.zeros((len(nodes), width, len(langs)))
    counts[[nodes[bytes(c)] for c in rows["context"]], symbol[rows["symbol"]], rows["lang"].map(langs.index)] = rows["n"]

    child = np.tile(np.arange(len(nodes), 2 * len(nodes), dtype=np.int32), 2)[:, None].repeat(width, axis=1)
    chance = np.zeros_like(counts)
    rest = 256 - len(seen)
    uniform = np.full((width, len(langs)), 1 / 256)
    uniform[-1] = rest / 256
    for context, i in nodes.items():
        lower = chance[nodes[context[:-1]]] if context else uniform
        if context:
            child[nodes[context[:-1]], symbol[context[-1]]] = i
        n = counts[i]
        total, kinds = n.sum(axis=0), (n > 0).sum(axis=0)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        unseen = np.where(n > 0, 0.0, lower)
        left = unseen.sum(axis=0)
        escape = np.where(left > 0, escape, 0.0)
        chance[i] = np.where(n > 0, (1 - escape) * n / np.maximum(total, 1), escape * unseen / np.maximum(left, 1e-300))
    bits = -np.log2(np.maximum(chance, 1e-30))
    bits[:, -1] += np.log2(rest) if rest else 0.0
    return ContextTrees(langs, symbol, child.ravel(), bits.astype(np.float32))


def language(text: Column | str, trees: ContextTrees) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``bits_per_byte`` for a text column.

    ``lang`` is ``und``, with score 0 and no code length, for a text that is
    null or has no letter.
    """
    return F.arrow_udf(trees.predict, PREDICTION)(text)


def keep_known_languages(docs: DataFrame, trees: ContextTrees, text_col: str = "text", max_bits_per_byte: float = 8.0) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the learned languages.

    Rejected are texts without letters and texts that every language's model
    codes no shorter than plain bytes.
    """
    found = language(F.col(text_col), trees)
    return docs.where(found["bits_per_byte"] < max_bits_per_byte)
