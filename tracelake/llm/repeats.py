"""Removing long passages that occur more than once, by suffix arrays.

A byte goes if a passage of ``size`` bytes that covers it also starts anywhere
else, in the same text or another. Every such passage is filed under the
smallest hash of the short strings inside it, which equal passages share, so
only files with several places need a closer look. Neighbouring passages of one
file form a region; regions that are equal throughout are settled by counting.
The others go to shards, where a suffix array, refined by doubling the compared
length, brings equal passages together. A file too large for one shard is
spread over several, whose passages are then merged by their digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.operators.links import saved

SIZE = 400
GRAM = 100
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, b, np.uint64))]) for b in (BASE, INVERSE))


def _smallest(h: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    blocks = np.full(-(-len(h) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(h)] = h
    blocks = blocks.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(h) - width + 1
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def regions_of(data: bytes, size: int = SIZE, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """(begin, passages, file, content, again) of each run of passages with one file.

    ``content`` is a hash of the run's bytes; ``again`` says that it may hold a
    passage twice.
    """
    n = len(data)
    power, inverse = _powers(1 << max(12, n.bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTES[np.frombuffer(data, np.uint8)] * power[:n])])
    grams = _mixed((sums[gram:] - sums[:-gram]) * inverse[:n - gram + 1])
    files = _smallest(grams, size - gram + 1)
    begin = np.concatenate([[0], np.flatnonzero(files[1:] != files[:-1]) + 1])
    count = np.diff(np.append(begin, len(files)))
    end, own = begin + count - 1 + size, files[begin]
    content = _mixed((sums[end] - sums[begin]) * inverse[begin] + count.astype(np.uint64))
    marked = np.zeros(1 << 16, bool)
    marked[own & np.uint64(0xFFFF)] = True
    at = np.flatnonzero(marked[grams & np.uint64(0xFFFF)])
    at = at[np.argsort(grams[at], kind="stable")]
    twice = (grams[at][1:] == grams[at][:-1]) & (np.diff(at) < size)
    return begin, count, own.view(np.int64), content.view(np.int64), np.isin(own, grams[at][1:][twice])


def suffix_ranks(data: bytes, size: int = SIZE) -> np.ndarray:
    """The place in the suffix array of every suffix, compared by its first ``size`` bytes; equal ones share a place.

    Starts from eight bytes. A round compares twice as many, by the places of
    the suffixes further on, and sorts only those that still share a place.
    """
    n = len(data)
    raw = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint64)
    head = sum(raw[k:k + n] << np.uint64(56 - 8 * k) for k in range(8))
    order = np.argsort(head, kind="stable")
    new = np.concatenate([[True], head[order][1:] != head[order][:-1]])
    place = np.zeros(n, np.int64)
    place[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    depth = 8
    while depth < size:
        step = min(depth, size - depth)
        shared = np.flatnonzero(np.bincount(place, minlength=n)[place] > 1)
        further = np.where(shared + step < n, place[np.minimum(shared + step, n - 1)] + 1, 0)
        key = place[shared] * (n + 1) + further
        order = np.argsort(key, kind="stable")
        key, shared = key[order], shared[order]
        old, at = key // (n + 1), np.arange(len(key))
        group = np.maximum.accumulate(np.where(np.concatenate([[True], old[1:] != old[:-1]]), at, 0)) if len(key) else at
        part = np.maximum.accumulate(np.where(np.concatenate([[True], key[1:] != key[:-1]]), at, 0)) if len(key) else at
        place[shared] = old + part - group
        depth += step
    return place


RANGES = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def _ranges(often: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], often.view(np.int8), [0]])))
    return [{"first": int(a), "last": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def _compare_shard(table: pa.Table) -> pa.Table:
    """Ranges of passages that occur more than once in the shard, by region.

    A shard of a file that is spread over several also returns its distinct
    passages: sorted digests with their places, cut into as many slices as the
    file has shards, one row each.
    """
    table = table.combine_chunks()
    texts, counts = table["bytes"].to_pylist(), table["passages"].to_numpy()
    files, contents, shards = (table[c].to_numpy() for c in ("file", "content", "shards"))
    place = suffix_ranks(b"".join(texts))
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    passages = np.concatenate([place[s:s + n] for s, n in zip(starts, counts)])
    often = np.bincount(passages)[passages] > 1
    ends = np.cumsum(counts)
    found = [(f, c, r, None, None) for f, c, a, b in zip(files, contents, ends - counts, ends) if (r := _ranges(often[a:b]))]
    if shards[0] > 1:
        first = np.unique(passages, return_index=True)[1]
        region = np.searchsorted(ends, first, side="right")
        offset = first - (ends - counts)[region]
        digests = np.array([hashlib.blake2b(texts[r][k:k + SIZE], digest_size=16).digest() for r, k in zip(region, offset)], "V16")
        order = np.argsort(digests.view("S16"), kind="stable")
        slices = digests.view(np.uint64)[::2] % np.uint64(shards[0])
        for k in range(shards[0]):
            own = order[slices[order] == k]
            places = [{"content": int(contents[r]), "at": int(o)} for r, o in zip(region[own], offset[own])]
            found.append((files[0], None, [], {"slice": k, "digests": digests[own].tobytes()}, places))
    types = (pa.int64(), pa.int64(), RANGES, pa.struct([("slice", pa.int32()), ("digests", pa.binary())]), pa.list_(pa.struct([("content", pa.int64()), ("at", pa.int32())])))
    return pa.Table.from_arrays([pa.array([r[i] for r in found], t) for i, t in enumerate(types)], ["file", "content", "ranges", "own", "places"])


def _merge_shards(table: pa.Table) -> pa.Table:
    """Ranges of passages that several shards of a file have, from one slice of their sorted digests."""
    lists = [np.frombuffer(d["digests"], "V16").view("S16") for d in table["own"].to_pylist()]
    everything = np.sort(np.concatenate(lists))
    found: dict[int, list[int]] = {}
    for digests, places in zip(lists, table["places"].to_pylist()):
        times = np.searchsorted(everything, digests, side="right") - np.searchsorted(everything, digests, side="left")
        for k in np.flatnonzero(times > 1):
            found.setdefault(places[k]["content"], []).append(places[k]["at"])
    ranges = [[{"first": k, "last": k + 1} for k in at] for at in found.values()]
    return pa.table({"file": pa.array([table["file"][0].as_py()] * len(found), pa.int64()), "content": pa.array(list(found), pa.int64()), "ranges": pa.array(ranges, RANGES)})


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shard_regions: int = 2_000) -> DataFrame:
    """(id, spans): byte ranges of every text that repeated passages cover; texts without any are left out."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("bytes")).where(F.length("bytes") >= SIZE)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "begin", "passages", "file", "content", "again"]
        for batch in batches:
            found = [(i, regions_of(t.as_py())) for i, t in zip(batch.column(0).to_pylist(), batch.column(1))]
            if found:
                ids = np.repeat([i for i, _ in found], [len(r[0]) for _, r in found])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, *(np.concatenate(c) for c in zip(*(r for _, r in found))))], names)

    runs = saved(texts.mapInArrow(cut, "id long, begin long, passages long, file long, content long, again boolean"), "regions")
    regions = saved(runs.groupBy("file", "content").agg(F.count("*").alias("places"), F.min(F.struct("id", "begin")).alias("at"), F.max("passages").alias("passages"), F.max("again").alias("again")), "distinct-regions")
    files = regions.groupBy("file").agg(F.count("*").alias("regions"), F.min("places").alias("least"), F.max("again").alias("twice")).where("least = 1 and (regions > 1 or twice)")
    parts = F.ceil(F.col("regions") / shard_regions).cast("int")
    spread = saved(regions.join(files, "file").select("file", "content", "passages", "at.*", parts.alias("shards"), F.pmod("content", parts).alias("part")), "open-regions")
    shards = max(1, spread.count() // shard_regions)
    shard = F.when(F.col("shards") > 1, F.struct("file", "part")).otherwise(F.struct(F.pmod("file", F.lit(shards)).alias("file"), F.lit(-1).cast("long").alias("part")))
    pieces = spread.join(texts, "id").select("file", "content", "passages", "shards", shard.alias("shard"), F.expr(f"substring(bytes, int(begin) + 1, int(passages) + {SIZE - 1})").alias("bytes"))
    ranges = "file long, content long, ranges array<struct<first:int,last:int>>"
    found = saved(pieces.groupBy("shard").applyInArrow(
        lambda key, table: _compare_shard(table), f"{ranges}, own struct<slice:int,digests:binary>, places array<struct<content:long,at:int>>"), "shard-repeats")

    merged = found.where("own is not null").groupBy("file", "own.slice").applyInArrow(lambda key, table: _merge_shards(table), ranges)
    whole = regions.where("places > 1").select("file", "content", F.array(F.struct(F.lit(0).alias("first"), F.col("passages").cast("int").alias("last"))).alias("ranges"))
    marks = saved(whole.union(found.where("own is null").select("file", "content", "ranges")).union(merged), "repeats")
    moved = F.transform("ranges", lambda r: F.struct((F.col("begin") + r["first"]).alias("start"), (F.col("begin") + r["last"] + SIZE - 1).alias("end")))
    spans = runs.join(marks, ["file", "content"]).select("id", moved.alias("spans"))
    return spans.groupBy("id").agg(F.flatten(F.collect_list("spans")).alias("spans")).withColumnRenamed("id", id_col)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) of every row; ``kept`` is what is left of its bytes.

    Passages are judged on the given texts, not on what is left of them, so all
    copies go. Null texts count as empty. Ids are distinct integers.
    """
    fields = "struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>"
    arrow = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    @F.arrow_udf(fields)
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        def one(data: bytes, spans: list[dict]) -> dict:
            kept, done, runs = [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans):
                if start > done or not runs:
                    kept.append(data[done:start])
                    runs += 1
                done = max(done, end)
            kept = b"".join([*kept, data[done:]])
            return {"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": runs, "kept": kept}

        return pa.array((one(t.as_py() or b"", s.as_py() or []) for t, s in zip(texts, spans)), arrow, size=len(texts))

    spans = saved(repeated_passages(docs, id_col, text_col), "repeat-spans").select(F.col(id_col).alias("of"), "spans")
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("bytes"))
    return given.join(spans, F.col("id") == F.col("of"), "left").select(F.col("id").alias(id_col), remove("bytes", "spans").alias("left")).select(id_col, "left.*")
