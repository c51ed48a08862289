"""Benchmark items inside documents, found with DataFrame operations only.

Wherever a document shares a shingle of words with a benchmark item, a window of
the item's size is laid over the document so that the two shingles coincide.
Windows get SimHash fingerprints, which are looked up in an index of the items'
fingerprints: these are cut into blocks, and each block is stored with all
values that differ from it in a few bits. What is found is then compared
exactly, shingle by shingle, each weighted by how often it occurs.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.operators.links import saved

SHINGLE = 5
#: Fingerprints are cut into this many blocks, and a block matches if at most so many of its bits differ.
BLOCKS, BLOCK_RADIUS = 6, 2
#: With more differing bits than this, all blocks could differ in more than ``BLOCK_RADIUS``; up to it, one always matches.
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
#: Benchmark shingles up to this many rows are sent to every executor (some 100 MB); more are joined by shuffling.
BROADCAST_SHINGLES = 2_000_000


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    """Runs of letters and digits in small letters; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles_of(words: Column) -> Column:
    """Hashes of all runs of five words, in order; of the whole if it has fewer; none if it has no word."""

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE - 1), F.lit(1)))
        return F.when(F.size(words) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE)))).otherwise(F.array().cast("array<bigint>"))

    return once(words, hashes)


def fingerprint_of(shingles: Column) -> Column:
    """64 bits, each set if it is set in more than half of the shingles."""

    def bits(shingles: Column) -> Column:
        count = lambda bit: F.aggregate(shingles, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
        majority = lambda bit: (2 * count(bit) > F.size(shingles)).cast("long")
        return F.aggregate(F.sequence(F.lit(63), F.lit(0)), F.lit(0).cast("long"), lambda bits, bit: F.shiftleft(bits, 1).bitwiseOR(majority(bit)))

    return once(shingles, bits)


def numbered(shingles: Column) -> Column:
    """Repeats told apart by their number, so that sets of them compare as multisets."""
    return once(shingles, lambda all_: F.transform(all_, lambda h, i: F.xxhash64(h, F.size(F.filter(F.slice(all_, F.lit(1), i + 1), lambda x: x == h)))))


def blocks_of(fingerprint: Column, radius: int = 0) -> Column:
    """(block, value) of each block, with all values that differ in at most ``radius`` bits."""
    edges = [64 * k // BLOCKS for k in range(BLOCKS + 1)]

    def values(k: int) -> Column:
        start, width = edges[k], edges[k + 1] - edges[k]
        flips = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(width), n)]
        block = F.shiftrightunsigned(fingerprint, start).bitwiseAND(F.lit((1 << width) - 1))
        return F.transform(F.lit(flips).cast("array<bigint>"), lambda flip: F.struct(F.lit(k).alias("block"), block.bitwiseXOR(flip).alias("value")))

    return F.concat(*map(values, range(BLOCKS)))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", min_similarity: float = 0.8) -> DataFrame:
    """(id, item, similarity, first_word, n_words): each document with each benchmark item it contains, at its best place.

    Similarity is the weighted Jaccard similarity of five-word shingles. At 0.8,
    fingerprints differ in 10 bits on average and in more than ``RADIUS`` about
    once in 200 times, at higher similarities hardly ever; such a match is lost. Texts or items that are null or have no word match
    nothing; an item of fewer than five words matches only a text of just these
    words. Repeated rows count once.
    Items without an id are found too.
    """
    items = saved(
        benchmark.select(F.col(item_col).alias("item"), words_of(F.col(item_text_col)).alias("words")).where(F.size("words") > 0).distinct()
        .select("item", F.size("words").alias("n_words"), shingles_of(F.col("words")).alias("shingles"))
        .select("*", fingerprint_of(F.col("shingles")).alias("fingerprint"), F.monotonically_increasing_id().alias("number")), "benchmark-items")
    places = saved(items.select("n_words", F.posexplode("shingles").alias("at", "shingle")).distinct(), "benchmark-shingles")
    if places.count() <= BROADCAST_SHINGLES:
        places = F.broadcast(places)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = texts.select("id", F.posexplode(shingles_of(words_of(F.col("text")))).alias("place", "shingle")).join(places, "shingle")
    windows = saved(shared.select("id", "n_words", (F.col("place") - F.col("at")).alias("begin")).distinct(), "windows")

    begin, end = F.greatest(F.col("begin"), F.lit(0)), F.col("begin") + F.col("n_words")
    laid = (texts.join(windows.groupBy("id").agg(F.collect_set(F.struct("begin", "n_words")).alias("windows")).hint("merge"), "id")
            .select("id", words_of(F.col("text")).alias("words"), "windows").select("id", "words", F.explode("windows").alias("window")).select("id", "words", "window.*")
            .select("id", "n_words", begin.alias("first_word"), F.slice("words", begin + 1, end - begin).alias("words"))
            .select("id", "n_words", "first_word", shingles_of(F.col("words")).alias("found")))
    laid = laid.select("*", fingerprint_of(F.col("found")).alias("found_bits"))
    index = items.select("number", "n_words", "fingerprint", F.explode(blocks_of(F.col("fingerprint"), BLOCK_RADIUS)).alias("key"))
    probes = laid.select("*", F.explode(blocks_of(F.col("found_bits"))).alias("key"))
    near = F.bit_count(F.col("found_bits").bitwiseXOR(F.col("fingerprint"))) <= RADIUS
    pairs = probes.join(index, ["n_words", "key"]).where(near).drop("key").join(items.select("number", "item", "shingles"), "number")
    ours, theirs = numbered(F.col("found")), numbered(F.col("shingles"))
    both = F.size(F.array_intersect(ours, theirs))
    similarity = both / (F.size("found") + F.size("shingles") - both)
    best = F.max(F.struct(F.col("similarity"), (-F.col("first_word")).alias("place"), "n_words")).alias("best")
    return (pairs.select("id", "item", "n_words", "first_word", similarity.alias("similarity")).where(F.col("similarity") >= min_similarity)
            .groupBy("id", "item").agg(best)
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.similarity", (-F.col("best.place")).alias("first_word"), "best.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item.

    Rows are judged by their text alone, told apart by its hash and length: null and
    repeated ids make no difference, and repeated rows stay or go together.
    """
    key = F.struct(F.xxhash64(text_col).alias("hash"), F.coalesce(F.length(text_col), F.lit(-1)).alias("length"))
    found = find_benchmark_items(docs.select(key.alias("_text"), F.col(text_col).alias("text")), benchmark, "_text", "text", **options)
    return docs.withColumn("_text", key).join(found.select("_text").distinct().hint("merge"), "_text", "left_anti").drop("_text")
