"""Operators that compare rows with each other, against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tracelake.llm import decontaminate, embeddings, mixing, queries, repeats, simhash
from tracelake.operators.links import components

DOCS = "doc_id long, text string, source string, mix int"


def words(rng, n):
    return " ".join(rng.choice(["ba", "du", "ki", "lo", "me", "nu", "pa", "ri"]) + rng.choice("abcdefgh") for _ in range(n))


def lowest(ids, linked):
    label = {i: i for i in ids}
    while True:
        new = {i: min([label[i], *(label[j] for j in ids if linked(i, j))]) for i in ids}
        if new == label:
            return label
        label = new


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 199)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {k: 100 for k in range(100, 140)} | {199: 199, 200: 199}


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(1)
    base = [words(rng, 120) for _ in range(12)]
    texts = base + [b.replace(" ", "  ", 1) for b in base[:4]] + [b + " end" for b in base[:8]] + ["", None, " "]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(texts)], DOCS)).collect()}
    bits = {i: r["fingerprint"] & (2**64 - 1) for i, r in found.items()}
    assert len(found) == len(texts) and bits[len(texts) - 1] == 0
    assert {i: r["component_id"] for i, r in found.items()} == lowest(list(bits), lambda i, j: (bits[i] ^ bits[j]).bit_count() <= 4)


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(6)
    a, b, c, d = (words(rng, 120) for _ in range(4))
    rows = [(3, a, "s", 0), (2, a, "s", 1), (2, a, "s", 1), (None, a, "s", 2), (None, b, "s", 3), (None, c, None, 4), (None, c, None, 4), (2, d, "s", None), (9, None, "s", 5), (8, "", "s", 6)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "source", "mix"]
    assert Counter(map(tuple, kept.collect())) == Counter([rows[1], rows[4], rows[5], rows[7], rows[9]])


def test_radii_cover_the_distance():
    groups = [list(range(k, 64, 4)) for k in range(4)]
    _, radii = simhash.allocate(groups, np.full(64, 0.5), 10**7, 4)
    assert sum(radii) == 4 - 4 + 1


def test_benchmark_items_are_found_and_clean_texts_left(spark):
    rng = random.Random(2)
    item = words(rng, 40)
    edited = item.split()
    edited[20] = "changed"
    texts = [f"{words(rng, 30)} {item.upper()}, {words(rng, 30)}", words(rng, 90), item[:60], None, "", f"x {' '.join(edited[:1] + edited[1:])} y"]
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "")], "item_id long, text string")
    found = decontaminate.find_benchmark_items(spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(texts)], DOCS), benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["similarity"], r["first_word"]) for r in found if r["doc_id"] == 0] == [(0, 5, 1.0, 30)]
    # One changed word of 40 spoils 5 of 36 shingles: 31 / 41 is below 0.8.
    assert {r["doc_id"] for r in found} == {0}


def test_benchmark_search_against_all_windows(spark):
    """Edited copies are found where a comparison with every window of the item's size says so."""
    rng = random.Random(11)
    items = [words(rng, rng.choice([24, 40, 55])) for _ in range(12)]
    items.append("one two three four five six " * 5)

    def edited(text, changes):
        made = text.split()
        for _ in range(changes):
            at = rng.randrange(len(made))
            made[at:at + 1] = rng.choice([[], ["new"], [made[at], "more"]])
        return " ".join(made)

    texts = [f"{words(rng, 20)} {edited(rng.choice(items), k % 4)} {words(rng, 20)}" for k in range(150)]
    counted = lambda w: Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))

    def similarity(text, item):
        w, n, theirs = text.split(), len(item.split()), counted(item.split())
        windows = [counted(w[max(k, 0):k + n]) for k in range(-5, len(w) - n + 6)]
        return max((c & theirs).total() / (c | theirs).total() for c in windows)

    want = {(i, j) for i, t in enumerate(texts) for j, item in enumerate(items) if similarity(t, item) >= 0.8}
    benchmark = spark.createDataFrame([(j or None, t) for j, t in enumerate(items)], "item_id long, text string")
    rows = decontaminate.find_benchmark_items(spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(texts)], DOCS), benchmark).collect()
    found = {(r["doc_id"], r["item_id"] or 0) for r in rows}
    assert len(want) > 40 and any(j == 0 for _, j in want)
    assert found <= want and len(found) >= 0.95 * len(want)


def test_contaminated_rows_go_whatever_their_ids(spark):
    rng = random.Random(9)
    item, clean = words(rng, 40), words(rng, 90)
    leaked = f"{words(rng, 30)} {item} {words(rng, 30)}"
    rows = [(None, leaked, "s", 0), (1, leaked, "s", 1), (1, clean, "s", 2), (1, clean, "s", 2), (None, clean, None, 3), (2, None, "s", None), (3, "", "s", 4)]
    kept = decontaminate.drop_contaminated(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(5, item), (5, item)], "item_id long, text string"))
    assert kept.columns == ["doc_id", "text", "source", "mix"]
    assert Counter(map(tuple, kept.collect())) == Counter(rows[2:])


def test_repeats_equal_brute_force(spark):
    rng = random.Random(3)
    passage = words(rng, 150)
    texts = [f"{words(rng, 50)} {passage} {words(rng, 40)}" for _ in range(5)] + ["a" * 900, words(rng, 200), passage, passage, "é" * 210, None, ""]
    data = {i: (t or "").encode() for i, t in enumerate(texts)}
    seen = Counter(b[k:k + 400] for b in data.values() for k in range(len(b) - 399))
    docs = spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(texts)], DOCS)
    for shard in (2_000, 2):
        found = {r["doc_id"]: r["spans"] for r in repeats.repeated_passages(docs, shard_regions=shard).collect()}
        for i, b in data.items():
            want = {x for k in range(len(b) - 399) if seen[b[k:k + 400]] > 1 for x in range(k, k + 400)}
            assert {x for s in found.get(i, []) for x in range(s["start"], s["end"])} == want
    kept = {r["doc_id"]: r for r in repeats.without_repeats(docs).collect()}
    assert kept[7]["kept"] == b"" and kept[7]["n_spans"] == 1 and kept[10]["n_bytes"] == 0
    assert hashlib.sha256(kept[6]["kept"]).digest() == hashlib.sha256(data[6]).digest()


def test_embeddings_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(12, 8))
    vectors = np.vstack([x, x[:6] + 0.05 * rng.normal(size=(6, 8)), x[:3], 2 * x[:2]]).astype(np.float32).tolist()
    rows = [(i, v, i % 2 if i < 12 else (i - 12) % 6 % 2) for i, v in enumerate(vectors)]
    odd = [(90, None, 0), (91, [0.0] * 8, 0), (92, [float("nan")] * 8, 0), (93, vectors[0], None), (94, [None] * 8, 0)]
    found = {r["vec_id"]: r for r in embeddings.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"), tile_rows=3).collect()}
    v = np.array(vectors, float)
    cosine = v @ v.T / np.outer(np.linalg.norm(v, axis=1), np.linalg.norm(v, axis=1))
    linked = lambda i, j: i != j and rows[i][2] == rows[j][2] and cosine[i, j] >= 0.98
    assert {i: found[i]["component_id"] for i in range(len(rows))} == lowest(range(len(rows)), linked)
    assert [found[i]["n_links"] for i in range(len(rows))] == [sum(linked(i, j) for j in range(len(rows))) for i in range(len(rows))]
    assert all((found[i]["n_links"], found[i]["component_id"]) == (0, i) for i, _, _ in odd)


def test_mix_meets_its_targets(spark):
    sizes = {"a": 50, "b": 10, None: 300, "c": 1}
    docs = spark.createDataFrame([(100 * k + i, "w " * (n // 10 or 1), s, 0) for k, (s, n) in enumerate(sizes.items()) for i in range(10 if n > 9 else 1)] + [(999, None, "a", 0)], DOCS)
    rows = mixing.mixed(docs).select("doc_id", "source", "mix.*").collect()
    assert len(rows) == docs.count()
    total = {s: sum(r["taken"] for r in rows if r["source"] == s) for s in sizes}
    # Weights 1, 2, 3 and 1 in the order a, b, c, null: b and c stop at three times their size.
    assert total == {"a": 150, "b": 30, "c": 3, None: 178}
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    order = mixing.training_order(docs).collect()
    assert sum(r["take_words"] for r in order) == 361
    assert [r["position"] for r in order] == sorted(r["position"] for r in order) and 0 <= order[0]["position"] and order[-1]["position"] <= 1


def test_mix_says_where_documents_stand_in_the_training_order(spark, tmp_path):
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, words(rng, rng.randrange(30)), rng.choice(["a", "b", "b", "b", None]), 0) for i in range(200)] + [(900, None, "a", 0)], DOCS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    want, read = {}, 0
    for r in mixing.training_order(docs).collect():
        want.setdefault(r["doc_id"], read)
        read += r["take_words"]
    found = queries.source_mix(spark, str(tmp_path)).collect()
    assert len(found) == 201 and read == sum(r["taken"] for r in found)
    assert {r["doc_id"]: r["first_word"] for r in found} == {r["doc_id"]: want.get(r["doc_id"]) for r in found}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert simhash.near_duplicates(docs).count() == 0
    assert repeats.without_repeats(docs).count() == 0
    assert mixing.training_order(docs).count() == 0
    assert decontaminate.drop_contaminated(docs, docs.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
