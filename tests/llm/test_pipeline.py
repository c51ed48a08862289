"""What the corpus pipeline keeps of a small table with odd rows. Texts, the credential and the benchmark item are made up."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, position string"
ENGLISH = "the old man went to his house with a dog and two cats that were very happy about it when rain fell over green hills near our small town".split()
GERMAN = "der alte mann ging mit einem hund und zwei katzen in das haus als regen auf die hügel neben unserer kleinen stadt fiel und alle waren froh".split()


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)
    prose = lambda words, n=80: " ".join(rng.choices(words, k=n))
    item, key = prose(ENGLISH, 40), "Zq8Lw3Xv7Rk2Jd9Ns4Tb"
    clean = {i: prose(GERMAN if i % 3 else ENGLISH) for i in range(40)}
    rows = [(i, t, "de" if i % 3 else "en", "abc"[i % 3], len(t), "x") for i, t in clean.items()]
    secret = f"{prose(ENGLISH)} password={key} {prose(ENGLISH)}"
    rows += [
        (100, clean[5], "de", "a", None, "x"), rows[7], rows[7],  # copies
        (101, f"{prose(ENGLISH)} {item} {prose(ENGLISH)}", "en", "b", 1, None), (None, f"{prose(GERMAN)} {item}", None, None, None, None),  # leaks
        (102, secret, None, None, None, None),
        (103, None, "en", "a", 0, "x"), (104, "", "en", "a", 0, "x"), (105, "123 456 !", "en", "a", 9, "x"),  # no language
    ]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    # Each source may stand up to three times in the reading list.
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = {r["doc_id"]: r["text"] for r in found}
    assert set(texts) <= {*clean, 102} and len(texts) > 20
    assert all(texts[i] == clean[i] for i in texts if i != 102)
    assert [r["position"] for r in found] == sorted(r["position"] for r in found)

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "position"], name
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert docs.count() == len(kept) and set(kept) == {*clean, 102}
    assert kept[102]["text"] == secret.replace(key, "[secret]") and kept[102]["n_chars"] == len(kept[102]["text"])


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
