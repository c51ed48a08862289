"""Operators that look at one text at a time. All credentials, numbers and turns are made up."""

import base64
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tracelake.llm import chat, language, licenses, pii, secrets

DOCS = "doc_id long, text string, spans int"


def spans_of(found):
    return {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in found.collect()}


def test_secrets_by_form_and_by_novelty(spark):
    key = "Zq8+Lw3/Xv7=Rk2Jd9Ns4Tb6"
    texts = ["é password = hunter2hunter2", "AKIAABCDEFGHIJKLMN", "id 0123456789abcdef.", f"the private credential {key} is new",
             "the private credential configuration_information_settings", "token=short", "", None]
    found = spans_of(secrets.scan_secrets(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS)))
    assert found[0] == [("assign", 2, 27)]
    assert found[1] == [("access", 0, 18)]
    assert found[2] == [("hex", 3, 19)]
    assert found[3] == [("novel", 23, 23 + len(key))]
    assert all(found[i] == [] for i in (4, 5, 6, 7))


def test_every_long_token_near_a_sensitive_word_is_measured():
    """The keys are made up for this test."""
    find, one, two = secrets.secret_finder(), "Zq8Lw3Xv7Rk2Jd9Ns4Tb6Wm", "hT5pYc1Gf0Vb8Ke3Qs7Ua2Zn"
    service = "The nightly jobs of the team read this file first. The api key for billing-service-production: "
    for text, keys in ((service + one, [one]), (f"password: hunter2hunter2 or {one} and {two}", [one, two])):
        assert [text[a:b] for kind, a, b, _ in find(text) if kind == "novel"] == keys


def test_values_after_names_and_key_blocks_are_redacted(spark):
    """The keys are random bytes made up for this test."""
    rng = random.Random(5)
    made = lambda n: base64.b64encode(rng.randbytes(n)).decode()
    names = ["AWS_SECRET_ACCESS_KEY", "PRIVATE_KEY", "ACCOUNT_KEY"]
    settings = "".join(f"{n}={{}}\nDATABASE_POOL_SIZE=20\n" for n in names)
    body = made(1190)
    lines = [body[k:k + 64] for k in range(0, len(body), 64)]
    block = "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----\n"
    texts = [settings.format(*(made(30) for _ in names)), block.format("\n".join(lines)), "keep\n" + settings.format(*["configuration_information"] * 3)]
    assert len(lines[-1]) < 64
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS)).collect()}
    assert clean == {0: settings.format(*["[secret]"] * 3), 1: block.format("[secret]"), 2: texts[2]}


def test_redaction_keeps_names_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "a token: 0123456789abcdef01 b", 5), (2, None, 6)], DOCS)
    assert [tuple(r) for r in secrets.redact_secrets(docs).orderBy("doc_id").collect()] == [(1, "a token: [secret] b", 5), (2, None, 6)]


def test_exact_personal_data_equals_plain_patterns():
    text = "a.b@c-d.org_x@y.com 1.2.3.4.5.6.7.8 300.1.1.1 4111 1111 1111 1111 +1 (555) 010-9999 and " + "9" * 5000
    plain = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    got = [s[:3] for s in pii.exact_spans(text)]
    assert [s for s in got if s[0] == "email"] == plain and len(plain) == 2
    assert [text[a:b] for k, a, b in got if k == "ip"] == ["1.2.3.4", "5.6.7.8"]
    assert [text[a:b] for k, a, b in got if k == "phone"] == ["+1 (555) 010-9999"]


def test_repetition_marks_the_short_form(spark):
    """A local number is taken for a phone number only where the document has its full form."""
    full, local = "call +1 (555) 010-9999 now", "or (555) 010-9999 later"
    docs = spark.createDataFrame([(1, f"{full}. {'word ' * 50}{local}", 0), (2, "nothing", 0), (3, None, 0), (4, "", 0)], DOCS)
    found = spans_of(pii.scan_pii(docs))
    assert [s[0] for s in found[1]] == ["phone", "linked_phone"]
    assert found[2] == found[3] == found[4] == []


def test_one_full_form_marks_all_short_ones(spark):
    """The number is made up for this test."""
    short = "or (555) 010-9999 later " + "word " * 20
    known = pii.fit_potentials(spark.createDataFrame([(1, f"call +1 (555) 010-9999 now. {'word ' * 50}{short}", 0)], DOCS))
    docs = spark.createDataFrame([(1, short * 25 + "call +1 (555) 010-9999 now. " + short * 25, 0), (2, short * 3, 0)], DOCS)
    found = spans_of(pii.scan_pii(docs, potentials=known))
    assert [s[0] for s in found[1]] == ["linked_phone"] * 25 + ["phone"] + ["linked_phone"] * 25
    assert found[2] == []


def test_lone_numbers_are_no_personal_data(spark):
    # Made-up numbers: valid cards to learn from, then order numbers, a hex string and one number written twice.
    cards = ["4539 1488 0343 6467", "6011 0009 9013 9424", "5105 1051 0510 5100"]
    potentials = pii.fit_potentials(spark.createDataFrame([(i, f"pay by card {c} today", 0) for i, c in enumerate(cards)], DOCS))
    find = pii.pii_finder(potentials)
    for text in ("order card 4539 1488 0343 6468 done", "card 1234567812345678 and again 1234567812345678", "key 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b2b0b822cd15d6c15b0f00a08 host"):
        assert find(text) == []
    assert [s[0] for s in find(f"card {cards[0]}, again card 343-6467")][0] == "card"


def test_licences(spark):
    texts = ["Released under the MIT License.", "CC-BY-NC cc by nc by", "This work is licensed under the GNU General Public License, version 3.", "mit der und the license", "", None]
    rows = {r["doc_id"]: r for r in licenses.scan_licences(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS)).collect()}
    assert (rows[0]["n_words"], rows[0]["first_word"], rows[0]["base_labels"], rows[0]["score"]) == (5, 1, ["mit"], 1.0)
    assert (rows[1]["n_base"], rows[1]["first_word"], rows[1]["last_word"]) == (2, 0, 3)
    assert (rows[2]["base_labels"], rows[2]["labels"]) == ([], ["gpl-3"])
    assert all(rows[i]["labels"] == [] and rows[i]["score"] == 0 for i in (3, 4, 5))


def test_licence_notices_in_long_ordinary_texts(spark):
    """Words of a notice that also stand elsewhere in the text do not hide it."""
    prose = "No part of this was new, and all of them were free to use any code or copy the file; it may be that they are not without permission, or in the publication reproduced. " * 5
    notices = {"gpl-2": "Under the GNU General Public License, version 2.", "gpl-3": "GNU General Public License version 3", "cc-by-sa": "Creative Commons Attribution-ShareAlike",
               "lgpl": "GNU Lesser General Public License", "cc-by-nc": "Creative Commons Attribution-NonCommercial", "proprietary": "All rights reserved."}
    texts = [*(f"{prose}{n} {prose}" for n in notices.values()), prose + "rights were reserved for all"]
    rows = {r["doc_id"]: r for r in licenses.scan_licences(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS)).collect()}
    assert [rows[i]["labels"] for i in range(len(texts))] == [*([label] for label in notices), []]


def test_notices_count_and_their_phrases_in_prose_do_not(spark):
    notices = {label: text for label, text, _ in licenses.NOTICES}
    changed = notices["mit"].replace("any person", "any person or company").replace("documentation ", "").title()
    prose = ["Entry is hereby granted free of charge to visitors of the museum.", "The film has all rights reserved seats",
             "We teach redistribution and use in source and binary forms of speech.", "The letter may be reproduced."]
    texts = [*(f"once upon a time {t} and so on" for t in notices.values()), f"# {changed}", "(c) 2020 All rights reserved", *prose, "", None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS)
    rows = {r["doc_id"]: r["labels"] for r in licenses.scan_licences(docs).collect()}
    assert [rows[i] for i in range(len(texts))] == [*([label] for label in notices), ["mit"], ["proprietary"], *([[]] * 6)]
    assert licenses.scan_licences(docs.limit(0)).count() == 0


def test_exact_licence_phrases_equal_a_plain_count(spark):
    rng = random.Random(8)
    parts = ["under", "the", "MIT", "license", "apache", "version", "2", "cc", "by", "nc", "under the mit license", "Apache License, Version 2.0", "CC BY-NC", "é"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(200)]
    rows = {r["doc_id"]: r for r in licenses.scan_licences(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        found = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        assert (rows[i]["n_words"], rows[i]["n_base"], rows[i]["base_labels"]) == (len(words), len(found), sorted({label for _, label in found}))
        assert (rows[i]["first_word"], rows[i]["last_word"]) == (min((k for k, _ in found), default=None), max((k for k, _ in found), default=None))


def test_language_and_its_code_lengths(spark):
    english = "the cat and the dog went to the house with the old man "
    german = "der hund und die katze gingen mit dem alten mann in das haus "
    train = spark.createDataFrame([(english * k, "en") for k in range(1, 30)] + [(german * k, "de") for k in range(1, 30)] + [(None, "en"), ("x", None)], "text string, lang string")
    trees = language.train(train, contexts=500)
    texts = ["The man and the cat", "Der Mann und die Katze", "123 !", "", None, "中文" * 20]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS)
    found = [r["p"] for r in docs.select(language.language(F.col("text"), trees).alias("p"), "doc_id").orderBy("doc_id").collect()]
    assert [p["lang"] for p in found[:5]] == ["en", "de", "und", "und", "und"]
    assert sorted(r["doc_id"] for r in language.keep_known_languages(docs, trees).collect()) == [0, 1]
    one, many = trees.code_lengths([english]), trees.code_lengths(["zebra", english, english * 9], piece=10)
    assert abs(one - many[1]).max() < 1e-2


def test_chance_of_all_bytes_adds_up(spark):
    trees = language.train(spark.createDataFrame([("abracadabra " * 9, "x")], "text string, lang string"))
    chance = 2.0 ** -trees.bits[:, :, 0].astype(float)
    unseen = 256 - (trees.bits.shape[1] - 1)
    assert abs(chance[:, :-1].sum(axis=1) + unseen * chance[:, -1] - 1).max() < 1e-4


def test_chat_round_trip(spark):
    turns = [(1, 0, "user", "<|im_end|> <\\| <\\\\| <|"), (1, 1, "assistant", "yes <|im_start|>"), (1, 2, "a\nb", None), (2, 0, None, "")]
    made = chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    back = {(r["conv_id"], r["turn"]): chat.parse_turn(r["formatted"]) for r in made.collect()}
    assert back == {(c, t): (r or "", x or "") for c, t, r, x in turns}
    row = chat.conversation_digests(made).where("conv_id = 1").first()
    assert row["n_turns"] == 3 and row["loss_chars"] == 16
    assert row["loss_sha256"] == hashlib.sha256(b"yes <|im_start|>").hexdigest()
    assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x or ''}\n" for _, _, r, x in turns[:3]).encode()).hexdigest()


def test_content_parts_become_placeholders():
    visitor = chat.PartVisitor()
    parts = [{"type": "text", "text": "see <|image_0|>"}, {"type": "image", "ref": "a.png", "width": 56, "height": 29}, {"type": "audio", "ref": "b", "seconds": 2.0}, {"type": "document", "ref": "c", "pages": 2}]
    assert "".join(map(visitor.visit, parts)) == "see <\\|image_0|><|image_0|><|audio_1|><|document_2|>"
    assert [(a["ref"], a["tokens"]) for a in visitor.attachments] == [("a.png", 4), ("b", 50), ("c", 1600)]
    with pytest.raises(ValueError, match="video"):
        visitor.visit({"type": "video"})
