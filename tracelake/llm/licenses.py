"""Licences that texts mention, by a positional index of rare licence words.

Templates are whole notices, and short titles that name a licence by
themselves. The index maps each template's rarest words, those that the fewest
documents have, to their places in it. A text's places of such words that agree
on where a template would begin are put together; a word more or less in the
text may shift them a little. Where they make up most of the template's weight,
and the phrases that it cannot do without stand there too, the text has that
licence. Exact phrases are reported wherever they stand.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.shared import per_text

#: Phrases that name a licence by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

_GNU = ("this program is free software you can redistribute it and or modify it under the terms of the gnu {} public license as published by "
        "the free software foundation either version {} of the license or at your option any later version")

#: Label, notice and the phrases that must stand in it.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
            "the software to deal in the software without restriction", ("hereby granted free of charge",)),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
            "conditions are met", ("redistribution and use in source and binary forms",)),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org "
                 "licenses license 2 0", ("except in compliance with the license", "apache org licenses")),
    ("gpl-2", _GNU.format("general", 2), ("gnu general public license", "version 2")),
    ("gpl-3", _GNU.format("general", 3), ("gnu general public license", "version 3")),
    ("lgpl", _GNU.format("lesser general", 3), ("gnu lesser general public license",)),
    ("agpl-3", _GNU.format("affero general", 3), ("gnu affero general public license",)),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    ("proprietary", "no part of this publication may be reproduced distributed or transmitted in any form or by any means without the prior "
                    "written permission of the publisher", ("may be reproduced",)),
)

#: Label and title. A full stop stands for the end of a clause: more words there would change the meaning.
TITLES = (
    ("mit", "mit license"),
    ("apache-2", "apache license version 2"),
    ("gpl-2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3"),
    ("lgpl", "gnu lesser general public license"),
    ("agpl-3", "gnu affero general public license"),
    ("mpl-2", "mozilla public license"),
    ("cc-by", "creative commons attribution 4 0"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("proprietary", "all rights reserved ."),
)

TEMPLATES = (*NOTICES, *((label, title.removesuffix(" ."), (title,)) for label, title in TITLES))

#: Bytes that are no ASCII letter or digit become spaces, capitals become small letters.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

#: The same, but punctuation that ends a clause becomes a full stop.
_CLAUSE_BYTES = bytes(46 if chr(b) in "\n.,;:!?()[]{}<>|\"*/" else _WORD_BYTES[b] for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()


def places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Where the phrase's words stand one after another; overlapping places count."""
    found, at, n = [], -1, len(phrase)
    while True:
        try:
            at = words.index(phrase[0], at + 1)
        except ValueError:
            return found
        if words[at:at + n] == phrase:
            found.append(at)


@lru_cache(maxsize=1)
def clause_ends(text: str) -> set[int]:
    """The numbers of the words that end a clause; kept while one text is searched."""
    return {n - 1 for n in accumulate(len(clause.split()) for clause in text.encode().translate(_CLAUSE_BYTES).split(b"."))}


def word_weights(docs: DataFrame, text_col: str = "text", templates: tuple = TEMPLATES) -> dict[bytes, float]:
    """Weight of every template word: the fewer of the documents have it, the more."""
    vocabulary = frozenset(w for _, t, _ in templates for w in t.encode().split())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for t in batch.column(0):
                counts[""] += 1
                counts.update(w.decode() for w in vocabulary.intersection(words_of(t.as_py() or "")))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    found = docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    n = {r["word"].encode(): r["n"] for r in found}
    return {w: math.log(1 + (n.get(b"", 0) + 1) / (n.get(w, 0) + 1)) for w in vocabulary}


def licence_finder(weights: Mapping[bytes, float], templates: tuple = TEMPLATES, min_share: float = 0.6, drift: int = 4):
    """A function from a text to its licence facts.

    ``weights``: weight of every template word, see :func:`word_weights`.
    ``min_share``: how much of the weight of a template's rare words must stand
    at one place. ``drift``: how many words more or fewer the text may have there.
    """
    phrases = [(p.encode().split(), label) for p, label in PHRASES.items()]
    texts = [t.encode().split() for _, t, _ in templates]
    mandatory = [[p.encode().split() for p in needed] for _, _, needed in templates]
    needed_words = [{w for p in needed for w in p} - {b"."} for needed in mandatory]
    postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
    full = []
    for k, t in enumerate(texts):
        rare = sorted(range(len(t)), key=lambda i: (-weights[t[i]], i))[:max(8, len(t) // 2)]
        full.append(sum(weights[t[i]] for i in rare))
        for i in rare:
            postings[t[i]].append((k, i))

    def stands(phrase: list[bytes], words: list[bytes], begin: int, end: int, text: str) -> bool:
        if phrase[-1] != b".":
            return bool(places(words[begin:end], phrase))
        return any(begin + at + len(phrase) - 2 in clause_ends(text) for at in places(words[begin:end], phrase[:-1]))

    def share(k: int, hits: list[tuple[int, int]], words: list[bytes], text: str) -> float:
        """The largest share of template ``k`` at one place that also has its phrases; 0 if there is none.

        ``hits``: where the template would begin by each word found, and the word's place in the template.
        """
        hits.sort()
        best, weight, first, here = 0.0, 0.0, 0, Counter()
        for begin, i in hits:
            here[i] += 1
            weight += weights[texts[k][i]] * (here[i] == 1)
            while hits[first][0] < begin - drift:
                gone = hits[first][1]
                here[gone] -= 1
                weight -= weights[texts[k][gone]] * (here[gone] == 0)
                first += 1
            found = min(1.0, weight / full[k])
            if found >= min_share and found > best:
                start, end = max(0, begin - drift), max(0, begin + len(texts[k]) + drift)
                if all(stands(p, words, start, end, text) for p in mandatory[k]):
                    best = found
        return best

    def find(text: str) -> dict:
        words = words_of(text)
        known = set(words)
        base = [(at, label) for p, label in phrases if known.issuperset(p) for at in places(words, p)]
        possible = {k for k, needed in enumerate(needed_words) if known.issuperset(needed)}
        best: dict[str, float] = {}
        if possible:
            wanted = {w: places_in for w in known & postings.keys() if (places_in := [(k, i) for k, i in postings[w] if k in possible])}
            hits: dict[int, list[tuple[int, int]]] = defaultdict(list)
            for at, w in enumerate(words):
                for k, i in wanted.get(w, ()):
                    hits[k].append((at - i, i))
            for k, found in hits.items():
                if found_share := share(k, found, words, text):
                    best[templates[k][0]] = max(best.get(templates[k][0], 0.0), found_share)
        starts = [at for at, _ in base]
        labels = {label for _, label in base}
        return {
            "n_words": len(words), "n_base": len(base), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
            "base_labels": sorted(labels), "labels": sorted(labels | best.keys()), "score": 1.0 if base else max(best.values(), default=0.0),
        }

    return find


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", weights: Mapping[bytes, float] | None = None, **options) -> DataFrame:
    """(id, n_words, n_base, first_word, last_word, base_labels, labels, score) of every text.

    ``base_labels`` are the licences named by an exact phrase, ``labels`` also
    those found by template; ``score`` is 1 for an exact phrase, else the
    matched share of the best template. One row per input row; a null text
    counts as empty and has no labels. Word weights are counted over ``docs``
    unless given.
    """
    fields = [("n_words", "long"), ("n_base", "long"), ("first_word", "long"), ("last_word", "long"), ("base_labels", "array<string>"), ("labels", "array<string>"), ("score", "double")]
    arrow = {"long": pa.int64(), "double": pa.float64(), "array<string>": pa.list_(pa.string())}
    find = per_text(licence_finder(weights or word_weights(docs, text_col), **options), f"struct<{','.join(f'{n}:{t}' for n, t in fields)}>", pa.struct([(n, arrow[t]) for n, t in fields]))
    return docs.select(id_col, find(F.col(text_col)).alias("found")).select(id_col, "found.*")
