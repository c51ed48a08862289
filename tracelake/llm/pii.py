"""Personal data in texts: exact forms, and loose ones that a document's own
repetitions explain.

Four patterns find e-mail addresses, IP addresses, card and phone numbers by
their form. Loosely written numbers and addresses beside them are decided by a
skip-chain conditional random field over each document: neighbouring candidates
are linked, and repeated or similar ones share a node however far apart, so that
a number once written in full marks its short forms all over the document.
Labels come from loopy message passing.

Node and neighbour potentials are learned from the documents, with the exact
patterns as labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.shared import SPANS, SPANS_ARROW, per_text

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)

_EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
EMAIL_HERE = re.compile(_EMAIL)
#: Starts only where a run of address characters starts, so long runs are read once.
EMAIL_NEXT = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL}")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: What may be personal data though no exact form matches it.
LOOSE = re.compile(r"[+(]?[0-9][0-9().\x20-]{5,30}[0-9]|[A-Za-z0-9._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9.-]+")
CUES = re.compile(r"(phone|tel|call|fax|mobile)|(card|visa|pay)|(mail|contact|write)|(host|server|\bip\b)", re.IGNORECASE)
NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    even = sum(map(int, digits[-1::-2]))
    return (even + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def exact_spans(text: str) -> list[tuple]:
    """(kind, start, end, start) of the exact forms, by start, then kind."""
    found = []
    if "@" in text:
        at = 0
        while m := EMAIL_HERE.match(text, at) or EMAIL_NEXT.search(text, at):
            found.append(("email", m))
            at = m.end()
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))):
            found.append(("ip", m))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0]) if m.end() - m.start() <= 37 else ""
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", m))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", m))
    return sorted(((k, *m.span(), m.start()) for k, m in found), key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str, exact: list[tuple]) -> list[tuple[int, int, str, str, tuple[str, ...]]]:
    """(start, end, exact kind or "other", key, features) of exact and loose forms, in order.

    Forms with equal keys are similar: the last seven digits, or the part of
    an address before its @.
    """
    spans = [(a, b, kind) for kind, a, b, _ in exact]
    taken, k = sorted((a, b) for a, b, _ in spans), 0
    for m in LOOSE.finditer(text):
        while k < len(taken) and taken[k][1] <= m.start():
            k += 1
        if k == len(taken) or taken[k][0] >= m.end():
            spans.append((*m.span(), "other"))
    out = []
    for a, b, kind in sorted(spans):
        digits = NOT_DIGIT.sub("", text[a:b])
        named = "@" in text[a:b] or "at" in text[a:b]
        key = re.split(r"@|\x20?[(\[]at", text[a:b])[0].lower() if named else digits[-7:]
        cue = [m.lastindex for m in CUES.finditer(text, max(0, a - 24), a)]
        out.append((a, b, kind, key, (f"size {'name' if named else min(len(digits), 20)}", f"cue {cue[-1] if cue else 0}")))
    return out


class Potentials:
    """Log potentials from counts of (feature, label) and (label, next label).

    Each is a log ratio to independence, held within ``bound`` so that no
    single feature outweighs what linked candidates say.
    """

    def __init__(self, counts: Counter, bound: float = 2.0, agreement: float = 3.0, exact: float = 8.0) -> None:
        label = np.array([counts["label", "", y] + 1.0 for y in LABELS])
        self.prior = np.clip(np.log(label / label.sum()), -bound, 0)
        self.features = {}
        for feature in {f for what, f, _ in counts if what == "feature"}:
            n = np.array([counts["feature", feature, y] + 0.5 for y in LABELS])
            self.features[feature] = np.clip(np.log(n / n.sum()) - np.log(label / label.sum()), -bound, bound)
        pairs = np.array([[counts["next", x, y] + 1.0 for y in LABELS] for x in LABELS])
        self.next = np.clip(np.log(pairs * pairs.sum() / pairs.sum(1, keepdims=True) / pairs.sum(0)), -bound, bound) / 4
        self.same = agreement * np.eye(len(LABELS))
        self.exact = exact

    def beliefs(self, nodes: list[tuple], settled: float = 1e-3, rounds: int = 1000) -> np.ndarray:
        """Label probabilities of each candidate, by loopy belief propagation.

        Loose forms with one key are linked to a node of that key, which knows
        the exact forms with it. What they say themselves counts there as one
        voice, however many they are. Messages pass until none changes by more
        than ``settled``; ``rounds`` only ends those that never settle.
        """
        local = [self.prior + sum(self.features.get(f, 0.0) for f in n[4]) + self.exact * (n[2] != "other") * np.array([y == n[2] for y in LABELS]) for n in nodes]
        mentions: dict[str, Counter] = {}
        for n in nodes:
            mentions.setdefault(n[3], Counter())[n[2]] += 1
        shared = {}
        for key, kinds in mentions.items():
            if kinds["other"] and kinds.total() > 1:
                shared[key] = len(local)
                exact = np.array([0, *(kinds[y] for y in KINDS)])
                local.append(self.exact * exact / max(1, exact.sum()))
        local = np.array(local)
        links = []
        for i, n in enumerate(nodes):
            if i and n[0] - nodes[i - 1][1] <= 40:
                links.append((i - 1, i, self.next, 1.0))
            if n[2] == "other" and n[3] in shared:
                links.append((i, shared[n[3]], self.same, 1 / mentions[n[3]]["other"]))
        if links:
            source = np.array([x for a, b, *_ in links for x in (a, b)])
            target = np.array([x for a, b, *_ in links for x in (b, a)])
            weight = np.array([w for _, _, p, _ in links for w in (p, p.T)])
            voice = np.array([[v] for *_, share in links for v in (share, 1.0)])
            back = np.arange(len(source)) ^ 1
            message = np.zeros((len(source), len(LABELS)))
            for _ in range(rounds):
                total = local.copy()
                np.add.at(total, target, voice * message)
                new = np.logaddexp.reduce((total[source] - (voice * message)[back])[:, :, None] + weight, axis=1)
                new -= np.logaddexp.reduce(new, axis=1, keepdims=True)
                change = np.abs(new - message).max()
                message = 0.5 * message + 0.5 * new
                if change <= settled:
                    break
            np.add.at(local, target, voice * message)
        local = local[:len(nodes)]
        local -= np.logaddexp.reduce(local, axis=1, keepdims=True)
        return np.exp(local)


def fit_potentials(docs: DataFrame, text_col: str = "text", training_texts: int = 20_000) -> Potentials:
    """Potentials counted over about ``training_texts`` texts, chosen by their hash."""
    share = min(1.0, training_texts / max(1, docs.count()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for t in batch.column(0):
                text = t.as_py()
                nodes = candidates(text, exact_spans(text))
                counts.update(("label", "", n[2]) for n in nodes)
                counts.update(("feature", f, n[2]) for n in nodes for f in n[4])
                counts.update(("next", a[2], b[2]) for a, b in zip(nodes, nodes[1:]) if b[0] - a[1] <= 40)
        yield pa.RecordBatch.from_pylist([{"what": k[0], "x": k[1], "y": k[2], "n": n} for k, n in counts.items()],
                                         pa.schema([("what", pa.string()), ("x", pa.string()), ("y", pa.string()), ("n", pa.int64())]))

    chosen = docs.select(text_col).where(F.col(text_col).isNotNull() & (F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) < int(share * 1_000_000)))
    rows = chosen.mapInArrow(count, "what string, x string, y string, n long").groupBy("what", "x", "y").agg(F.sum("n").alias("n")).collect()
    return Potentials(Counter({(r.what, r.x, r.y): r.n for r in rows}))


def pii_finder(potentials: Potentials, min_belief: float = 0.5):
    """A function from a text to its personal-data spans; added ones are of kind ``linked_<label>``.

    A loose form is added only if the document has an exact one with its key: what a
    number looks like does not tell a card from an order number.
    """

    def find(text: str) -> list[tuple]:
        exact = exact_spans(text)
        nodes = candidates(text, exact)
        known = {n[3] for n in nodes if n[2] != "other"}
        if not any(n[2] == "other" and n[3] in known for n in nodes):
            return exact
        added = []
        for n, belief in zip(nodes, potentials.beliefs(nodes)):
            best = int(belief.argmax())
            if n[2] == "other" and n[3] in known and best and belief[best] >= min_belief:
                added.append((f"linked_{LABELS[best]}", n[0], n[1], n[0]))
        order = (*KINDS, *(f"linked_{k}" for k in KINDS))
        return sorted(exact + added, key=lambda s: (s[1], order.index(s[0])))

    return find


def scan_pii(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", potentials: Potentials | None = None) -> DataFrame:
    """(id, spans) of every text: where its personal data is.

    One row per input row, repeated rows included; null and empty texts have no
    spans; other columns are not looked at. Potentials are learned from
    ``docs`` unless given.
    """
    find = per_text(pii_finder(potentials or fit_potentials(docs, text_col)), SPANS, SPANS_ARROW)
    return docs.select(id_col, find(F.col(text_col)).alias("spans"))
