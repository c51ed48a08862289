"""The conversation trie against a dictionary of all prefixes."""

import hashlib
import random

import pytest

from tracelake.llm import trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def all_prefixes(conversations):
    """Expected rows; ``conversations`` maps ids to lists of (role, text)."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaf = lambda n: not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
                     sum(map(leaf, below)), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("few_members", [0, 2, 7, 10_000])
def test_trie_equals_all_prefixes(spark, few_members):
    rng = random.Random(few_members)
    talk = lambda n: [(rng.choice(["user", "assistant"]), rng.choice(["", "a", "bcd", "é\n"])) for _ in range(n)]
    # Made-up turns: one conversation that many repeat, many that share beginnings, and one without turns.
    common = talk(6)
    said = {k * 1500 - 4000: common if k % 3 == 0 else talk(rng.randrange(1, 7)) for k in range(60)}
    rows = [(c, i or None, r, t or None, "clash") for c, turns in said.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "nobody", None))
    turns = spark.createDataFrame(rows, TURNS)
    found = trie.prefix_trie(turns, spark.createDataFrame([(5,), (5,), (-4000,)], "conv_id long"), few_members=few_members)
    assert sorted((tuple(r) for r in found.collect()), key=str) == all_prefixes(said | {5: []})


def test_empty_table_and_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert trie.prefix_trie(none).count() == 0
    got = trie.prefix_trie(none, spark.createDataFrame([(3,), (20,)], "conv_id long")).collect()
    assert [tuple(r) for r in got] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,20").hexdigest())]


def test_queue_merges_what_it_spilled():
    rng = random.Random(3)
    queue, items = trie.SpillingQueue(in_memory=5), [(rng.randrange(20), k) for k in range(200)]
    for item in items[:150]:
        queue.push(item)
    got = []
    for key in range(20):
        got += queue.pop_all((key,))
        for item in items[150 + 2 * key:152 + 2 * key]:
            queue.push((key + 1, item[1]))
            items[item[1]] = (key + 1, item[1])
    got += queue.pop_all((20,))
    assert got == sorted(items[:190])
