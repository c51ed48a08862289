"""The prefix trie of conversations: what their beginnings have in common.

A node is a distinct sequence of first turns; the conversations that begin with it
are its members. Spark counts the members. What a node tells of its whole subtree is
sent up by time-forward processing: nodes come deepest first, and each leaves its
totals for its parent in a priority queue that is ordered as the nodes are, so a
parent finds the totals of all its children when its turn comes.

A node with few members has a small subtree, so such subtrees are handled whole, many
in parallel. Their roots' totals are added up for the nodes above them, which are few,
as each has many members, and a last pass goes through those. A first turn that a
third of all conversations share is one of them.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.operators.links import saved

#: A node with more members than this stands above the subtrees that are handled in parallel.
FEW_MEMBERS = 10_000
ROOT = b"\0" * 16


class SpillingQueue:
    """A priority queue of tuples. Beyond ``in_memory`` items it writes them to a sorted file, and merges its files as it is read."""

    def __init__(self, in_memory: int = 500_000) -> None:
        self.in_memory = in_memory
        self.heap: list[tuple] = []
        self.files: list[tuple] = []
        self.numbers = count()

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.in_memory:
            file = tempfile.TemporaryFile()  # gone when it is closed or the task ends
            for kept in sorted(self.heap):
                pickle.dump(kept, file)
            file.seek(0)
            self.heap = []
            self._read_on(file)

    def _read_on(self, file) -> None:
        try:
            heapq.heappush(self.files, (pickle.load(file), next(self.numbers), file))
        except EOFError:
            file.close()

    def pop_all(self, key: tuple) -> Iterator[tuple]:
        """Take out all items that begin with ``key``; no item may be less than it."""
        while self.heap or self.files:
            in_file = not self.heap or (bool(self.files) and self.files[0][0] < self.heap[0])
            least = self.files[0][0] if in_file else self.heap[0]
            if least[:len(key)] != key:
                return
            if in_file:
                self._read_on(heapq.heappop(self.files)[2])
            else:
                heapq.heappop(self.heap)
            yield least


def prefixes(turns: DataFrame, conversations: DataFrame | None, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row per conversation and node on its path, the root first. ``ends`` marks the last one.

    A node is named by a hash of its parent's name, role and text.
    """
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"), F.lit(True).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv_id"), F.lit(False).alias("said")), allowMissingColumns=True)

    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("node", pa.binary()), ("parent", pa.binary()), ("chars", pa.int64()), ("ends", pa.bool_())])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, done = None, []
        for batch in batches:
            for conv, said, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if last is None or last[0] != conv:
                    if last:
                        done.append((*last, True))
                    last = (conv, 0, ROOT, None, 0)
                if said:
                    done.append((*last, False))
                    name = role.encode()
                    node = hashlib.blake2b(last[2] + len(name).to_bytes(8) + name + text.encode(), digest_size=16).digest()
                    last = (conv, last[1] + 1, node, last[2], len(text))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done) if done else [()] * 6, schema)], schema=schema)
            done = []
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((*last, True), schema)], schema=schema)

    ordered = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "said", "role", "text").mapInArrow(walk, "conv_id long, depth int, node binary, parent binary, chars long, ends boolean")


NODES = "subtree binary, depth int, node binary, parent binary, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """``nodes`` (columns :data:`NODES`) with the totals of all nodes below them in the same subtree added.

    Before, ``saved_tokens`` is a node's own, and the counts are those of children
    outside. The rows of a partition are read in order and never held together.
    """

    def upwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue, now = SpillingQueue(), None
        for batch in batches:
            done = []
            for subtree, depth, node, parent, conv, convs, children, leaves, saved_tokens in zip(*(c.to_pylist() for c in batch.columns)):
                if subtree != now:
                    queue, now = SpillingQueue(), subtree
                for _, _, below_leaves, below_saved in queue.pop_all((-depth, node)):
                    children, leaves, saved_tokens = children + 1, leaves + below_leaves, saved_tokens + below_saved
                leaves = leaves or 1
                if node != subtree:
                    queue.push((1 - depth, parent, leaves, saved_tokens))
                done.append((subtree, depth, node, parent, conv, convs, children, leaves, saved_tokens))
            yield pa.RecordBatch.from_arrays([pa.array(v, c.type) for v, c in zip(zip(*done) if done else [()] * 9, batch.columns)], batch.schema.names)

    ordered = nodes.sortWithinPartitions("subtree", F.desc("depth"), "node")
    return ordered.select(*(f.split()[0] for f in NODES.split(", "))).mapInArrow(upwards, NODES)


def id_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): a digest of the ids of the conversations that end at each node, in numeric order.

    Ids are joined in blocks of 4096 numbers first, so few rows are left of a conversation that very many repeat.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns))

        for node, blocks in groupby(pieces(), key=lambda piece: piece[0]):
            found, separator = hashlib.sha256(), b""
            for _, ids in blocks:
                found.update(separator + ids.encode())
                separator = b","
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([found.hexdigest()])], ["node", "ends_sha256"])

    blocks = ends.groupBy("node", F.shiftright("conv_id", 12).alias("block")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    return blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text", few_members: int = FEW_MEMBERS) -> DataFrame:
    """One row per node: its smallest member, depth, parent's smallest member, members, children, leaves and saved tokens.

    ``saved_tokens`` is what sharing saves in the whole subtree: the characters of each
    node's last text, times its members but one. ``ends_sha256`` tells which
    conversations end there. ``conversations`` may list some without turns. Turns are
    ordered by number, null first; those with equal numbers by role and text. Null
    roles and texts count as empty, rows without a conversation are left out, and an
    empty table has no node.
    """
    paths = saved(prefixes(turns, conversations, conv_col, turn_col, role_col, text_col), "conversation-prefixes")
    nodes = saved(paths.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("chars").alias("chars"), F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs")), "trie-nodes")
    large = F.col("n_convs") > few_members
    tops = nodes.where(large)

    # Each member's first node with few members is the root of its subtree.
    below = paths.join(tops.select(F.col("node").alias("parent")), "parent", "left_semi").unionByName(paths.where("depth = 0"))
    roots = below.join(tops, "node", "left_anti").select("conv_id", F.col("node").alias("subtree"))
    unknown = F.lit(0).cast("long")
    own = ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")
    columns = ["depth", "node", "parent", "conv_id", "n_convs"]
    small = nodes.where(~large).join(roots, "conv_id").select(
        "subtree", *columns, unknown.alias("n_children"), unknown.alias("n_leaves"), own)
    small = saved(subtree_totals(small.repartition("subtree")), "trie-subtrees")

    sums = small.where("node = subtree").groupBy("parent").agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below"))
    above = tops.join(sums.withColumnRenamed("parent", "node"), "node", "left").select(
        F.lit(ROOT).alias("subtree"), *columns, F.coalesce("n_children", unknown).alias("n_children"), F.coalesce("n_leaves", unknown).alias("n_leaves"),
        (own + F.coalesce("below", unknown)).alias("saved_tokens"))
    whole = small.unionByName(subtree_totals(above.coalesce(1)))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return whole.join(parents, "parent", "left").join(id_digests(paths.where("ends").select("node", "conv_id")), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
