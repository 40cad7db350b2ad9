"""The prefix tree of conversations: which openings are shared, and what sharing them saves.

Every turn becomes a fixed number of bytes, so a conversation is a byte string, and sorting these
strings lists the tree in depth-first order. Each task takes one stretch of that order (a shard)
and writes its part of the tree as balanced parentheses: a node opens, its subtree follows, and it
closes. The subtree of a node is found by looking for its closing parenthesis; running totals then
give its sums as one difference.

Only nodes on the first or last path of a shard can have a part in other shards too. These paths
are merged in the same way, as a small tree of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendlens.llm.scratch import Scratch
from sendlens.llm.words import ranges

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
TOTALS = ["members", "children", "leaves", "saved"]
NO_ENDS = hashlib.sha256(b"").hexdigest()
TURN_BYTES = 16
BLOCK = 64
IDS_PER_PART = 1000


class Parentheses:
    """Balanced parentheses of a tree whose nodes have the given depths, in depth-first order.

    The excess (how many are open) is kept per position, with its minimum per block and, above
    that, per two, four, ... blocks. The minimum tells whether a parenthesis closes in a block.
    """

    def __init__(self, depth: np.ndarray):
        nodes = len(depth)
        self.opens = 2 * np.arange(nodes) - depth
        steps = np.full(-(-2 * nodes // BLOCK) * BLOCK, -1)
        steps[self.opens] = 1
        self.excess = np.cumsum(steps).reshape(-1, BLOCK)
        self.least = [self.excess.min(axis=1)]
        while len(self.least[-1]) > 1:
            below = np.append(self.least[-1], [np.iinfo(np.int64).max] * (len(self.least[-1]) % 2))
            self.least.append(below.reshape(-1, 2).min(axis=1))

    def _first(self, block: np.ndarray, after: np.ndarray, goal: np.ndarray) -> np.ndarray:
        """The first place in each block, from ``after`` on, where the excess is ``goal``; BLOCK if none."""
        out = np.full(len(block), BLOCK)
        for k in range(0, len(block), 1 << 16):
            some = slice(k, k + (1 << 16))
            fits = (self.excess[block[some]] == goal[some, None]) & (np.arange(BLOCK) >= after[some, None])
            out[some] = np.where(fits.any(axis=1), fits.argmax(axis=1), BLOCK)
        return out

    def closes(self) -> np.ndarray:
        """Where each node's parenthesis closes."""
        block, goal = self.opens // BLOCK, self.excess.ravel()[self.opens] - 1
        place = self._first(block, self.opens % BLOCK + 1, goal)
        far = np.flatnonzero(place == BLOCK)
        at, goals, height = block[far], goal[far], np.full(len(far), -1)
        for level, least in enumerate(self.least[:-1]):  # up, until the next neighbour holds the goal
            right = np.minimum(at + 1, len(least) - 1)
            found = (height < 0) & (at % 2 == 0) & (right > at) & (least[right] <= goals)
            height[found], at[found] = level, right[found]
            at = np.where(height < 0, at // 2, at)
        for level in range(len(self.least) - 2, -1, -1):  # and down to its first block that does
            down = height > level
            left = np.minimum(2 * at, len(self.least[level]) - 1)
            at = np.where(down, left + (self.least[level][left] > goals), at)
        block[far], place[far] = at, self._first(at, np.zeros(len(far), int), goals)
        return block * BLOCK + place


@dataclass
class Tree:
    """The prefix tree of sorted paths; nodes are in depth-first order, the root first."""

    shared: np.ndarray  # per path, how many turns it has in common with the one before
    ends: np.ndarray  # per path, its last node
    depth: np.ndarray
    turn: np.ndarray  # per node, the place of its turn in the concatenated paths (root: 0)
    size: np.ndarray  # nodes in each subtree
    parent: np.ndarray  # root: -1

    @classmethod
    def of(cls, turns: np.ndarray, lengths: np.ndarray) -> "Tree":
        starts = np.cumsum(lengths) - lengths
        both = np.minimum(lengths[1:], lengths[:-1])
        differ = np.flatnonzero((turns[ranges(starts[:-1], both)] != turns[ranges(starts[1:], both)]).any(axis=1))
        begin = np.cumsum(both) - both
        differ = np.append(differ, int(both.sum()))
        shared = np.concatenate([[0], np.minimum(differ[np.searchsorted(differ, begin)] - begin, both)])
        fresh = lengths - shared
        depth = np.append(0, ranges(shared + 1, fresh))
        turn = np.append(0, ranges(starts + shared, fresh))
        brackets = Parentheses(depth)
        size = (brackets.closes() - brackets.opens + 1) // 2
        # The parent is the last node before that is one level up.
        nodes = len(depth)
        keys = np.sort(depth * nodes + np.arange(nodes))
        parent = keys[np.searchsorted(keys, (depth - 1) * nodes + np.arange(nodes)) - 1] % nodes
        parent[0] = -1
        return cls(shared, np.cumsum(fresh), depth, turn, size, parent)

    def below(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values`` over each node's subtree."""
        totals = np.concatenate([[0], np.cumsum(values)])
        first = np.arange(len(self.size))
        return totals[first + self.size] - totals[first]

    def children(self, counted: np.ndarray) -> np.ndarray:
        """How many of the ``counted`` nodes are each node's children."""
        return np.bincount(self.parent[1:][counted[1:]], minlength=len(self.parent))

    def path(self, node: int) -> np.ndarray:
        """The nodes from the root to ``node``."""
        out = np.empty(self.depth[node] + 1, np.int64)
        for k in range(self.depth[node], -1, -1):
            out[k], node = node, self.parent[node]
        return out


def _turns(paths: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(paths.to_pylist()), np.uint64).reshape(-1, TURN_BYTES // 8)


def _flat(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy()


def _ids_hash(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def _arrow_schema(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    kinds |= {f"array<{name}>": pa.list_(kind) for name, kind in kinds.items()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in columns.split(", "))])


def _batch(schema: pa.Schema, rows: int, columns: dict) -> pa.RecordBatch:
    """A batch of ``schema``; columns that are not given are null."""
    arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


#: What a shard puts out: its own nodes, then the totals along its first and last path (``edge`` is
#: twice the shard's number, plus 1 for the last path), then the ids that end on these paths.
SHARD = f"{NODE}, edge int, path binary, chars array<long>, smallest array<long>, " + ", ".join(f"{t} array<long>" for t in TOTALS) + ", node binary, part int, ids string"


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tree of one partition of sorted paths."""
    table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    schema, shard = _arrow_schema(SHARD), TaskContext.get().partitionId()
    table = table.combine_chunks()
    ids, paths = table["conv_id"].to_numpy(), table["path"].combine_chunks()
    lengths, chars = table["depth"].to_numpy(), np.append(_flat(table["chars"].combine_chunks()), 0)
    tree = Tree.of(_turns(paths), lengths)
    nodes = len(tree.depth)

    first = np.searchsorted(tree.ends, np.arange(nodes))
    last = np.searchsorted(tree.ends, np.arange(nodes) + tree.size)
    members = last - first
    smallest = np.minimum.reduceat(np.append(ids, np.iinfo(np.int64).max), np.stack([first, last], axis=1).ravel())[::2]
    edges = [tree.path(int(tree.ends[0])), tree.path(int(tree.ends[-1]))]
    inner = np.ones(nodes, bool)
    inner[np.concatenate(edges)] = False
    saved = np.where(inner, (members - 1) * np.where(tree.depth > 0, chars[tree.turn], 0), 0)
    totals = {"members": members, "children": tree.children(inner), "leaves": tree.below(inner & (tree.size == 1)), "saved": tree.below(saved)}

    hashes = np.full(nodes, NO_ENDS, object)
    ending = np.flatnonzero(np.diff(tree.ends, prepend=-1))
    for begin, end in zip(ending, np.append(ending[1:], len(ids))):
        node = tree.ends[begin]
        if inner[node]:
            hashes[node] = _ids_hash(ids[begin:end])
            continue
        key = hashlib.md5(paths[begin].as_py()).digest()
        parts = [",".join(map(str, ids[k : min(k + IDS_PER_PART, end)].tolist())) for k in range(begin, end, IDS_PER_PART)]
        yield _batch(schema, len(parts), {"node": [key] * len(parts), "edge": [2 * shard] * len(parts), "part": range(len(parts)), "ids": parts})

    own = np.flatnonzero(inner)
    parent = tree.parent[own]
    # The smallest member of a parent on an edge may be in another shard.
    known = inner[parent]
    edge = 2 * shard + (parent >= len(edges[0]))
    yield _batch(schema, len(own), {
        "conv_id": smallest[own], "depth": tree.depth[own], "n_convs": members[own], "n_children": tree.children(np.ones(nodes, bool))[own],
        "n_leaves": totals["leaves"][own], "saved_tokens": totals["saved"][own], "ends_sha256": hashes[own],
        "parent_conv_id": pa.array(smallest[parent], mask=~known), "edge": pa.array(edge, pa.int32(), mask=known),
    })
    for side, (path, row) in enumerate(zip(edges, (0, len(ids) - 1))):
        # What the last path shares with the first is counted there.
        fresh = np.ones(len(path), bool) if side == 0 else path >= len(edges[0])
        if fresh.any():
            row = {"edge": 2 * shard + side, "path": paths[row].as_py(), "smallest": smallest[path], "chars": chars[tree.turn[path[1:]]]}
            yield _batch(schema, 1, {k: [v] for k, v in (row | {t: np.where(fresh, v[path], 0) for t, v in totals.items()}).items()})


MERGED = f"{NODE}, node binary, edges array<int>"


def _merged_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes on the edges of all shards, from their sorted paths and totals."""
    table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    table = table.combine_chunks()
    paths = table["path"].combine_chunks()
    lengths = np.array([len(p) // TURN_BYTES for p in paths.to_pylist()])
    tree = Tree.of(_turns(paths), lengths)
    nodes, at = len(tree.depth), [tree.path(int(end)) for end in tree.ends]
    flat = np.concatenate(at)
    sums = {t: np.zeros(nodes, np.int64) for t in TOTALS}
    for t in TOTALS:
        np.add.at(sums[t], flat, _flat(table[t].combine_chunks()))
    smallest = np.full(nodes, np.iinfo(np.int64).max)
    np.minimum.at(smallest, flat, _flat(table["smallest"].combine_chunks()))
    chars = np.append(_flat(table["chars"].combine_chunks()), 0)
    saved = (sums["members"] - 1) * np.where(tree.depth > 0, chars[tree.turn], 0)
    children = sums["children"] + tree.children(np.ones(nodes, bool))

    keys, edges = np.empty(nodes, object), [[] for _ in range(nodes)]
    for path, raw, edge in zip(at, paths.to_pylist(), table["edge"].to_pylist()):
        running = hashlib.md5()
        for k, node in enumerate(path):
            running.update(raw[(k - 1) * TURN_BYTES : k * TURN_BYTES] if k else b"")
            edges[node].append(edge)
            keys[node] = keys[node] or running.copy().digest()
    yield _batch(_arrow_schema(MERGED), nodes, {
        "conv_id": smallest, "depth": tree.depth, "n_convs": sums["members"], "n_children": children,
        "parent_conv_id": pa.array(smallest[tree.parent], mask=tree.parent < 0), "node": keys, "edges": edges,
        "n_leaves": sums["leaves"] + tree.below(children == 0), "saved_tokens": sums["saved"] + tree.below(saved),
    })


def _hash_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per node over the parts of its ids, which come in order."""
    node, running = None, None
    for batch in batches:
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if key != node:
                if node is not None:
                    yield pa.RecordBatch.from_pydict({"node": [node], "ends": [running.hexdigest()]})
                node, running = key, hashlib.sha256(ids.encode())
            else:
                running.update(b"," + ids.encode())
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends": [running.hexdigest()]})


def conversation_tree(chats: DataFrame, shard_turns: int = 200_000) -> DataFrame:
    """All nodes of the prefix tree of conversations.

    ``chats`` has ``conv_id`` and ``turns``, an array of (role, text) in order; other columns are
    ignored. Each distinct beginning of a conversation is a node, from the empty one (the root) on,
    and the conversations that begin so are its members. Returns per node: its smallest member,
    its depth in turns, its parent's smallest member, the numbers of members, of children and of
    childless nodes below it, ``saved_tokens`` (the code points that need no second storage or
    computation if each node in its subtree is held once), and a hash of the ids that end there.

    A null role or text counts as an empty one. Null or empty ``turns`` end at the root. Rows
    without an id are left out, rows that share one count one by one, and without rows there is no
    root. A task holds about ``shard_turns`` turns, at 16 bytes and some numbers each.
    """
    scratch = Scratch(chats.sparkSession, "chat-tree")
    empty = F.lit("")
    role, text = (lambda t: F.coalesce(t["role"], empty)), (lambda t: F.coalesce(t["text"], empty))
    turns = F.coalesce("turns", F.expr("array()").cast("array<struct<role: string, text: string>>"))
    digest = lambda t: F.md5(F.concat(F.octet_length(role(t)).cast("string"), F.lit(":"), role(t), text(t)).cast("binary"))
    paths = chats.where("conv_id is not null").select(F.col("conv_id").cast("long"), turns.alias("turns")).select(
        "conv_id",
        F.size("turns").cast("long").alias("depth"),
        F.unhex(F.array_join(F.transform("turns", digest), "")).alias("path"),
        F.transform("turns", lambda t: F.length(text(t)).cast("long")).alias("chars"),
    )
    paths = scratch.write(paths)
    shards = -(-(paths.agg(F.sum(F.col("depth") + 1)).first()[0] or 1) // shard_turns)
    order = ["path", "conv_id"]
    parts = scratch.write(paths.repartitionByRange(shards, *order).sortWithinPartitions(*order).mapInArrow(_shard_nodes, SHARD))

    columns = [c.split()[0] for c in NODE.split(", ")]
    edges = parts.where("path is not null").select("edge", "path", "chars", "smallest", *TOTALS)
    # Two paths per shard.
    merged = scratch.write(edges.repartition(1).sortWithinPartitions("path", "edge").mapInArrow(_merged_edges, MERGED))
    ends = parts.where("ids is not null").repartition("node").sortWithinPartitions("node", "edge", "part")
    ends = ends.select("node", "ids").mapInArrow(_hash_parts, "node binary, ends string")
    outer = merged.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends", F.lit(NO_ENDS))).select(columns)

    inner = parts.where("conv_id is not null")
    parents = merged.select(F.explode("edges").alias("edge"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent"))
    beside = inner.where("edge is not null").join(parents, ["edge", "depth"]).withColumn("parent_conv_id", F.col("parent")).select(columns)
    return inner.where("edge is null").select(columns).unionByName(beside).unionByName(outer)
