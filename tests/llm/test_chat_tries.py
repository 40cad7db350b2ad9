"""The prefix tree of conversations against one built with dictionaries."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sendlens.llm import chat_tries

CHATS = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def _expected(chats: list[tuple]) -> list[tuple]:
    members: dict[tuple, list] = {}
    for conv_id, turns, _ in chats:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for d in range(len(turns) + 1):
            if conv_id is not None:
                members.setdefault(turns[:d], []).append((conv_id, len(turns)))
    out = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in below if n}
        ends = ",".join(str(c) for c, n in sorted(own) if n == len(node))
        out.append((
            min(own)[0], len(node), min(members[node[:-1]])[0] if node else None, len(own),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def _chats(seed: int, count: int) -> list[tuple]:
    """Made-up chats with few different turns, so that openings repeat; some are odd."""
    rng = np.random.default_rng(seed)
    turn = lambda: (str(rng.choice(["user", "bot"])), "é" * int(rng.integers(1, 4)))
    chats = [(int(i), [turn() for _ in range(rng.integers(0, 6))], "x") for i in rng.permutation(count)]
    chats += [(1000 + i, [("user", "same"), ("bot", "same")], "x") for i in range(60)]
    chats += [(2000, None, None), (2001, [], "x"), (2002, [(None, None), ("", ""), ("a", "bc"), ("ab", "c")], "x"), (None, [("user", "lost")], "x")]
    return chats + [(2003, [("user", str(k % 7)) for k in range(400)], "x")]


@pytest.mark.parametrize("shard_turns", [30, 250, 200_000])
def test_nodes_match_a_plain_tree(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(chat_tries, "IDS_PER_PART", 7)
    chats = _chats(shard_turns, 150)
    found = chat_tries.conversation_tree(spark.createDataFrame(chats, CHATS).repartition(3), shard_turns).collect()
    assert sorted(map(tuple, found), key=str) == _expected(chats)


def test_no_conversations(spark):
    assert chat_tries.conversation_tree(spark.createDataFrame([], CHATS)).count() == 0


def test_closing_parentheses():
    rng = np.random.default_rng(0)
    depth = [0]
    for _ in range(3000):
        depth.append(int(rng.integers(max(1, depth[-1] - 40), depth[-1] + 2)))
    brackets, stack, closes = chat_tries.Parentheses(np.array(depth)), [], {}
    text = np.zeros(2 * len(depth), bool)
    text[brackets.opens] = True
    for place, opens in enumerate(text):
        stack.append(place) if opens else closes.__setitem__(stack.pop(), place)
    assert [closes[p] for p in brackets.opens.tolist()] == brackets.closes().tolist()
