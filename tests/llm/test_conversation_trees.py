"""The tree of conversation beginnings against one built by going through every conversation."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from wellmetrics.llm import conversation_trees
from wellmetrics.llm.conversation_trees import conversation_tree, numbered_turns

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _expected(rows, silent=()):
    turns = defaultdict(list, {c: [] for c in silent})
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()}
    members, leaves, saved = defaultdict(list), Counter(), Counter()
    for c, ts in turns.items():
        for d in range(len(ts) + 1):
            members[ts[:d]].append(c)
    children = Counter(node[:-1] for node in members if node)
    for node, ids in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    out = set()
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(turns[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        figures = (len(ids), children[node], leaves[node], saved[node])
        out.add((min(ids), len(node), parent, *figures, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _found(spark, rows, silent=()):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in silent], "conv_id long")
    rows = [tuple(r) for r in conversation_tree(numbered_turns(turns), ids).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("piece", [1024, 4])
def test_equals_a_tree_built_one_by_one(spark, monkeypatch, piece):
    # Short pieces, so that conversations of 30 turns span several.
    monkeypatch.setattr(conversation_trees, "PIECE", piece)
    source, rows = random.Random(piece), []
    long_one = [("user" if i % 2 else "assistant", "ab"[source.random() < 0.1] * source.randint(0, 9)) for i in range(30)]
    for c in range(150):
        # Each begins like the long one, some with a change, and goes on by itself for a few turns.
        kept = long_one[: source.randint(0, 30)]
        turns = kept + [(source.choice(["user", None]), source.choice(["x", "yé", None])) for _ in range(source.randint(0, 3))]
        rows += [(c * 7 - 300, i, role, text, "extra") for i, (role, text) in enumerate(turns)]
    rows += [(9000 + c, i, *turn, None) for c in range(40) for i, turn in enumerate(long_one)]  # copies
    assert _found(spark, rows, [8000, 8001, 8001, -300]) == _expected(rows, [8000, 8001, -300])


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "b", None),
        (1, None, "user", "a", None),
        (1, 3, None, None, None),
        (1, 3, "", "", None),
        (2, 0, "user", "a", None),
        (2, 0, "user", "a", None),
        (3, 5, "user", "long " * 100_000, None),
        (None, 0, "user", "of no conversation", None),
    ]
    assert _found(spark, rows) == _expected(rows)


def test_no_conversations(spark):
    assert _found(spark, []) == set()
    assert _found(spark, [], [4, 3]) == _expected([], [4, 3])
