"""The prefix tree against one built turn by turn."""

import hashlib
import random
from collections import defaultdict

import pytest

from canlens.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, size int"


def brute_force(turns, ids):
    said = defaultdict(list)
    for conv, turn, role, text in turns:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((r, x) for *_, r, x in sorted(said[c])) for c in ids if c is not None}
    members, below = defaultdict(list), defaultdict(set)
    for conv in sorted(paths):
        for d in range(len(paths[conv]) + 1):
            members[paths[conv][:d]].append(conv)
            if d:
                below[paths[conv][: d - 1]].add(paths[conv][:d])
    out = set()
    for node, convs in members.items():
        tree = [x for x in members if x[: len(node)] == node]
        ends = ",".join(str(c) for c in convs if paths[c] == node)
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in tree if x)
        parent = members[node[:-1]][0] if node else None
        leaves = sum(not below[x] for x in tree)
        out.add((convs[0], len(node), parent, len(convs), len(below[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def turns():
    """Made-up conversations of few different turns, so that many begin alike."""
    pick = random.Random(5)
    rows = [
        (conv, turn, pick.choice(["user", None]), pick.choice(["", None, "é" * 3, "a:b"]))
        for conv in range(-20, 60)
        for turn in range(pick.randrange(6))
    ]
    rows += [(2000 + k, turn, "user", f"text {turn}") for k in range(30) for turn in range(4)]
    rows += [(3000, None, "user", "first"), (3000, 1, "b", "tie"), (3000, 1, "a", "tie"), (3000, 1, "a", "tie")]
    return rows + [(3001, turn, "user", "x" * turn) for turn in range(300)]


@pytest.mark.parametrize("width", [None, 1], ids=["screened", "full sketch"])
def test_every_prefix_is_a_node(spark, turns, width, monkeypatch):
    if width:
        # A sketch this small holds no proof, so that everything is grouped.
        monkeypatch.setattr("canlens.llm.prefix_trie.WIDEST", width)
        monkeypatch.setattr("canlens.llm.prefix_trie.PIECE", width)
    ordered = [(c, None if t is None else t * 10 + (r == "b"), r, x) for c, t, r, x in turns]
    ids = [*range(-20, 60), *range(2000, 2030), 3000, 3001, 3001, None, 4000]
    rows = [(*r, 1, 2) for r in ordered] + [(None, 1, "user", "nowhere", 1, 2)]
    said = spark.createDataFrame(rows, SCHEMA).repartition(4)
    nodes = prefix_trie(said, spark.createDataFrame([(c,) for c in ids], "conv_id long")).collect()
    assert len(nodes) == len(set(nodes)) and {tuple(n) for n in nodes} == brute_force(ordered, ids)


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none, none).count() == 0
    only = prefix_trie(none, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only] == [(7, 0, None, 1, 0, 1, 0)]
