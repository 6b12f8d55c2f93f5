import collections
import hashlib
import random

import pytest

from feedkit.llm.prefix_tree import PrefixTree, list_digests, shared_beginnings, subtree_totals

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, depth STRING"


def made_up_conversations():
    """Made-up turns: many short conversations that fork, exact copies, one long chain with
    late forks, null and repeated turns, and a row without a conversation."""
    rng = random.Random(8)
    texts = {c: [("user", rng.choice("ab") * 2)] * rng.randrange(2) + [("bot", rng.choice(["x y", "z", "", "x  y\n"])) for _ in range(rng.randrange(1, 6))]
             for c in range(70)}
    chain = [("user", f"step {i}") for i in range(70)]
    for c, cut in zip(range(100, 112), (70, 70, 69, 50, 50, 31, 30, 10, 2, 1, 70, 64)):
        texts[c] = chain[:cut] + [("bot", f"end {c % 3}")]
    rows = [(c, i or None, role, text or None, "other") for c, turns in texts.items() for i, (role, text) in enumerate(turns)]
    rows += [(200, 1, None, "b", None), (200, 1, None, "a", None), (200, 1, None, "a", None), (None, 1, "user", "lost", None)]
    texts[200] = [("", "a"), ("", "a"), ("", "b")]
    rng.shuffle(rows)
    return rows, texts


def plain_tree(texts):
    members = collections.defaultdict(list)
    for c in sorted(texts):
        for d in range(len(texts[c]) + 1):
            members[tuple(texts[c][:d])].append(c)
    found = []
    for node, m in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = sum(not any(len(k) == len(n) + 1 and k[: len(n)] == n for k in below) for n in below)
        spared = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        found.append((m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(children), leaves, spared))
    return sorted(found)


def test_tree_equals_plain_loops(spark):
    rows, texts = made_up_conversations()
    texts |= {300: [], 301: []}  # conversations without turns
    tree = PrefixTree(spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame([(300,), (301,), (5,)], "conv_id BIGINT"))
    assert sorted(map(tuple, shared_beginnings(tree).collect())) == plain_tree(texts)
    ends = collections.defaultdict(list)
    first = {}
    for c in sorted(texts):
        ends[first.setdefault(tuple(texts[c]), c), len(texts[c])].append(c)
    # A node is named by its smallest member, which may go on after it.
    smallest = {(c, len(t)): min(o for o in texts if texts[o][: len(t)] == t) for c, t in texts.items()}
    want = {(smallest[c, d], d): hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for (c, d), m in ends.items()}
    assert {(r.conv_id, r.depth): r.digest for r in list_digests(tree.ends).collect()} == want


def test_long_member_lists(spark):
    ids = list(range(-70_000, 70_000, 7))
    members = spark.createDataFrame([(i, 1 + i % 2, 3) for i in ids], "member BIGINT, conv_id BIGINT, depth BIGINT").repartition(5)
    want = {k: hashlib.sha256(",".join(str(i) for i in ids if 1 + i % 2 == k).encode()).hexdigest() for k in (1, 2)}
    assert {r.conv_id: r.digest for r in list_digests(members).collect()} == want


@pytest.mark.parametrize("rows", [[], [(None, 1, "user", "lost", "x")]])
def test_no_conversations_give_no_nodes(spark, rows):
    tree = PrefixTree(spark.createDataFrame(rows, SCHEMA))
    assert shared_beginnings(tree).collect() == []
    assert subtree_totals(tree, tree.nodes.selectExpr("conv_id", "depth", "1L AS n")).collect() == []
