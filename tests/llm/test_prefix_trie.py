"""The prefix trie against a plain one held in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from solarlens.llm import prefix_trie
from solarlens.llm.prefix_trie import pass_up, table_of

TURNS = "conv_id long, turn long, role string, text string, depth int, message string"


def expected_nodes(rows, conv_ids):
    """Nodes of the trie as tuples, from all turns and further conversation ids."""
    said = {c: [] for c in conv_ids if c is not None}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            said.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(set)
    for conv, turns in said.items():
        path = tuple(x[2:] for x in sorted(turns))
        ends[path].append(conv)
        for d in range(len(path) + 1):
            members[path[:d]].add(conv)
            if d:
                children[path[: d - 1]].add(path[:d])
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[x] for x in children[path]) or 1
        saved[path] = sum(saved[x] for x in children[path]) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p], digest(ends[p])) for p, m in members.items())


def found_nodes(spark, rows, conv_ids):
    turns = spark.createDataFrame([(*x, 1, "extra") for x in rows], TURNS)
    ids = spark.createDataFrame([(x,) for x in conv_ids], "conv_id long")
    return sorted(tuple(-1 if x is None else x for x in r) for r in prefix_trie.prefix_trie(turns, ids).collect())


@pytest.fixture()
def many_shards(spark):
    """Partitions as small as on a large table."""
    settings = {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_trie_across_shards_and_blocks(spark, monkeypatch, many_shards):
    monkeypatch.setattr(prefix_trie, "BLOCK", 4)
    monkeypatch.setattr(prefix_trie, "IDS_TOGETHER", 16)
    draw = random.Random(6)
    # Chats made up for the test: few different turns, snapshots that grow turn by turn, and a long one told twice.
    rows = [(conv, turn, "user", "ab" * draw.randint(0, 2)) for conv in range(60) for turn in range(draw.randint(1, 7))]
    rows += [(100 + i, turn, "user", f"step {turn}") for i in range(25) for turn in range(25 - i)]
    rows += [(conv, turn, None, "x") for conv in (-5, 200) for turn in range(60)]
    rows += [(7, None, "system", None), (7, None, "system", None), (None, 1, "user", "lost"), (8, -3, None, "")]
    conv_ids = [7, 300, 301, -9, None, 300]
    assert found_nodes(spark, rows, conv_ids) == expected_nodes(rows, conv_ids)


def test_empty_tables(spark):
    assert found_nodes(spark, [], []) == []
    assert found_nodes(spark, [], [4, 3]) == expected_nodes([], [4, 3])


def test_a_full_queue_hands_over_its_farthest_totals(monkeypatch):
    monkeypatch.setattr(prefix_trie, "MOST_WAITING", 4)
    names = [x.split(" ")[0] for x in prefix_trie.PASSED.split(", ")]
    # 40 conversations of one turn each, whose parents are 20 other conversations.
    nodes = [(100 + i, 2, i // 2, False, 0, 0, 0, 0, 1, i) for i in reversed(range(40))] + [(i, 1, None, False, 0, 0, 0, 0, 0, 1) for i in reversed(range(20))]
    rounds = 0
    while True:
        batches = [table_of(nodes[i : i + 7], names) for i in range(0, len(nodes), 7)]
        nodes = sorted((tuple(r.values()) for batch in pass_up(batches) for r in batch.to_pylist()), key=lambda x: (-x[0], -x[1], not x[3]))
        rounds += 1
        if not any(x[3] for x in nodes):
            break
    assert rounds > 1
    assert {x[0]: x[4:7] for x in nodes if x[0] < 20} == {i: (2, 2, 4 * i + 2) for i in range(20)}
