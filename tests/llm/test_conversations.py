"""Conversation tries and repairs against plain searches; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from chainsift.llm import prefix_trie, repair, reply_trees

TURNS = "conv_id long, turn long, role string, text string, extra string"


def _families(rng: random.Random) -> dict[int, list[tuple[str, str]]]:
    convs: dict[int, list[tuple[str, str]]] = {}
    for key in range(60):
        start = rng.choice(list(convs.values()))[: rng.randrange(9)] if convs and rng.random() < 0.8 else []
        convs[key] = start + [(rng.choice("ua"), rng.choice(["x", "yy", "é", ""])) for _ in range(rng.randrange(5))]
    return convs


def _plain_trie(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    nodes: dict[tuple, list[int]] = {}
    for key, turns in convs.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(key)
    rows = set()
    for node, members in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = sum(not any(m[: len(n)] == n and len(m) > len(n) for m in nodes) for n in below)
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(k) for k in sorted(members) if len(convs[k]) == len(node))
        parent = min(nodes[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(members), len(node), parent, len(members), len(children), leaves, saved, digest))
    return rows


@pytest.mark.parametrize("size", [3, 200_000])
def test_trie_equals_a_plain_count(spark, monkeypatch, size):
    monkeypatch.setattr(prefix_trie, "TRIE_TURNS", size)
    convs = _families(random.Random(size))
    rows = [(key, i, role, text or None, "x") for key, turns in convs.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    every = spark.createDataFrame([(key,) for key in convs], "conv_id long")
    found = [tuple(r) for r in prefix_trie.prefix_trie(turns, every).collect()]
    assert len(found) == len(set(found)) and set(found) == _plain_trie(convs)


def test_handles_find_where_conversations_leave():
    rng = random.Random(2)
    for _ in range(300):
        trie, seen = prefix_trie.Trie(), {}
        for key in range(rng.randrange(1, 20)):
            turns = "".join(rng.choice("ab") for _ in range(rng.randrange(12)))
            path = [prefix_trie.ROOT, *[turns[: i + 1].encode() for i in range(len(turns))]]
            trie.insert(key, path, [0] + [1] * len(turns))
            for prefix in path:
                seen[prefix] = seen.get(prefix, 0) + 1
        assert {row[0]: row[4] for row in trie.expand()} == seen


def test_empty_and_odd_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(none).count() == 0
    assert repair.repair_conversations(none).count() == 0
    rows = [(1, None, None, None, None), (1, None, None, None, None), (None, 1, "user", "Lost.", "x")]
    odd = spark.createDataFrame(rows, TURNS)
    assert {(r["depth"], r["n_convs"]) for r in prefix_trie.prefix_trie(odd).collect()} == {(0, 1), (1, 1), (2, 1)}
    row = repair.repair_conversations(odd.where("conv_id = 1")).first()
    assert (row["gaps"], row["blank"], row["illegal"], row["cost"], row["audit"], row["turns"]) == (0, 2, 1, 6, "DD", [])


def _plain_repair(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """All edits by rising cost, then by their letters."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if (at, roles) in seen or len(roles) > len(rows) + 3:
            continue
        seen.add((at, roles))
        for role in "ua":
            heapq.heappush(heap, (cost + 2, edits + "I", at, roles + role))
        if at < len(rows):
            role, fault = rows[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                heapq.heappush(heap, (cost + more, edits + "K", at + 1, roles + (role[:1] or " ")))
                for new in "ua":
                    heapq.heappush(heap, (cost + 2 + more, edits + "R", at + 1, roles + new))


def test_repair_is_the_cheapest():
    rng = random.Random(3)
    for _ in range(1500):
        roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
        rows = [(rng.choice(roles), rng.choice(["", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(6))]
        assert repair.cheapest_edits(rows) == _plain_repair(rows)


def test_long_conversations_are_repaired(spark):
    rows = [(7, 2 * i, ("user", "assistant")[i % 2], f"Turn {i}." if i % 9 else "cut", "x") for i in range(3000)]
    row = repair.repair_conversations(spark.createDataFrame(rows, TURNS)).first()
    repaired = [t["role"] for t in row["turns"]]
    assert row["gaps"] == 2999 and repaired == ["user", "assistant"] * (len(repaired) // 2)


def test_faults_and_repaired_turns(spark):
    rows = [(1, 3, "assistant", "Fine. ", ""), (1, 1, "user", "Hello", ""), (1, 1, "user", "Hello", ""), (1, None, "system", "Be kind!", "")]
    found = repair.repair_conversations(spark.createDataFrame(rows, TURNS))
    row = found.withColumn("digest", repair.repaired_digest()).first()
    assert [row[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [1, 0, 1, 1, 1, 4, "KKDK"]
    assert row["digest"] == hashlib.sha256(b"system:Be kind!\nuser:Hello\nassistant:Fine. ").hexdigest()


def test_formatted_conversations_read_back_as_they_were(spark):
    control = "<|end|> <\\\\|turn|> </s>[INST] ok [/INST]"
    convs = {1: [("user", control), ("assistant", control)], 2: [("assistant", ""), ("", "x"), ("assistant", "é <|")]}
    convs[3] = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(1000)]
    rows = [(key, i, role or None, text or None, "x") for key, turns in convs.items() for i, (role, text) in enumerate(turns)]
    formatted = reply_trees.format_branches(reply_trees.replies_in_order(spark.createDataFrame(rows, TURNS)))
    found = {r["tree_id"]: r for r in reply_trees.read_back(formatted).collect()}
    texts = {r["tree_id"]: r["conversation"] for r in formatted.collect()}
    assert set(found) == set(convs)
    for key, turns in convs.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        every = "".join(f"{role}\n{text}\n" for role, text in turns)
        row = found[key]
        assert (row["n_turns"], row["loss_chars"], row["formatted_chars"]) == (len(turns), len(learned), len(texts[key]))
        assert row["turns_sha256"] == hashlib.sha256(every.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_no_messages(spark):
    none = reply_trees.replies_in_order(spark.createDataFrame([], TURNS))
    assert reply_trees.read_back(reply_trees.format_branches(none)).count() == 0
