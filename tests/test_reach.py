"""Distance to listed addresses against a plain breadth-first search; graphs and addresses are made up."""

from __future__ import annotations

import random

import pytest

from chainsift.operators.reach import risk_distance

TX = "chain string, from_address string, to_address string"
LIST = "chain string, address string"


def _search(rows: list[tuple], listed: set[tuple]) -> dict[tuple, int | None]:
    links: dict[tuple, set[tuple]] = {}
    for chain, a, b in rows:
        for x, y in ((a, b), (b, a)):
            if x is not None:
                links.setdefault((chain, x), set())
                if y is not None:
                    links[chain, x].add((chain, y))
    hops: dict[tuple, int | None] = dict.fromkeys(links)
    level = [n for n in links if n in listed]
    step = 0
    while level:
        hops.update(dict.fromkeys(level, step))
        level = list({m for n in level for m in links[n] if hops[m] is None})
        step += 1
    return hops


def _found(spark, rows, listed):
    got = risk_distance(spark.createDataFrame(rows, TX), spark.createDataFrame(list(listed), LIST)).collect()
    assert len({(r["chain"], r["address"]) for r in got}) == len(got)
    return {(r["chain"], r["address"]): r["hops"] for r in got}


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_plain_search(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice("ab"), f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(70)]
    rows += [("a", "n1", None), (*rows[0],), ("a", "self", "self"), ("a", None, "n2"), ("b", "0", "n3")]
    listed = {("a", "n1"), ("a", "n2"), ("b", "n3"), ("b", "absent"), ("a", None)}
    assert _found(spark, rows, listed) == _search(rows, listed)


def test_long_paths_have_no_limit(spark):
    rows = [("a", f"p{i}", f"p{i + 1}") for i in range(20)]
    assert _found(spark, rows, {("a", "p0")}) == {("a", f"p{i}"): i for i in range(21)}


def test_nothing_listed_and_no_transactions(spark):
    assert _found(spark, [("a", "x", "y")], set()) == {("a", "x"): None, ("a", "y"): None}
    assert _found(spark, [], {("a", "x")}) == {}
