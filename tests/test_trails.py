"""Money trails and feature drift against plain Python; all rows are made up."""

from __future__ import annotations

import random

import pytest

from chainsift.operators import detect
from chainsift.operators.trails import trace_listed_funds

TX = (
    "chain string, from_address string, to_address string, value string, receipt_status int, "
    "block_number long, transaction_index long, hash string"
)


def _follow(rows: list[tuple], listed: set[tuple]) -> dict[tuple, tuple]:
    """All transfers in order; those of one place happen at once."""
    moves = [r for r in rows if r[2] is not None and r[3] not in ("0", "", "-1") and r[4] != 0]
    first: dict[tuple, tuple] = {}
    for place in sorted({(r[5], r[6]) for r in moves}):
        new: dict[tuple, tuple] = {}
        for chain, sender, to, _, _, block, index, key in moves:
            if (block, index) == place and ((chain, sender) in listed or (chain, sender) in first):
                arrival = (block, index, key, sender)
                if (chain, to) not in listed and (chain, to) not in first:
                    new[chain, to] = min(arrival, new.get((chain, to), arrival))
        first |= new
    return first


@pytest.mark.parametrize("seed", [1, 2])
def test_trails_equal_a_replay(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(150):
        ends = f"n{rng.randrange(40)}", rng.choice([None, *[f"n{rng.randrange(40)}"] * 15])
        value, status = rng.choice(["5", "5", "1e3", "0", "", "-1"]), rng.choice([1, 1, None, 0])
        rows.append((rng.choice("ab"), *ends, value, status, rng.randrange(40), rng.randrange(2), f"h{i}"))
    rows += [rows[0], ("a", "n1", "n2", "1", 1, 3, 0, "h"), ("a", "n1", "n3", "1", 1, 3, 0, "g")]
    listed = {("a", "n1"), ("b", "n2"), ("b", "gone")}
    found = trace_listed_funds(spark.createDataFrame(rows, TX), spark.createDataFrame(list(listed), "chain string, address string"))
    assert {(r[0], r[1]): tuple(r)[2:] for r in found.collect()} == _follow(rows, listed)


def test_no_trails(spark):
    nobody = spark.createDataFrame([], "chain string, address string")
    assert trace_listed_funds(spark.createDataFrame([], TX), nobody).count() == 0


def test_drift_is_the_largest_difference_of_shares(spark):
    rng = random.Random(3)
    old = [("x", float(rng.randrange(50)), 1.0) for _ in range(200)] + [("gone", 1.0, 1.0)]
    new = [("x", rng.gauss(20, 9), 1.0 + 1e-13) for _ in range(300)] + [("y", 1.0, 2.0)]
    schema = "chain string, a double, b double"
    rows = detect.feature_drift(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["a", "b"]).collect()
    found = {(r["chain"], r["feature"]): (r["num_fitted"], r["num_current"], r["drift"]) for r in rows}
    a, b = ([r[1] for r in rows if r[0] == "x"] for rows in (old, new))
    far = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in a + b)
    assert found.pop(("x", "a")) == (200, 300, pytest.approx(far))
    assert found == {("x", "b"): (200, 300, 0.0), ("y", "a"): (0, 1, None), ("y", "b"): (0, 1, None)}
