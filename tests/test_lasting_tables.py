"""Tables that runs keep adding to; all rows are made up."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from chainsift.operators import features, quality
from chainsift.plans import jobs
from chainsift.sources.tables import read_source


def _rows(df):
    return sorted(map(str, df.collect()))


def test_merging_again_changes_nothing(spark, odd_dir, tmp_path):
    tx, path = read_source(spark, odd_dir, "transactions"), str(tmp_path / "merged")
    part = F.pmod(F.xxhash64("_id"), F.lit(3))  # copies of a document come together
    for i in (2, 0, 1):
        jobs.merge_transactions(tx.where(part == i), path, buckets=4)
    whole = quality.canonical_transactions(tx)
    merged = jobs.read_merged_transactions(spark, path)
    assert _rows(merged) == _rows(whole.select(*merged.columns))
    files = {str(f): f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    one = tx.where("chain = 'polygon'").limit(1)
    jobs.merge_transactions(one, path, buckets=4)
    merged = jobs.read_merged_transactions(spark, path)
    assert _rows(merged) == _rows(whole.select(*merged.columns))
    replaced = {f for f in files if not os.path.exists(f)}
    assert {f.split("merged/")[1].split("/")[1] for f in replaced} == {"chain=polygon"}
    assert len({f.split("bucket=")[1].split("/")[0] for f in replaced}) == 1


def test_recent_counterparties_are_close(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(50), rng.randrange(3000 if i % 2 else 5)) for i in range(20_000)]
    tx = [("x", f"t{i}", "hub", f"a{to}", 86_400 * (19_000 + day) + 7) for i, (day, to) in enumerate(rows)]
    tx += [("x", "t", "new", None, 0), ("x", "t", "late", "a1", None)]
    df = spark.createDataFrame(tx, "chain string, _id string, from_address string, to_address string, block_timestamp long")
    df = df.select("*", F.lit("1").alias("value"))
    found = features.recent_counterparties(features.daily_counterparties(df), 30).collect()
    hub = {r["day"].toordinal() - 719163 - 19_000: r["counterparties_est"] for r in found if r["user_address"] == "hub"}
    assert len(hub) == 50
    for day, estimate in hub.items():
        exact = len({to for d, to in rows if day - 29 <= d <= day})
        assert abs(estimate - exact) <= 0.08 * exact
    assert {(r["direction"], r["counterparties_est"]) for r in found if r["user_address"] == "new"} == {("out", 0)}
    assert not [r for r in found if r["user_address"] == "late"]
