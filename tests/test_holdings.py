"""Token holdings against Python's whole numbers, and backfilled risk lists."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from chainsift.operators.holdings import token_holdings
from chainsift.plans import catalog, jobs
from chainsift.sources.tables import read_source


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_holdings_are_exact(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    transfers, tokens = read_source(spark, base, "token_transfers"), read_source(spark, base, "tokens")
    held, seen = defaultdict(int), set()
    for r in transfers.collect():
        if (r["transaction_hash"], r["log_index"]) not in seen and r["value"] and r["value"].isascii() and r["value"].isdigit():
            seen.add((r["transaction_hash"], r["log_index"]))
            for address, sign in ((r["to_address"], 1), (r["from_address"], -1)):
                if address is not None:
                    held[r["chain"], r["contract_address"], address] += sign * int(r["value"])
    prices = {}
    for t in sorted(tokens.collect(), key=lambda t: t["_id"], reverse=True):
        prices[t["address"]] = t["price"], t["decimals"]
    found = {tuple(r)[:3]: (r["amount"], r["value_usd"]) for r in token_holdings(transfers, tokens).collect()}
    assert {k: v[0] for k, v in found.items()} == {k: str(v) for k, v in held.items()}
    for (_, contract, _), (amount, worth) in found.items():
        price, decimals = prices.get(contract, (None, None))
        assert worth == (None if price is None else pytest.approx(int(amount) / 10**decimals * price))


def test_backfilled_lists(spark, sf0001, tmp_path):
    tx = read_source(spark, sf0001, "transactions").where("item_timestamp < '2023-12'")
    rows = {(str(r["run_at"]), r["chain"], r["address"]) for r in jobs.backfill_risk_lists(tx, str(tmp_path)).collect()}
    runs = sorted(os.listdir(tmp_path))
    assert runs == ["2023-10-01", "2023-11-01", "2023-12-01"]
    assert {r[0] for r in rows} <= {f"{run} 00:00:00" for run in runs}
    last = jobs.publish_watchlists(catalog.detection.forest_labels(catalog.features.address_features(tx).cache()), str(tmp_path / "all"))
    for chain, file in last.items():
        with open(file) as lines:
            assert sorted(lines)[:-1] == sorted(f"{a}\n" for run, c, a in rows if c == chain and run.startswith("2023-12"))


def test_backfill_reads_each_transaction_once_for_all_runs(spark, tmp_path, monkeypatch):
    from chainsift.operators import features

    rows = [("fantom", "1", "a", "b", "5", 10, "2023-09-25T00:00:00Z"), ("fantom", "2", "b", None, "7", 20, "2023-10-01T00:00:00Z")]
    names = ["chain", "_id", "from_address", "to_address", "value", "block_timestamp", "item_timestamp"]
    tx = spark.createDataFrame(rows, names)
    reads, legs = [], features.transaction_legs
    monkeypatch.setattr(features, "transaction_legs", lambda *args: reads.append(1) or legs(*args))
    # What is read does not depend on the labels.
    monkeypatch.setattr(jobs.detection, "forest_labels", lambda rows: rows.selectExpr("chain", "user_address", "1 AS label"))
    jobs.backfill_risk_lists(tx, str(tmp_path))
    assert len(os.listdir(tmp_path)) == 2 and len(reads) == 1
