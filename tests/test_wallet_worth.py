"""Daily worth of wallets on change logs made up for the test, odd ones included."""

from __future__ import annotations

from chainsift.operators.activity import wallet_worth_by_day
from chainsift.sources.tables import read_source

DAY = 86_400


def test_history_has_no_gaps_and_odd_entries_do_not_count(spark):
    rows = [
        ("a", '{"10": 1, "20": 2.5, "259200": 0}', '{"86400": 7, "x": 9, "12345678901": 9, "90000": "8"}', None),
        ("b", "[1, 2]", "{'5': 1}", '{"5": -1e2, "6": null, "7": true, "8": [3], "9": {"n": 1}}'),
        ("c", None, "{}", "no object"),
    ]
    wallets = spark.createDataFrame(
        [(i, "0x1", i.upper(), *logs, "more") for i, *logs in rows],
        "_id string, chainId string, address string, balanceChangeLogs string, depositChangeLogs string,"
        " borrowChangeLogs string, time string",
    )
    found = wallet_worth_by_day(wallets)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", 0, "0x1", "A", 2.5, None, None),
        ("a", DAY, "0x1", "A", 2.5, 7.0, None),
        ("a", 2 * DAY, "0x1", "A", 2.5, 7.0, None),
        ("a", 3 * DAY, "0x1", "A", 0.0, 7.0, None),
        ("b", 0, "0x1", "B", None, None, -100.0),
    ]
    assert wallet_worth_by_day(wallets.limit(0)).count() == 0


def test_entries_are_dealt_once(spark, sf0001):
    worth = wallet_worth_by_day(read_source(spark, sf0001, "wallets"))
    assert worth._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
