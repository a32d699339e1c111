"""Screening, extracts, CSV round trips and transaction quality."""

from __future__ import annotations

import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chainsift import schemas
from chainsift.operators import extract, quality, screen
from chainsift.sources import sinks
from chainsift.sources.tables import read_source


def _rows(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def test_watchlist_drops_each_files_header_and_empty_lines(spark):
    rows = [
        (0, "outliers_fantom.csv", "user_address"),
        (1, "outliers_fantom.csv", "0xA"),
        (2, "outliers_fantom.csv", ""),
        (3, "outliers_fantom.csv", "0xA"),
        (4, "outliers_fantom.csv", " 0xa"),
        (5, "other.csv", "0xB"),
        (6, "outliers_polygon.csv", "0xC"),  # first line of this file: its header
        (7, "outliers_polygon.csv", "0xD"),
    ]
    got = screen.build_watchlist(_rows(spark, schemas.WATCHLIST_ROWS, rows)).toPandas()
    assert sorted(map(tuple, got.values.tolist())) == [
        ("fantom", " 0xa"), ("fantom", "0xA"), ("polygon", "0xD")
    ]


def test_screen_requests_routing_and_messages(spark):
    # Made-up requests and addresses for the test.
    watch = spark.createDataFrame(
        [("ethereum", "0xE"), ("fantom", "0xF")], "chain string, address string"
    )
    reqs = spark.createDataFrame(
        [
            (1, None, "recive", "fantom", "0xF"),
            (2, None, "send", "bsc", "0xE"),
            (3, None, "receive", "Polygon", "0xE"),
            (4, None, "RECIVE", "fantom", "0xF"),
            (5, None, None, "fantom", "0xF"),
            (6, None, "send", None, None),
            (7, None, "send", "fantom", "0xE"),
            (8, None, "", "", ""),
        ],
        schemas.SCREENING_REQUESTS,
    )
    got = screen.screen_requests(reqs, watch).toPandas().set_index("request_id")
    assert got.loc[1, "chain"] == "fantom" and got.loc[1, "direction"] == "inbound"
    assert got.loc[1, "message"] == (
        "Warning!!! The user address 0xF send transaction in fantom space to you is at risk ."
    )
    # An unknown space is screened against the ethereum list but named as given.
    assert got.loc[2, "chain"] == "ethereum" and bool(got.loc[2, "is_risky"])
    assert got.loc[2, "message"] == (
        "Warning!!! The user address 0xE you send transaction in bsc space to is at risk."
    )
    assert got.loc[3, "direction"] == "inbound" and got.loc[3, "chain"] == "ethereum"
    assert got.loc[4, "direction"] == "outbound"
    assert got.loc[5, "error"] == "missing field: transaction" and pd.isna(got.loc[5, "is_risky"])
    assert got.loc[6, "error"] == "missing field: space"
    assert not bool(got.loc[7, "is_risky"]) and got.loc[7, "message"] is None
    assert got.loc[8, "error"] is None and got.loc[8, "chain"] == "ethereum"


def _tx(spark, rows):
    names = [f.name for f in schemas.TRANSACTIONS.fields]
    out = []
    for r in rows:
        rec = dict.fromkeys(names)
        rec.update(r)
        out.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(out, schemas.TRANSACTIONS)


def test_screen_transactions_one_alert_per_key(spark):
    # Made-up wallets, list entries and transactions for the test.
    tx = _tx(spark, [
        dict(_id="1", hash="h1", chain="fantom", from_address="0xM", to_address="0xBAD", value="5"),
        dict(_id="1", hash="h1", chain="fantom", from_address="0xM", to_address="0xBAD", value="5"),
        dict(_id="2", hash="h1", chain="fantom", from_address="0xM", to_address="0xBAD", value="5"),
        dict(_id="3", hash="h2", chain="polygon", from_address="0xM", to_address="0xBAD", value="5"),
        dict(_id="4", hash="h3", chain="fantom", from_address="0xBAD", to_address="0xm", value="5"),
        dict(_id="5", hash="h4", chain="fantom", from_address="0xM", to_address=None, value="5"),
    ])
    monitored = spark.createDataFrame(
        [("0xM", 10), ("0xM", 10), ("0xM", 11), ("0xm", None)], schemas.MONITORED_WALLETS
    )
    watch = spark.createDataFrame([("fantom", "0xBAD")], "chain string, address string")
    got = screen.screen_transactions(tx, monitored, watch).toPandas()
    assert sorted(zip(got.hash, got.direction, got.recipient_id)) == [
        ("h1", "outbound", 10), ("h1", "outbound", 11)
    ]
    low = screen.screen_transactions(tx, monitored, watch, lowercase=True).toPandas()
    # Lower-casing finds the inbound leg to 0xm as well; every exact alert stays.
    assert len(low) >= len(got)
    # 0xM's recipients also own 0xm once lower-cased; 0xm's own row has no recipient.
    assert sorted(low[low.hash == "h3"].recipient_id) == [10, 11]
    ids = screen.with_alert_id(screen.screen_transactions(tx, monitored, watch)).toPandas()
    again = screen.with_alert_id(screen.screen_transactions(tx.union(tx), monitored, watch)).toPandas()
    assert sorted(ids.alert_id) == sorted(again.alert_id)
    assert ids.alert_id.is_unique


def test_csv_round_trip_keeps_values(spark, tmp_path):
    # Made-up nested values with separators, quotes, newlines and blanks.
    rows = [
        ("a", '{"x": "1,2", "y": "say \\"hi\\""}', 1.5),
        ("b", "line1\nline2", None),
        ("c", "", 2.25),
        ("d", None, 1e300),
        ("e", " padded ", 0.1),
    ]
    df = spark.createDataFrame(rows, "k string, doc string, v double")
    path = str(tmp_path / "out")
    sinks.write_csv(df, path)
    back = sinks.read_csv(spark, path, df.schema).toPandas().sort_values("k")
    exp = pd.DataFrame(rows, columns=["k", "doc", "v"])
    assert back.doc.tolist() == exp.doc.tolist()
    assert back.v.fillna(-1).tolist() == exp.v.fillna(-1).tolist()
    # One header line per part file.
    for name in os.listdir(path):
        if name.startswith("part-"):
            with open(os.path.join(path, name)) as fh:
                assert fh.readline().strip() == "k,doc,v"


def test_publish_single_csv_replaces_file(spark, tmp_path):
    target = str(tmp_path / "list.csv")
    df = spark.createDataFrame([("0x1",), ("0x2",)], "user_address string")
    sinks.publish_single_csv(df, target)
    sinks.publish_single_csv(df.limit(1), target)
    with open(target) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "user_address" and len(lines) == 2
    assert [n for n in os.listdir(tmp_path) if n.startswith("._staging")] == []


def test_field_presence_counts_explicit_null_as_present(spark):
    # Made-up documents for the test.
    docs = spark.createDataFrame(
        [("1", '{"a": 1, "b": null}'), ("2", '{"a": 1}'), ("3", '{"b": 2, "a": []}'), ("4", "not json")],
        "id string, doc string",
    )
    got = extract.field_presence(docs, ["a", "b"]).select("id").toPandas()
    assert sorted(got.id) == ["1", "3"]


def test_extract_wallets_filters_and_orders(spark, sf001):
    wallets = read_source(spark, sf001, "wallets")
    got = extract.extract_wallets(wallets)
    assert got.columns == extract.WALLET_COLUMNS
    pdf = pd.read_parquet(os.path.join(sf001, "wallets.parquet"))
    exp = pdf[pdf.dailyAllTransactions.notna() & pdf.balanceChangeLogs.notna() & pdf.chainId.isin(extract.CHAIN_IDS)]
    assert got.count() == len(exp)
    capped = extract.extract_wallets(wallets, limit=3).toPandas()
    assert capped._id.tolist() == sorted(exp._id)[:3]


@pytest.mark.parametrize("n", [1, 7, 40, 200, 1000])
def test_capped_rows_are_cut_before_the_sort(spark, n):
    rng = random.Random(n)
    ids = [None, "", "é", "日本", *["same"] * 60, *(f"65{rng.randrange(16**6):06x}" for _ in range(400))]
    rows = spark.createDataFrame([(i,) for i in ids], "_id string")
    first = sorted((i for i in ids if i is not None), key=str.encode)
    assert [r[0] for r in extract.cap(rows, n).collect()] == [None, *first][:n]
    bound = extract.nth_bound(rows, "_id", n)
    below = sum(i <= bound for i in first)
    assert min(n, len(first)) <= below <= 2 * n + 60
    assert extract.cap(rows.where("_id is null"), n).count() == 1


def test_quarantine_reasons(spark):
    tx = _tx(spark, [
        dict(_id="1", from_address="0x" + "a" * 40, value="10", block_timestamp=5),
        dict(_id="2", from_address="0x" + "A" * 40, value="1.5e+18", block_timestamp=None),
        dict(_id="3", from_address="0xabc", value="", block_timestamp=5),
        dict(_id="3", from_address="0xabc", value="", block_timestamp=5),
    ])
    clean, bad = quality.split_quarantine(tx)
    assert clean.count() + bad.count() == 4
    report = {r["_id"]: r["reasons"] for r in quality.quarantine_report(bad).collect()}
    assert report == {"2": ["bad_value", "missing_timestamp"], "3": ["bad_sender", "bad_value"]}


def test_canonical_merge_is_idempotent(spark, odd_dir):
    tx = read_source(spark, odd_dir, "transactions")
    state = quality.document_counts(tx)
    again = quality.merge_document_counts(state, quality.document_counts(tx))
    subset = quality.merge_document_counts(again, quality.document_counts(tx.where(F.col("chain") == "fantom")))
    a = quality.canonical_from_counts(state).toPandas().sort_values(["chain", "hash"]).reset_index(drop=True)
    b = quality.canonical_from_counts(subset).toPandas().sort_values(["chain", "hash"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)
    assert a.copies.sum() == tx.count()
