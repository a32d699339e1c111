"""Sources: JSON document dumps, transaction CSV exports and partitioned JDBC reads."""

from __future__ import annotations

import json

from chainsift import schemas
from chainsift.operators import extract, features, screen
from chainsift.sources import tables


def test_documents_keep_nested_values_as_json_text(spark, tmp_path):
    # Made-up wallet documents: one with nested values, one missing most fields.
    docs = [
        {"_id": "0x1_0xa", "chainId": "0x1", "address": "0xa", "balanceInUSD": 2.5,
         "dailyAllTransactions": {"1700000000": 3}, "balanceChangeLogs": {"1700000000": 1.5},
         "tokens": [{"address": "0xt", "amount": 1}]},
        {"_id": "0x38_0xb", "chainId": "0x38", "address": "0xb"},
    ]
    path = tmp_path / "wallets.json"
    path.write_text("\n".join(json.dumps(d) for d in docs))
    df = tables.read_documents(spark, str(path), schemas.WALLETS)
    out = extract.extract_wallets(df).collect()
    assert len(out) == 1
    assert json.loads(out[0]["dailyAllTransactions"]) == {"1700000000": 3}
    assert json.loads(out[0]["tokens"]) == [{"address": "0xt", "amount": 1}]


def test_transaction_csv_export(spark, tmp_path):
    # A made-up export without a chain column.
    path = tmp_path / "tx.csv"
    path.write_text("_id,from_address,to_address,value,block_timestamp\n1,0xa,0xb,10,100\n2,0xa,,5,\n")
    tx = tables.read_transactions_csv(spark, str(path), chain="arbitrum")
    f = features.address_features(tx).toPandas().set_index("user_address", drop=False)
    assert f.loc["0xa", "user_out_degree"] == 2 and f.loc["0xa", "balance"] == 5.0
    assert set(f.chain) == {"arbitrum"}


def test_partitioned_jdbc_read(spark):
    # An in-memory Derby database inside the Spark JVM (no server).
    url = "jdbc:derby:memory:chainsift_test;create=true"
    rows = [(i, f"0x{i:04x}", f"0xc{i % 3}") for i in range(100)]
    df = spark.createDataFrame(rows, "log_index long, transaction_hash string, contract_address string")
    df.write.jdbc(url, "TOKEN_TRANSFER", mode="overwrite", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    back = tables.read_jdbc_table(
        spark, url, "TOKEN_TRANSFER", "log_index", 10, 60, 4,
        {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
    )
    assert back.rdd.getNumPartitions() == 4
    assert back.count() == 100  # rows outside the bounds are still read


def test_match_watchlist_flag_and_semi(spark):
    rows = spark.createDataFrame(
        [("fantom", "0xA"), ("fantom", "0xa"), ("polygon", "0xA"), ("fantom", None)],
        "chain string, address string",
    )
    wl = spark.createDataFrame([("fantom", "0xA")], "chain string, address string")
    assert screen.match_watchlist(rows, wl).count() == 1
    assert screen.match_watchlist(rows, wl, lowercase=True).count() == 2
    flagged = screen.match_watchlist(rows, wl, flag="listed").toPandas()
    assert len(flagged) == 4 and flagged.listed.sum() == 1


def test_risk_list_files_and_appended_csv(spark, tmp_path):
    from chainsift.sources import sinks

    # Made-up list files: a header, then one address per line.
    (tmp_path / "fantom.csv").write_text("user_address\n0xA\n0xA\n0xB\n")
    (tmp_path / "polygon.csv").write_text("user_address,user_in_degree\n0xC,3\n")
    lists = tables.read_risk_list_files(
        spark, {"fantom": str(tmp_path / "fantom.csv"), "polygon": str(tmp_path / "polygon.csv")}
    )
    assert sorted(map(tuple, lists.collect())) == [("fantom", "0xA"), ("fantom", "0xB"), ("polygon", "0xC")]

    out = str(tmp_path / "appended")
    rows = spark.createDataFrame([("1", "x")], "_id string, name string")
    sinks.append_csv(rows, out, ["_id", "name", "absent"])
    sinks.append_csv(rows, out, ["_id", "name", "absent"])
    import os

    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    data = []
    for p in parts:
        lines = (tmp_path / "appended" / p).read_text().splitlines()
        if lines:
            assert lines[0] == "_id,name,absent"  # one header per file
            assert "_id,name,absent" not in lines[1:]
            data += lines[1:]
    assert data == ["1,x,", "1,x,"]
