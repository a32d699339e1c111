"""Hand-overs between jobs by files, list changes, daily activity, and edge cases of the shared expressions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from chainsift import schemas
from chainsift.functions.columns import amount, is_address, warning_message
from chainsift.operators import activity, detect, forest, screen
from chainsift.plans import jobs
from chainsift.sources import sinks
from chainsift.sources.tables import read_transactions_csv


def test_trailing_newline_is_no_amount_or_address(spark):
    df = spark.createDataFrame([("12\n", "0x" + "a" * 40 + "\n"), ("12", "0x" + "a" * 40)], "v string, a string")
    assert [tuple(r) for r in df.select(amount("v"), is_address("a")).collect()] == [(None, False), (12.0, True)]


def test_csv_times_may_carry_a_decimal_part(spark, tmp_path):
    (tmp_path / "t.csv").write_text("value,block_timestamp,_id\n7,1696896000.0,x\n")
    row = read_transactions_csv(spark, str(tmp_path), "137").first()
    assert (row["block_timestamp"], row["value"], row["chain"]) == (1696896000, "7", "137")


def test_empty_outlier_files_keep_columns_and_text_chains(spark, tmp_path):
    rows = spark.createDataFrame([("137", "a")], "chain string, user_address string")
    for name in schemas.COUNT_FEATURES:
        rows = rows.withColumn(name, F.lit(1).cast("long"))
    for name in schemas.REAL_FEATURES:
        rows = rows.withColumn(name, F.lit(1.0))
    for keep, expected in ((True, ["137"]), (False, [])):
        path = str(tmp_path / str(keep))
        sinks.write_csv(rows.where(F.lit(keep)), path, partition_by=["chain"])
        back = sinks.read_csv(spark, path, schemas.CHAIN_FEATURE_FILES)
        assert [r["chain"] for r in back.select("chain", *schemas.FEATURES).collect()] == expected


def test_a_chain_without_outliers_gets_an_empty_list(spark, tmp_path):
    def labelled(label):
        rows = spark.createDataFrame([("fantom", "a", label), ("polygon", "b", -1)], "chain string, user_address string, label int")
        return rows.select("*", *[F.lit(0).alias(name) for name in schemas.FEATURES])

    for label, lines in ((-1, ["user_address", "a"]), (1, ["user_address"])):
        files = jobs.publish_watchlists(labelled(label), str(tmp_path))
        assert (tmp_path / "outliers_fantom.csv").read_text().split() == lines
        assert set(files) == {"fantom", "polygon"}


def test_watchlist_changes(spark):
    lines = [
        (1, "2024-01-01", "outliers_fantom.csv", "user_address"),
        (2, "2024-01-01", "outliers_fantom.csv", "a"),
        (3, "2024-01-01", "outliers_fantom.csv", "b"),
        (4, "2024-01-02", "outliers_fantom.csv", "user_address"),
        (5, "2024-01-03", "outliers_fantom.csv", "user_address"),
        (6, "2024-01-03", "outliers_fantom.csv", "b"),
        (7, "2024-01-03", "outliers_fantom.csv", "b"),
        (8, "2024-01-03", "other.csv", "c"),
    ]
    runs = spark.createDataFrame(lines, "line_id long, run_at string, list_file string, address string")
    found = screen.watchlist_changes(runs.withColumn("run_at", F.to_timestamp("run_at")))
    got = {(str(r["run_at"])[:10], r["address"], r["change"]) for r in found.collect()}
    assert got == {("2024-01-02", "a", "left"), ("2024-01-02", "b", "left"), ("2024-01-03", "b", "entered")}


def test_daily_wallet_activity(spark):
    rows = [("w", "0x1", "a", '{"86400": 2, "x": 1}', None, '{"86400": 0, "172800": 1.5}'), ("v", "0x1", "b", "[]", None, None)]
    names = "_id string, chainId string, address string, dailyAllTransactions string, dailyNumberOfTransactions string, dailyTransactionAmounts string"
    got = activity.daily_wallet_activity(spark.createDataFrame(rows, names)).orderBy("day").collect()
    assert [tuple(r)[1:2] + tuple(r)[4:] for r in got] == [(86400, 2.0, None, 0.0), (172800, None, None, 1.5)]


def test_large_forests_are_applied_in_rounds(spark, monkeypatch):
    rng = np.random.default_rng(1)
    rows = [(f"g{i % 20}", f"a{i}", float(x)) for i, x in enumerate(rng.normal(size=200))]
    df = spark.createDataFrame(rows, "chain string, user_address string, x double")
    model = forest.fit_isolation_forest(df, ["x"], trees=5, sample_size=8).cache()
    whole = {r["user_address"]: r["score"] for r in forest.isolation_scores(df, model, ["x"]).collect()}
    monkeypatch.setattr(forest, "MAX_MODEL_NODES", model.count() // 2)
    assert {r["user_address"]: r["score"] for r in forest.isolation_scores(df, model, ["x"]).collect()} == whole


def test_quantile_widens_a_bracket_that_misses(spark, monkeypatch):
    df = spark.range(1000).select(F.lit("c").alias("chain"), F.col("id").cast("double").alias("v"))
    bracket, widths = detect._bracket, []

    def missing_once(frame, value, q, by, accuracy, width):
        widths.append(width)
        found = bracket(frame, value, q, by, accuracy, width)
        return found.withColumn("hi", F.col("lo") - 1) if len(widths) == 1 else found

    monkeypatch.setattr(detect, "_bracket", missing_once)
    assert detect.interpolated_quantile(df, "v", 0.99).first()["quantile"] == np.quantile(np.arange(1000), 0.99)
    assert widths == [2.0, 8.0]


def test_marks_inside_values_are_not_filled(spark):
    df = spark.createDataFrame([("inbound", "{chain}", "{address}")], "d string, a string, c string")
    text = df.select(warning_message("d", "a", "c", inbound="{address} on {chain}, {address}")).first()[0]
    assert text == "{chain} on {address}, {chain}"


def test_nested_values_survive_as_json(spark, tmp_path):
    nested = "s struct<a: long, b: string>, l array<long>, m map<string, double>, t string"
    df = spark.createDataFrame([((1, 'x "y", z'), [1, None], {"k": 1.5}, "line\nbreak"), (None, None, None, "")], nested)
    sinks.write_csv(df, str(tmp_path / "nested"))
    text = sinks.read_csv(spark, str(tmp_path / "nested"), sinks.encode_nested(df).schema)
    back = text.select(F.from_json("s", "a long, b string").alias("s"), F.from_json("l", "array<long>").alias("l"), F.from_json("m", "map<string, double>").alias("m"), "t")
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
