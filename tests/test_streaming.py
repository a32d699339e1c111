"""Incremental and streaming maintenance equal the batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from chainsift import schemas
from chainsift.operators import screen
from chainsift.operators.features import address_features
from chainsift.sources.tables import read_source
from chainsift.streaming import jobs

from helpers import assert_same_rows


def _land(df, landing, parts):
    """Write ``parts`` slices of df (by ingestion time) as separate arriving files."""
    bounds = df.approxQuantile("block_number", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col("block_number") > lo)
        if hi is not None:
            part = part.where(F.col("block_number") <= hi)
        part.coalesce(1).write.mode("append").parquet(landing)


def test_two_batch_merge_equals_batch(spark, odd_dir, tmp_path):
    tx = read_source(spark, odd_dir, "transactions")
    early = F.col("item_timestamp") < "2023-12-01T00:00:00Z"
    legs, table = str(tmp_path / "state"), str(tmp_path / "features")
    jobs.update_features(tx.where(early), 0, legs, table)
    first = jobs.read_features(spark, table).toPandas()
    jobs.update_features(tx.where(~early), 1, legs, table)
    # A replayed batch overwrites its own folders and changes nothing.
    jobs.update_features(tx.where(~early), 1, legs, table)
    got = jobs.read_features(spark, table).toPandas()
    assert_same_rows(got, address_features(tx).toPandas())
    from chainsift.operators.transactions import transaction_legs

    touched = {
        (r["chain"], r["address"])
        for r in transaction_legs(tx.where(~early)).select("chain", "address").distinct().collect()
    }
    keep = first[[(c, a) not in touched for c, a in zip(first.chain, first.user_address)]]
    merged = got.merge(keep[["chain", "user_address", "user_in_degree"]], on=["chain", "user_address"])
    assert (merged.user_in_degree_x == merged.user_in_degree_y).all()


def test_streams_survive_restart_and_equal_batch(spark, sf0001, tmp_path):
    tx = read_source(spark, sf0001, "transactions")
    landing = str(tmp_path / "landing")
    ingest_out, ingest_ckpt = str(tmp_path / "ingest"), str(tmp_path / "ingest_ckpt")
    deg_out, deg_ckpt = str(tmp_path / "deg"), str(tmp_path / "deg_ckpt")
    feat_state, feat_out, feat_ckpt = str(tmp_path / "state"), str(tmp_path / "feat"), str(tmp_path / "feat_ckpt")

    def s():
        return jobs.read_stream(spark, landing, schemas.TRANSACTIONS, files_per_batch=1)

    def run_all():
        jobs.ingest_transactions(s(), ingest_out, ingest_ckpt)
        jobs.stream_address_degree(s(), deg_out, deg_ckpt)
        jobs.stream_address_features(s(), feat_state, feat_out, feat_ckpt)

    first, rest = tx.where(F.col("block_number") % 2 == 0), tx.where(F.col("block_number") % 2 == 1)
    _land(first, landing, 2)
    run_all()
    _land(rest, landing, 2)
    run_all()
    run_all()  # nothing new: a restart adds nothing

    ingested = jobs.read_ingested(spark, ingest_out)
    assert ingested.count() == tx.select("_id").distinct().count()
    assert ingested.select("_id").distinct().count() == ingested.count()
    batch = address_features(tx).toPandas()
    assert_same_rows(jobs.read_features(spark, feat_out).toPandas(), batch)
    deg = jobs.read_address_degree(spark, deg_out).toPandas()
    assert_same_rows(deg, batch[["chain", "user_address", "user_in_degree", "user_out_degree"]])


def test_alert_outbox_picks_up_new_list_and_never_repeats(spark, sf0001, tmp_path):
    tx = read_source(spark, sf0001, "transactions")
    monitored = read_source(spark, sf0001, "monitored_wallets")
    wl = screen.build_watchlist(read_source(spark, sf0001, "watchlist_rows"))
    landing, outbox, ckpt = str(tmp_path / "landing"), str(tmp_path / "outbox"), str(tmp_path / "ckpt")
    _land(tx, landing, 3)
    jobs.stream_alerts(jobs.read_stream(spark, landing, schemas.TRANSACTIONS, 1), monitored, lambda: wl, outbox, ckpt)
    _land(tx, landing, 2)  # the same transactions again
    jobs.stream_alerts(jobs.read_stream(spark, landing, schemas.TRANSACTIONS, 1), monitored, lambda: wl, outbox, ckpt)
    got = jobs.read_outbox(spark, outbox).toPandas()
    exp = screen.with_alert_id(screen.screen_transactions(tx, monitored, wl)).toPandas()
    assert_same_rows(got, exp[got.columns])


def test_outbox_uses_the_list_current_at_each_batch(spark, sf0001, tmp_path):
    tx = read_source(spark, sf0001, "transactions")
    monitored = read_source(spark, sf0001, "monitored_wallets")
    full = screen.build_watchlist(read_source(spark, sf0001, "watchlist_rows"))
    empty = full.limit(0)
    current = {"list": empty}
    landing, outbox, ckpt = str(tmp_path / "landing"), str(tmp_path / "outbox"), str(tmp_path / "ckpt")
    early, late = tx.where(F.col("block_number") % 2 == 0), tx.where(F.col("block_number") % 2 == 1)
    early.coalesce(1).write.mode("append").parquet(landing)
    jobs.stream_alerts(jobs.read_stream(spark, landing, schemas.TRANSACTIONS, 1), monitored,
                       lambda: current["list"], outbox, ckpt)
    assert jobs.read_outbox(spark, outbox).count() == 0
    current["list"] = full  # the list is replaced; only later arrivals see it
    late.coalesce(1).write.mode("append").parquet(landing)
    jobs.stream_alerts(jobs.read_stream(spark, landing, schemas.TRANSACTIONS, 1), monitored,
                       lambda: current["list"], outbox, ckpt)
    got = jobs.read_outbox(spark, outbox).toPandas()
    exp = screen.with_alert_id(screen.screen_transactions(late, monitored, full)).toPandas()
    assert_same_rows(got, exp[got.columns])


def test_changelog_latest_version_and_compaction(spark, tmp_path):
    from chainsift.streaming import changelog

    root, base = str(tmp_path / "log"), str(tmp_path / "base")
    keys = ["chain", "user_address"]
    changelog.write_batch(spark.createDataFrame([("c", "a", 1), ("c", "b", 1)], "chain string, user_address string, n long"), root, 0)
    changelog.write_batch(spark.createDataFrame([("c", "a", 5)], "chain string, user_address string, n long"), root, 1)
    changelog.write_batch(spark.createDataFrame([("c", "a", 7)], "chain string, user_address string, n long"), root, 1)
    current = {r["user_address"]: r["n"] for r in changelog.read_current(spark, root, keys).collect()}
    assert current == {"a": 7, "b": 1}
    compacted = {r["user_address"]: r["n"] for r in changelog.compact(spark, root, keys, base).collect()}
    assert compacted == current


def test_three_arbitrary_batches_equal_batch(spark, odd_dir, tmp_path):
    tx = read_source(spark, odd_dir, "transactions")
    # Batches cut across addresses, days and chains (not by arrival time),
    # so late rows fall between earlier times of the same address.
    part = F.abs(F.xxhash64("_id")) % 3
    state, table = str(tmp_path / "state"), str(tmp_path / "features")
    for i in range(3):
        jobs.update_features(tx.where(part == i), i, state, table)
    assert_same_rows(jobs.read_features(spark, table).toPandas(), address_features(tx).toPandas())


def test_a_first_batch_looks_nothing_up(spark, sf0001, tmp_path, monkeypatch):
    from chainsift.streaming import state

    def lookup(*_):
        raise AssertionError("there is nothing stored yet")

    monkeypatch.setattr(state, "_semi", lookup)
    tx = read_source(spark, sf0001, "transactions")
    jobs.update_features(tx, 0, str(tmp_path / "state"), str(tmp_path / "features"))
    got = jobs.read_features(spark, str(tmp_path / "features"))
    assert_same_rows(got.toPandas(), address_features(tx).select(*got.columns).toPandas())
