"""Approximate queries stay within their stated error bounds; features do
not depend on partitioning or row order."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainsift import schemas
from chainsift.operators import features
from chainsift.plans import catalog

from helpers import assert_same_rows


def test_approx_unique_degree_error_bound(spark, sf001):
    keys = ["chain", "user_address", "direction"]
    exact = catalog.address_unique_degree(spark, sf001).toPandas()
    approx = catalog.approx_unique_degree(spark, sf001).toPandas()
    m = exact.merge(approx, on=keys, how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    zero = m.unique_degree == 0
    assert (m[zero].unique_degree_est == 0).all()
    rel = (m[~zero].unique_degree_est - m[~zero].unique_degree) / m[~zero].unique_degree
    assert math.sqrt((rel**2).mean()) <= 0.05
    assert rel.abs().max() <= 0.25


def test_approx_threshold_labels_differ_only_near_the_quantile(spark, sf001):
    keys = ["chain", "user_address"]
    exact = catalog.label_outliers_threshold(spark, sf001).toPandas()
    approx = catalog.approx_outlier_threshold(spark, sf001).toPandas()
    m = exact.merge(approx, on=keys, suffixes=("", "_a"))
    for chain, g in m.groupby("chain"):
        s = np.sort(g.score.to_numpy())
        n = len(s)
        a = max(0, math.floor(0.99 * (n - 1) - 0.001 * n))
        b = min(n - 1, math.ceil(0.99 * (n - 1) + 0.001 * n))
        r = np.searchsorted(s, g.threshold_a.iloc[0], side="left")
        assert s[r] == g.threshold_a.iloc[0] and abs(r - 0.99 * (n - 1)) <= 0.001 * n + 1
        differ = g[g.label != g.label_a]
        assert ((differ.score >= s[a]) & (differ.score <= s[b])).all()


ADDRESSES = st.sampled_from(["0xa", "0xb", "0xc", "0", None])
ROW = st.tuples(
    ADDRESSES.filter(lambda a: a is not None),
    ADDRESSES,
    st.sampled_from(["1", "250", "1e3", "", "x", None]),
    st.one_of(st.none(), st.integers(0, 3 * 86400)),
    st.sampled_from(["c1", "c2"]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=30), parts=st.integers(1, 5))
def test_features_ignore_partitioning_and_order(spark, rows, parts):
    names = [f.name for f in schemas.TRANSACTIONS.fields]
    data = []
    for i, (frm, to, value, ts, chain) in enumerate(rows):
        rec = dict.fromkeys(names)
        rec.update(_id=str(i), from_address=frm, to_address=to, value=value, block_timestamp=ts, chain=chain)
        data.append(tuple(rec[n] for n in names))
    tx = spark.createDataFrame(data, schemas.TRANSACTIONS)
    shuffled = tx.repartition(parts).sortWithinPartitions(F.rand(parts))
    a = features.address_features(tx).toPandas()
    b = features.address_features(shuffled).toPandas()
    assert_same_rows(a, b)
    # The two rate columns are the same measure.
    assert (a.in_transaction_rate == a.num_in_transactions_per_timestamp).all()
    assert (pd.Series(a.user_address).isna().sum()) == len({r[4] for r in rows if r[1] is None})


def test_approx_unique_degree_counts_empty_texts_and_keeps_small_sketches(spark, tmp_path):
    names = [f.name for f in schemas.TRANSACTIONS.fields]
    data = []
    for i, (frm, to) in enumerate([("0xa", ""), ("0xa", "0xb"), ("0xa", "0xb"), ("0xc", None)]):
        rec = dict.fromkeys(names) | {"_id": str(i), "from_address": frm, "to_address": to, "chain": "c1"}
        data.append(tuple(rec[n] for n in names))
    spark.createDataFrame(data, schemas.TRANSACTIONS).write.parquet(str(tmp_path / "transactions.parquet"))
    got = catalog.approx_unique_degree(spark, str(tmp_path))
    sent = {r["user_address"]: r["unique_degree_est"] for r in got.where("direction = 'out'").collect()}
    assert sent == {"0xa": 2, "0xc": 0}
    # Sketches of a fixed size take 13 KB for each address.
    assert "approx_count_distinct" not in got._jdf.queryExecution().toString()
