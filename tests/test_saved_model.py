"""A saved detection model, the running extract and late warnings; all rows are made up."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from chainsift import schemas
from chainsift.operators import screen
from chainsift.plans import jobs


def _features(spark, chain: str, n: int, seed: int):
    rng = random.Random(seed)
    rows = [
        (chain, None if i == 0 else f"a{i}", *[rng.randrange(9) for _ in range(4)], *[rng.gauss(5, 2) for _ in range(12)], 7.0)
        for i in range(n)
    ]
    return spark.createDataFrame(rows, schemas.FEATURE_TABLE)


def _scores(df):
    return {(r["chain"], r["user_address"]): (r["score"], r["label"]) for r in df.collect()}


def test_repeated_and_reordered_runs_change_nothing(spark, tmp_path):
    def document(i, time, **more):
        return {"_id": f"d{i}", "block_timestamp": time, "value": "", "chain": "x", **more}

    dumps = {
        "2023-10": [document(1, 1_700_000_000), document(1, 1_700_000_000), document(2, 5), document(3, None)],
        "2023-11": [document(4, 1_700_000_001, to_address='a "b", c'), document(5, 1_696_896_000)],
        "2023-12": [document(6, 1)],
    }
    for run, rows in dumps.items():
        (tmp_path / run).mkdir()
        (tmp_path / run / "dump.json").write_text("\n".join(map(json.dumps, rows)))
    results = []
    for name, order in (("one", ["2023-10", "2023-11", "2023-12"]), ("two", ["2023-11", "2023-12", "2023-10", "2023-11"])):
        out = str(tmp_path / name)
        for run in order:
            jobs.append_extract(spark, str(tmp_path / run), out, run)
        results.append(sorted(map(tuple, jobs.read_extract(spark, out).select("_id", "value", "to_address", "gas").collect())))
    assert results[0] == results[1]
    assert results[0] == [("d1", "", None, None), ("d1", "", None, None), ("d4", "", 'a "b", c', None), ("d5", "", None, None)]
    for file in (tmp_path / "one").rglob("*.csv"):
        assert file.read_text().count("block_number") == 1


def test_late_warnings_by_the_list_in_force(spark):
    day = "2024-01-{:02d} 00:00:00".format
    published = {
        ("ethereum", 1): ["left", "back"],
        ("ethereum", 5): [],
        ("ethereum", 9): ["back", "new", "back"],
        ("polygon", 5): ["late"],
    }
    lines = [
        (day(d), f"outliers_{chain}.csv", a) for (chain, d), found in published.items() for a in ["user_address", *found]
    ]
    runs = spark.createDataFrame([(i, *line) for i, line in enumerate(lines)], "line_id long, run_at string, list_file string, address string")
    asked = [
        (1, day(2), "send", "ethereum", "left"),  # listed then, never again
        (2, day(2), "send", "ethereum", "new"),  # listed later
        (3, day(6), "recive", "ethereum", "back"),  # had left, came back
        (4, day(2), "send", "ethereum", "back"),  # listed already
        (5, day(1), "send", "polygon", "late"),  # before the first list of the chain
        (6, day(5), "send", "polygon", "late"),  # listed at that very moment
        (7, day(2), None, "ethereum", "new"),  # no answer was given
        (8, day(2), "send", "elsewhere", "new"),  # screened against the default list
    ]
    requests = spark.createDataFrame(asked, "request_id long, received_at string, transaction string, space string, with_user string")
    rows = screen.late_warnings(
        requests.withColumn("received_at", F.to_timestamp("received_at")), runs.withColumn("run_at", F.to_timestamp("run_at"))
    ).collect()
    assert {r["request_id"]: (str(r["listed_at"]), r["chain"]) for r in rows} == {
        2: (day(9), "ethereum"),
        3: (day(9), "ethereum"),
        5: (day(5), "polygon"),
        8: (day(9), "ethereum"),
    }
    assert all(r["with_user"] in r["message"] for r in rows)
    assert screen.late_warnings(requests.withColumn("received_at", F.to_timestamp("received_at")), runs.limit(0).withColumn("run_at", F.to_timestamp("run_at"))).count() == 0
