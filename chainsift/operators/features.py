"""The 17 behavioural features of every address.

For each address (per chain, unless ``by`` says otherwise) and direction:

* degree: legs; unique degree: distinct non-null counterparties;
* mean and sample deviation of the amounts;
* per-timestamp (and the identical "transaction rate"): legs per distinct
  block time, a burstiness measure;
* velocity: total amount / longest gap between consecutive block times;
  acceleration: velocity / that gap again;

plus ``balance``: the amount a sender sent to the NULL recipient or to the
literal address '0'.

Plan shape, chosen for skewed data (one router can receive a third of all
transactions):

* nothing sorts or buffers an address's whole history: every measure is a
  map-side-combined aggregate;
* distinct counterparties are counted after a distinct on
  (address, direction, counterparty), which spreads a hot address over
  many tasks by counterparty;
* the longest gap is found on *distinct* block times, sorted per
  (address, direction, UTC day) — at most 86,400 values per task whatever
  the data size — and the gaps between days are stitched from one
  (first, last) pair per day;
* the three partial results are combined by a union and one aggregate
  instead of joins, which also keeps the NULL address (contract
  creations) as an ordinary key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsift import schemas
from chainsift.functions.columns import amount, epoch_to_date, safe_divide
from chainsift.operators.transactions import INBOUND, OUTBOUND, transaction_legs
from chainsift.session import materialize

DAY_SECONDS = 86400
DIRECTIONS = (INBOUND, OUTBOUND)


def _when_dir(expr: Column, d: str | None) -> Column:
    return expr if d is None else F.when(F.col("direction") == d, expr)


def _sfx(d: str | None) -> str:
    return "" if d is None else f"_{d}"


def value_moments(legs: DataFrame, keys: list[str], fold: bool) -> DataFrame:
    """Degree, amount count, mean, sample deviation and total per key.

    With ``fold`` the two directions become ``_in`` / ``_out`` columns of
    one row per key; otherwise ``direction`` is part of ``keys``.
    """
    dirs = DIRECTIONS if fold else (None,)
    aggs = []
    for d in dirs:
        s = _sfx(d)
        v = _when_dir(F.col("v"), d)
        aggs += [
            F.count(_when_dir(F.lit(1), d)).alias(f"degree{s}"),
            F.count(v).alias(f"n_values{s}"),
            F.avg(v).alias(f"mean{s}"),
            F.stddev_samp(v).alias(f"stddev{s}"),
            F.sum(v).alias(f"total{s}"),
        ]
    if fold:
        aggs.append(
            F.sum(F.when((F.col("direction") == OUTBOUND) & F.col("to_sink"), F.col("v"))).alias(
                "sink_value"
            )
        )
    return legs.groupBy(*keys).agg(*aggs)


def counterparty_counts(legs: DataFrame, keys: list[str], fold: bool) -> DataFrame:
    """Distinct non-null counterparties per key (0 when all are NULL)."""
    if not fold:
        return legs.groupBy(*keys).agg(F.count_distinct("counterparty").alias("unique_degree"))
    # Folding two DISTINCT aggregates into one would plan an Expand that
    # doubles the rows; a distinct on (key, direction, counterparty)
    # followed by conditional counts reads each pair once.
    pairs = legs.where(F.col("counterparty").isNotNull()).select(
        *keys, "direction", "counterparty"
    ).distinct()
    return pairs.groupBy(*keys).agg(
        *[F.count_if(F.col("direction") == d).alias(f"unique_degree_{d}") for d in DIRECTIONS]
    )


def time_gaps(legs: DataFrame, keys: list[str], fold: bool) -> DataFrame:
    """Per key: legs with a block time, distinct block times and longest gap.

    ``keys`` never includes ``direction``; with ``fold`` the result has
    ``_in`` / ``_out`` columns, else one row per (keys, direction).

    The longest gap between consecutive sorted block times equals the
    longest gap between consecutive *distinct* block times, so the times
    are deduplicated first (map-side).  The sort then runs per
    (key, direction, day) on at most one day of distinct seconds, and each
    day's first time is stitched to the previous day's last time.
    """
    times = (
        legs.where(F.col("ts").isNotNull())
        .groupBy(*keys, "direction", "ts")
        .agg(F.count(F.lit(1)).alias("reps"))
    )
    return gaps_from_days(day_summaries(times, keys), keys, fold)


def day_summaries(times: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, direction, UTC day) of distinct (ts, reps) rows: distinct times,
    timed rows, first and last time and the largest gap inside the day.

    The sort runs per (key, direction, day): at most 86,400 distinct
    seconds per task, whatever the data size.
    """
    times = times.withColumn("day", F.floor(F.col("ts") / F.lit(DAY_SECONDS)))
    in_day = Window.partitionBy(*keys, "direction", "day").orderBy("ts")
    return (
        times.withColumn("gap", F.col("ts") - F.lag("ts").over(in_day))
        .groupBy(*keys, "direction", "day")
        .agg(
            F.count(F.lit(1)).alias("n_times"),
            F.sum("reps").alias("n_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max("gap").alias("inner_gap"),
        )
    )


def gaps_from_days(days: DataFrame, keys: list[str], fold: bool) -> DataFrame:
    """Stitch day summaries into distinct times, timed rows and the longest gap per key."""
    across = Window.partitionBy(*keys).orderBy("direction", "day")
    days = days.withColumn(
        "gap",
        F.greatest(
            F.col("inner_gap"),
            F.when(
                F.lag("direction").over(across) == F.col("direction"),
                F.col("first_ts") - F.lag("last_ts").over(across),
            ),
        ),
    )
    dirs = DIRECTIONS if fold else (None,)
    group = keys if fold else keys + ["direction"]
    aggs = []
    for d in dirs:
        s = _sfx(d)
        aggs += [
            F.sum(_when_dir(F.col("n_times"), d)).alias(f"n_times{s}"),
            F.sum(_when_dir(F.col("n_rows"), d)).alias(f"n_time_rows{s}"),
            F.max(_when_dir(F.col("gap"), d)).alias(f"gap_distinct{s}"),
        ]
    out = days.groupBy(*group).agg(*aggs)
    for d in dirs:
        s = _sfx(d)
        # Two or more rows with a time but one distinct time: gap 0.
        out = out.withColumn(
            f"max_gap{s}",
            F.when(F.col(f"n_time_rows{s}") >= 2, F.coalesce(F.col(f"gap_distinct{s}"), F.lit(0))),
        ).drop(f"gap_distinct{s}")
    return out


def combine(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    """Merge partial results that each hold at most one row per key.

    A union followed by one aggregate: NULL keys match each other (unlike
    an equi-join), and the inputs are already reduced to one row per key.
    """
    measures: list[str] = []
    for f in frames:
        measures += [c for c in f.columns if c not in keys and c not in measures]
    union = None
    for f in frames:
        part = f.select(*keys, *[c for c in measures if c in f.columns])
        union = part if union is None else union.unionByName(part, allowMissingColumns=True)
    return union.groupBy(*keys).agg(*[F.max(c).alias(c) for c in measures])


def address_features_from_legs(legs: DataFrame, by: list[str]) -> DataFrame:
    """The feature table from transaction legs (see the module docstring)."""
    keys = [*by, "address"]
    known = legs.where(F.col("address").isNotNull())
    combined = combine(
        [
            value_moments(legs, keys, fold=True),
            counterparty_counts(known, keys, fold=True),
            time_gaps(known, keys, fold=True),
        ],
        keys,
    )
    return finish_features(combined, by)


def finish_features(combined: DataFrame, by: list[str]) -> DataFrame:
    """The 17 feature columns from one row of partial results per (by..., address).

    ``combined`` holds ``degree_in``, ``mean_in``, ``stddev_in``,
    ``total_in``, ``unique_degree_in``, ``n_times_in``, ``max_gap_in``, the
    ``_out`` versions and ``sink_value``.
    """

    def feature(d: str) -> dict[str, Column]:
        gap = F.col(f"max_gap_{d}")
        per_ts = safe_divide(F.col(f"degree_{d}"), F.col(f"n_times_{d}"))
        velocity = safe_divide(F.col(f"total_{d}"), gap)
        return {
            "per_ts": per_ts,
            "velocity": velocity,
            "acceleration": safe_divide(velocity, gap),
        }

    fin, fout = feature(INBOUND), feature(OUTBOUND)
    cols = {
        "user_in_degree": F.col("degree_in"),
        "user_out_degree": F.col("degree_out"),
        "user_unique_in_degree": F.col("unique_degree_in"),
        "user_unique_out_degree": F.col("unique_degree_out"),
        "user_mean_in": F.col("mean_in"),
        "user_mean_out": F.col("mean_out"),
        "user_stddev_in": F.col("stddev_in"),
        "user_stddev_out": F.col("stddev_out"),
        "num_in_transactions_per_timestamp": fin["per_ts"],
        "num_out_transactions_per_timestamp": fout["per_ts"],
        "in_transaction_rate": fin["per_ts"],
        "out_transaction_rate": fout["per_ts"],
        "balance": F.col("sink_value"),
        "in_velocity": fin["velocity"],
        "out_velocity": fout["velocity"],
        "in_acceleration": fin["acceleration"],
        "out_acceleration": fout["acceleration"],
    }
    known_address = F.col("address").isNotNull()
    out = []
    for name in schemas.FEATURES:
        zero = F.lit(0) if name in schemas.COUNT_FEATURES else F.lit(0.0)
        dtype = "bigint" if name in schemas.COUNT_FEATURES else "double"
        # Undefined measures are 0; the NULL address (contract creations)
        # matches no transaction as an address, so all its measures are 0.
        value = F.when(known_address, F.coalesce(cols[name].cast(dtype), zero)).otherwise(zero)
        out.append(value.alias(name))
    return combined.select(*by, F.col("address").alias("user_address"), *out)


def fill_features(df: DataFrame) -> DataFrame:
    """Missing counts become 0 and missing (or NaN) real features 0.0."""
    counts = [c for c in schemas.COUNT_FEATURES if c in df.columns]
    reals = [c for c in schemas.REAL_FEATURES if c in df.columns]
    return df.na.fill(0, subset=counts).na.fill(0.0, subset=reals)


def feature_columns(df: DataFrame, key: str = "user_address") -> tuple[DataFrame, list[str]]:
    """Split a feature table into its key columns and the feature column names."""
    cols = [c for c in df.columns if c in schemas.FEATURES]
    return df.select(*[c for c in df.columns if c not in cols]), cols


def address_features(tx: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The 17 features per (``by``, address) from raw transactions.

    ``by`` defaults to ``["chain"]``: one feature row per address and chain.
    ``by=[]`` treats all rows as one chain.  Every row counts: duplicates,
    failed and re-ingested transactions included.
    """
    by = ["chain"] if by is None else by
    return address_features_from_legs(transaction_legs(tx, by), by)


def _stretches(times: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Join neighbouring times that became known in the same ``version``."""
    ordered = Window.partitionBy(*keys).orderBy("first_ts")
    joined = F.coalesce(F.lag(version).over(ordered) == F.col(version), F.lit(False))
    before = F.when(F.col("joined"), F.col("first_ts") - F.lag("last_ts").over(ordered))
    return (
        times.withColumn("joined", joined)
        .withColumn("gap", F.greatest("gap", before))
        .withColumn("stretch", F.count_if(~F.col("joined")).over(ordered))
        .groupBy(*keys, "stretch", version)
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max("gap").alias("gap"),
            F.sum("n_times").alias("n_times"),
        )
    )


def _version_gaps(legs: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Per key and ``version`` that brought it new block times: distinct times and longest gap as known then.

    Times that became known together and have no others between them are one
    stretch, which a version holds whole or not at all.  Late rows split
    stretches.  As in ``time_gaps``, single times are only sorted within a day.
    """
    each = [*keys, "direction"]
    times = legs.where(F.col("ts").isNotNull()).groupBy(*each, "ts").agg(F.min(version).alias(version))
    times = times.select(
        *each,
        version,
        F.floor(F.col("ts") / F.lit(DAY_SECONDS)).alias("day"),
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
        F.lit(None).cast("long").alias("gap"),
        F.lit(1).alias("n_times"),
    )
    stretches = _stretches(_stretches(times, [*each, "day"], version), each, version)
    versions = F.collect_set(version).over(Window.partitionBy(*each))
    known = stretches.withColumn("versions", versions).select(
        *each,
        "first_ts",
        "last_ts",
        "gap",
        "n_times",
        F.explode(F.filter("versions", lambda v: v >= F.col(version))).alias(version),
    )
    ordered = Window.partitionBy(*each, version).orderBy("first_ts")
    known = known.withColumn("gap", F.greatest("gap", F.col("first_ts") - F.lag("last_ts").over(ordered)))
    aggs = []
    for d in DIRECTIONS:
        aggs += [
            F.sum(_when_dir(F.col("n_times"), d)).alias(f"n_times_{d}"),
            F.max(_when_dir(F.col("gap"), d)).alias(f"max_gap_{d}"),
        ]
    return known.groupBy(*keys, version).agg(*aggs)


def feature_versions(tx: DataFrame, version: str, by: list[str] | None = None) -> DataFrame:
    """The feature tables of a growing set of transactions, from one pass over it.

    ``version`` is a column of whole numbers: table n covers the rows with at
    most n.  A feature row is in the tables from ``since`` on and before
    ``until`` (NULL: in all later ones), so table n is ``since <= n and
    (until is null or until > n)`` and equals ``address_features`` of its rows.
    """
    by = ["chain"] if by is None else by
    keys = [*by, "address"]
    legs = transaction_legs(tx, [*by, version])
    known = legs.where(F.col("address").isNotNull())
    first_met = (
        known.where(F.col("counterparty").isNotNull())
        .groupBy(*keys, "direction", "counterparty")
        .agg(F.min(version).alias(version))
    )
    changes = combine(
        [
            value_moments(legs, [*keys, version], fold=True),
            first_met.groupBy(*keys, version).agg(
                *[F.count_if(F.col("direction") == d).alias(f"unique_degree_{d}") for d in DIRECTIONS]
            ),
            _version_gaps(known, keys, version),
        ],
        [*keys, version],
    )
    upto = Window.partitionBy(*keys).orderBy(version).rowsBetween(Window.unboundedPreceding, 0)
    earlier = upto.rowsBetween(Window.unboundedPreceding, -1)
    spreads, columns = {}, [F.sum("sink_value").over(upto).alias("sink_value")]
    for d in DIRECTIONS:
        # Squared deviations from the mean, merged by Chan's formula.
        n, n_earlier = F.col(f"n_values_{d}"), F.sum(f"n_values_{d}").over(earlier)
        apart = F.col(f"mean_{d}") - safe_divide(F.sum(f"total_{d}").over(earlier), n_earlier)
        within = F.col(f"stddev_{d}") * F.col(f"stddev_{d}") * (n - 1)
        between = apart * apart * safe_divide(n.cast("double") * n_earlier, n + n_earlier)
        spreads[f"spread_{d}"] = F.coalesce(within, F.lit(0.0)) + F.coalesce(between, F.lit(0.0))
        n, total = F.sum(f"n_values_{d}").over(upto), F.sum(f"total_{d}").over(upto)
        columns += [
            F.sum(f"degree_{d}").over(upto).alias(f"degree_{d}"),
            F.sum(f"unique_degree_{d}").over(upto).alias(f"unique_degree_{d}"),
            total.alias(f"total_{d}"),
            safe_divide(total, n).alias(f"mean_{d}"),
            F.when(n >= 2, F.sqrt(F.sum(f"spread_{d}").over(upto) / (n - 1))).alias(f"stddev_{d}"),
            F.last(f"n_times_{d}", ignorenulls=True).over(upto).alias(f"n_times_{d}"),
            F.last(f"max_gap_{d}", ignorenulls=True).over(upto).alias(f"max_gap_{d}"),
        ]
    until = F.lead(version).over(Window.partitionBy(*keys).orderBy(version))
    rows = changes.withColumns(spreads).select(*keys, F.col(version).alias("since"), until.alias("until"), *columns)
    return finish_features(rows, [*by, "since", "until"])


# ---------------------------------------------------------------------------
# Single measures per (chain, address, direction), for inspection and tests.


def _direction_keys(by: list[str]) -> list[str]:
    return [*by, "address", "direction"]


def _as_user(df: DataFrame, by: list[str], *cols: str) -> DataFrame:
    return df.select(*by, F.col("address").alias("user_address"), "direction", *cols)


def unique_degree(tx: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Distinct non-null counterparties per (chain, address, direction)."""
    by = ["chain"] if by is None else by
    legs = transaction_legs(tx, by)
    return _as_user(counterparty_counts(legs, _direction_keys(by), fold=False), by, "unique_degree")


def value_statistics(tx: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Degree, mean, sample deviation and total of amounts per (chain, address, direction)."""
    by = ["chain"] if by is None else by
    legs = transaction_legs(tx, by)
    df = value_moments(legs, _direction_keys(by), fold=False)
    return _as_user(df, by, "degree", "n_values", "mean", "stddev", "total")


def per_timestamp(tx: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Legs per distinct non-null block time, per (chain, address, direction).

    NULL when the group has no block time.  The "transaction rate" feature
    is this same ratio.
    """
    by = ["chain"] if by is None else by
    legs = transaction_legs(tx, by)
    df = legs.groupBy(*_direction_keys(by)).agg(
        safe_divide(F.count(F.lit(1)), F.count_distinct("ts")).alias("per_timestamp")
    )
    return _as_user(df, by, "per_timestamp")


def max_gap(tx: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Longest gap between consecutive sorted block times per group.

    Groups with legs but fewer than two block times get NULL.
    """
    by = ["chain"] if by is None else by
    legs = transaction_legs(tx, by)
    keys = _direction_keys(by)
    groups = legs.select(*keys).distinct()
    gaps = time_gaps(legs, [*by, "address"], fold=False).select(*keys, "max_gap")
    return _as_user(combine([groups, gaps], keys), by, "max_gap")


def velocity_acceleration(tx: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Total amount / longest gap, and that divided by the gap again."""
    by = ["chain"] if by is None else by
    legs = transaction_legs(tx, by)
    keys = _direction_keys(by)
    totals = legs.groupBy(*keys).agg(F.sum("v").alias("total"))
    gaps = time_gaps(legs, [*by, "address"], fold=False).select(*keys, "max_gap")
    df = combine([totals, gaps], keys)
    velocity = safe_divide(F.col("total"), F.col("max_gap"))
    df = df.select(*keys, "total", "max_gap", velocity.alias("velocity"))
    df = df.withColumn("acceleration", safe_divide(F.col("velocity"), F.col("max_gap")))
    return _as_user(df, by, "total", "max_gap", "velocity", "acceleration")


def balance(tx: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per sender: the amount sent to the NULL recipient or the literal '0'.

    0 when no such transaction has an amount; NULL when none of the
    sender's transactions has one.  The 40-digit zero address is an
    ordinary recipient.
    """
    by = ["chain"] if by is None else by
    v = amount("value")
    sink = F.col("to_address").isNull() | (F.col("to_address") == "0")
    return tx.groupBy(*by, F.col("from_address").alias("user_address")).agg(
        F.when(
            F.count(v) > 0, F.coalesce(F.sum(F.when(sink, v)), F.lit(0.0))
        ).alias("balance")
    )


def inter_arrival_gaps(tx: DataFrame, by: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Seconds since the same address's previous leg in the same direction.

    One row per leg with a block time (the inbound leg of a contract
    creation has no address and is skipped).  Legs are ordered by block
    time, then ``_id``; the first leg gets NULL and a tie gets 0.

    A hot address must not be sorted in one task, so this is a distributed
    lag: legs are range-partitioned on (key, time, id) — a long history
    spans many partitions — and lagged within each partition.  The first
    leg of a key in a partition takes its predecessor from the last leg of
    that key in an earlier partition, found on a per-partition summary of
    at most one row per (partition, key).
    """
    by = ["chain"] if by is None else by
    spark = tx.sparkSession
    keys = [*by, "address", "direction"]
    legs = transaction_legs(tx, by).where(F.col("ts").isNotNull() & F.col("address").isNotNull())
    legs = legs.select(*keys, "_id", "ts")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        legs.repartitionByRange(n, *keys, "ts", "_id").withColumn("part", F.spark_partition_id())
    )
    local = Window.partitionBy("part", *keys).orderBy("ts", "_id")
    lagged = ranged.withColumn("prev", F.lag("ts").over(local))
    ends = ranged.groupBy("part", *keys).agg(F.max(F.struct("ts", "_id")).alias("last"))
    across = Window.partitionBy(*keys).orderBy("part")
    carry = ends.select(
        "part", *keys, F.lag(F.col("last.ts")).over(across).alias("carried")
    )
    # Only the first leg of a key in a partition lacks a local predecessor.
    out = lagged.join(carry, ["part", *keys], "left").select(
        *by,
        F.col("address").alias("user_address"),
        "direction",
        "_id",
        F.col("ts").alias("block_timestamp"),
        (F.col("ts") - F.coalesce(F.col("prev"), F.col("carried"))).alias("timestamp_diff"),
    )
    return out


def daily_counterparties(tx: DataFrame) -> DataFrame:
    """Per (chain, user_address, direction, day), a mergeable sketch of the counterparties of that UTC day.

    Sketches of different days can be merged with ``hll_union_agg``, so any
    period is answered from this table without the transactions.  Legs without
    a block time are left out; a NULL counterparty is none.
    """
    legs = transaction_legs(tx).where("ts is not null")
    return legs.groupBy(
        "chain", F.col("address").alias("user_address"), "direction", epoch_to_date("ts").alias("day")
    ).agg(F.hll_sketch_agg("counterparty", F.lit(12)).alias("counterparties"))


def recent_counterparties(daily: DataFrame, days: int) -> DataFrame:
    """Per active day, about how many different counterparties it and the ``days`` − 1 before it had.

    A group has one row per active day, however busy it is.
    """
    order = Window.partitionBy("chain", "user_address", "direction").orderBy(F.unix_date("day"))
    merged = F.hll_union_agg("counterparties").over(order.rangeBetween(1 - days, 0))
    return daily.select(
        "chain", "user_address", "direction", "day", F.hll_sketch_estimate(merged).alias("counterparties_est")
    )
