"""Screening against per-chain risk lists.

A risk list is a table ``(chain, address)``.  Screening tests a
counterparty against its chain's list with a join, never by looking up a
list on the driver: a list of any size works, and the join strategy is
Spark's choice (a broadcast when the list is small, a shuffle otherwise).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsift.functions.columns import (
    INBOUND_WARNING,
    OUTBOUND_WARNING,
    amount,
    epoch_to_date,
    route_chain,
    route_direction,
    warning_message,
)
from chainsift.session import materialize

# The required fields of a screening request, in the order they are checked.
REQUEST_FIELDS = ["transaction", "space", "with_user"]

# Risk-list files are named outliers_<chain>.csv.
LIST_FILE_PATTERN = r"^outliers_(.*)\.csv\z"

ALERT_KEY = ["chain", "hash", "direction", "address", "recipient_id"]

# Of several copies of a transaction, the one with the smallest of these counts.
FIRST_COPY = ["item_timestamp", "_id"]


def build_watchlist(rows: DataFrame) -> DataFrame:
    """Risk-list file lines → one row per distinct (chain, address).

    ``rows`` holds (line_id, list_file, address) in file order.  The first
    line of each file is its header and is dropped; empty addresses are
    dropped; addresses are kept exactly as written.  The header is found
    with a per-file minimum, an aggregate, so a long file is never sorted
    in one task.
    """
    listed = rows.where(F.col("list_file").rlike(LIST_FILE_PATTERN)).withColumn(
        "chain", F.regexp_extract("list_file", LIST_FILE_PATTERN, 1)
    )
    headers = listed.groupBy("list_file").agg(F.min("line_id").alias("line_id"))
    body = listed.join(headers, ["list_file", "line_id"], "left_anti")
    return (
        body.where(F.col("address").isNotNull() & (F.col("address") != ""))
        .select("chain", "address")
        .distinct()
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``error``: NULL, or 'missing field: <name>' for the first NULL field.

    An empty or blank string counts as present.  Each request is checked on
    its own row, so a bad request never affects another.
    """
    error = F.lit(None).cast("string")
    for name in reversed(REQUEST_FIELDS):
        error = F.when(F.col(name).isNull(), F.lit(f"missing field: {name}")).otherwise(error)
    return requests.withColumn("error", error)


def match_watchlist(
    df: DataFrame,
    watchlist: DataFrame,
    address: str = "address",
    chain: str = "chain",
    flag: str | None = None,
    lowercase: bool = False,
) -> DataFrame:
    """Rows whose ``address`` is listed for their ``chain`` (exact match by default).

    Without ``flag`` the listed rows are kept (a semi join); with ``flag``
    every row is kept and ``flag`` says whether it is listed.  NULL never
    matches.  The list is joined, never collected, so it may be any size.
    """
    listed = watchlist.select(
        F.col("chain").alias("__chain"), _lower(F.col("address"), lowercase).alias("__address")
    ).where(F.col("__address").isNotNull()).distinct()
    cond = (F.col(chain) == F.col("__chain")) & (_lower(F.col(address), lowercase) == F.col("__address"))
    if flag is None:
        return df.join(listed, cond, "left_semi")
    marked = df.join(listed.withColumn("__hit", F.lit(True)), cond, "left")
    return marked.withColumn(flag, F.coalesce(F.col("__hit"), F.lit(False))).drop(
        "__chain", "__address", "__hit"
    )


def _lower(c: Column, lowercase: bool) -> Column:
    return F.lower(c) if lowercase else c


def screen_requests(
    requests: DataFrame, watchlist: DataFrame, inbound: str = INBOUND_WARNING, outbound: str = OUTBOUND_WARNING
) -> DataFrame:
    """Answer each request: routed chain and direction, whether the counterparty is listed.

    ``chain`` is the requested space when it has its own list, else
    ethereum; ``direction`` is inbound for 'recive' / 'receive', else
    outbound.  The warning names the space as requested.  A request with a
    missing field gets only its ``error``.  The user's own address is
    never tested.  ``inbound`` and ``outbound`` are the warning templates,
    with ``{address}`` and ``{chain}`` to fill in.
    """
    checked = validate_requests(requests)
    ok = F.col("error").isNull()
    routed = checked.select(
        "request_id",
        "transaction",
        "space",
        "with_user",
        "error",
        F.when(ok, route_chain("space")).alias("chain"),
        F.when(ok, route_direction("transaction")).alias("direction"),
    )
    listed = watchlist.select(
        F.col("chain").alias("l_chain"), F.col("address").alias("l_address"), F.lit(True).alias("hit")
    ).distinct()
    joined = routed.join(
        listed,
        (routed["chain"] == listed["l_chain"]) & (routed["with_user"] == listed["l_address"]),
        "left",
    )
    is_risky = F.when(ok, F.coalesce(F.col("hit"), F.lit(False)))
    message = F.when(
        is_risky, warning_message(F.col("direction"), F.col("with_user"), F.col("space"), inbound, outbound)
    )
    return joined.select(
        "request_id",
        "transaction",
        "space",
        "with_user",
        "chain",
        "direction",
        is_risky.alias("is_risky"),
        message.alias("message"),
        "error",
    )


def _legs(df: DataFrame, ids: list[str], lowercase: bool, extra: list[str]) -> DataFrame:
    """Outbound and inbound legs (address, counterparty) of each row."""
    frm, to = _lower(F.col("from_address"), lowercase), _lower(F.col("to_address"), lowercase)
    legs = F.array(
        F.struct(F.lit("outbound").alias("direction"), frm.alias("address"), to.alias("counterparty")),
        F.struct(F.lit("inbound").alias("direction"), to.alias("address"), frm.alias("counterparty")),
    )
    return df.select(*ids, *extra, F.inline(legs)).where(
        F.col("address").isNotNull() & F.col("counterparty").isNotNull()
    )


def _prepare_lists(
    monitored: DataFrame, watchlist: DataFrame, lowercase: bool
) -> tuple[DataFrame, DataFrame]:
    wallets = (
        monitored.where(F.col("recipient_id").isNotNull() & F.col("address").isNotNull())
        .select(_lower(F.col("address"), lowercase).alias("address"), "recipient_id")
        .distinct()
    )
    listed = (
        watchlist.select("chain", _lower(F.col("address"), lowercase).alias("counterparty"))
        .where(F.col("counterparty").isNotNull())
        .distinct()
    )
    return wallets, listed


def screen_legs(
    rows: DataFrame,
    monitored: DataFrame,
    watchlist: DataFrame,
    ids: list[str],
    extra: list[str] | None = None,
    lowercase: bool = False,
) -> DataFrame:
    """Legs of ``rows`` whose address is monitored and whose counterparty is listed.

    The listed-counterparty test runs first: a semi join against the risk
    list (small, per chain) drops almost every leg before the join with the
    monitored wallets, so a hot address never multiplies rows.
    """
    extra = extra or []
    wallets, listed = _prepare_lists(monitored, watchlist, lowercase)
    legs = _legs(rows, ["chain", *ids], lowercase, extra)
    hits = legs.join(listed, ["chain", "counterparty"], "left_semi")
    return hits.join(wallets, "address", "inner")


def screen_transactions(
    tx: DataFrame, monitored: DataFrame, watchlist: DataFrame, lowercase: bool = False
) -> DataFrame:
    """One alert per (chain, hash, direction, monitored address, recipient).

    A monitored wallet is alerted when it sends to, or receives from, an
    address on the transaction chain's risk list.  Duplicate documents and
    re-ingested copies of a transaction alert once; where they disagree, the
    copy ingested first names the counterparty.  With ``lowercase`` every
    address is lower-cased before matching and in the output.
    """
    hits = screen_legs(tx, monitored, watchlist, ["hash"], FIRST_COPY, lowercase)
    alerts = hits.groupBy(*ALERT_KEY).agg(F.min_by("counterparty", F.struct(*FIRST_COPY)).alias("counterparty"))
    return alerts.select(
        *ALERT_KEY,
        "counterparty",
        warning_message(F.col("direction"), F.col("counterparty"), F.col("chain")).alias("message"),
    )


def with_alert_id(alerts: DataFrame) -> DataFrame:
    """Add ``alert_id``: a text id derived only from the alert's key.

    The same alert produced again (a retry, a replayed batch) gets the same
    id, so an outbox can drop repeats.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ALERT_KEY]
    return alerts.select(F.sha2(F.concat_ws("\u0001", *parts), 256).alias("alert_id"), *alerts.columns)


TRANSFER_KEY = ["chain", "transaction_hash", "log_index", "direction", "address", "recipient_id"]


def screen_token_transfers(
    transfers: DataFrame, monitored: DataFrame, watchlist: DataFrame, lowercase: bool = False
) -> DataFrame:
    """Alerts for token transfers to or from a listed address on the same chain."""
    hits = screen_legs(
        transfers,
        monitored,
        watchlist,
        ["transaction_hash", "log_index"],
        extra=["contract_address", "value"],
        lowercase=lowercase,
    )
    return hits.select(*TRANSFER_KEY, "counterparty", "contract_address", "value").dropDuplicates(
        TRANSFER_KEY
    )


def counterparty_exposure(tx: DataFrame, monitored: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per monitored wallet and chain: listed counterparties, transactions and value each way.

    Copies of a transaction count once, with the amount of the copy that was
    ingested first.  That copy may itself be no hit, so amounts are looked up
    among all rows of the hashes that were hit.
    """
    hits = screen_legs(tx, monitored, watchlist, ["hash"], FIRST_COPY)
    hits = materialize(
        hits.groupBy("chain", "hash", "address", "direction").agg(
            F.min_by("counterparty", F.struct(*FIRST_COPY)).alias("counterparty")
        )
    )
    amounts = (
        tx.join(hits.select("chain", "hash").distinct(), ["chain", "hash"], "left_semi")
        .groupBy("chain", "hash")
        .agg(F.min_by("value", F.struct(*FIRST_COPY)).alias("value"))
    )
    outbound = F.col("direction") == "outbound"
    v = F.coalesce(amount("value"), F.lit(0.0))
    return (
        hits.join(amounts, ["chain", "hash"])
        .groupBy("chain", "address")
        .agg(
            F.count_distinct("counterparty").alias("listed_counterparties"),
            F.count_if(outbound).alias("tx_out"),
            F.count_if(~outbound).alias("tx_in"),
            F.sum(F.when(outbound, v).otherwise(0.0)).alias("value_out"),
            F.sum(F.when(~outbound, v).otherwise(0.0)).alias("value_in"),
        )
    )


def daily_hits(tx: DataFrame, monitored: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Alerts per (chain, UTC day, direction), with distinct monitored wallets.

    Each alert takes its transaction's block time (copies share it), carried
    along with the legs, so no second pass over the transactions is needed;
    a transaction without one lands in the NULL day.
    """
    hits = screen_legs(tx, monitored, watchlist, ["hash"], extra=["block_timestamp"])
    alerts = hits.groupBy(*ALERT_KEY).agg(F.max("block_timestamp").alias("block_timestamp"))
    dated = alerts.withColumn("day", epoch_to_date("block_timestamp"))
    return dated.groupBy("chain", "day", "direction").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("address").alias("wallets")
    )


def published_lists(runs: DataFrame) -> DataFrame:
    """Every list of every detection run: (chain, run_at, previous_run_at, next_run_at, address).

    ``runs`` holds the lines of the list files of every run.  The first line
    of a file is its header.  The runs before and after are the chain's own;
    one that published no file for the chain is skipped, and a file without
    further lines is an empty list, which has no rows here but counts as a run.
    """
    lines = runs.where(F.col("list_file").rlike(LIST_FILE_PATTERN)).withColumn(
        "chain", F.regexp_extract("list_file", LIST_FILE_PATTERN, 1)
    )
    # One row per published file.
    files = lines.groupBy("chain", "run_at").agg(F.min("line_id").alias("header"))
    order = Window.partitionBy("chain").orderBy("run_at")
    files = (
        files.withColumn("previous_run_at", F.lag("run_at").over(order))
        .withColumn("next_run_at", F.lead("run_at").over(order))
    )
    return (
        lines.join(files, ["chain", "run_at"])
        .where((F.col("line_id") != F.col("header")) & (F.col("address") != ""))
        .select("chain", "run_at", "previous_run_at", "next_run_at", "address")
        .distinct()
    )


def watchlist_changes(runs: DataFrame) -> DataFrame:
    """Per chain, the addresses on exactly one of two consecutive published risk lists."""
    listed = published_lists(runs)
    # An address counts for its own list and, as an earlier entry, for the next one.
    newer = listed.select("chain", "run_at", "previous_run_at", "address", F.lit(1).alias("side"))
    older = listed.select(
        "chain", F.col("next_run_at").alias("run_at"), F.col("run_at").alias("previous_run_at"), "address", F.lit(-1).alias("side")
    )
    both = newer.where("previous_run_at is not null").union(older.where("run_at is not null"))
    change = F.when(F.col("side") > 0, "entered").otherwise("left")
    return (
        both.groupBy("chain", "run_at", "address", "previous_run_at")
        .agg(F.sum("side").alias("side"))
        .where("side <> 0")
        .select("chain", "run_at", "address", "previous_run_at", change.alias("change"))
    )


def late_warnings(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Requests whose counterparty was not listed when they came, but is in a later list of the chain.

    The list in force is the chain's latest one published at or before the
    request; before the first, nobody is listed.  ``listed_at`` is the first
    later run that lists the counterparty, which may have been listed and
    removed before.  Requests with a missing field are left out.

    Each address brings the runs that listed it as one array, no longer than
    the number of runs, so a request meets one row however often its
    counterparty came and went.
    """
    checked = validate_requests(requests).where("error is null")
    routed = checked.select(
        "request_id",
        "received_at",
        route_chain("space").alias("chain"),
        route_direction("transaction").alias("direction"),
        "with_user",
        "space",
    )
    entry = F.struct("run_at", "next_run_at")
    listings = published_lists(runs).groupBy("chain", F.col("address").alias("with_user")).agg(
        F.collect_list(entry).alias("listings")
    )
    now = F.col("received_at")
    in_force = F.exists("listings", lambda x: (x["run_at"] <= now) & (x["next_run_at"].isNull() | (x["next_run_at"] > now)))
    later = F.array_min(F.transform(F.filter("listings", lambda x: x["run_at"] > now), lambda x: x["run_at"]))
    return (
        routed.join(listings, ["chain", "with_user"])
        .where(~in_force)
        .withColumn("listed_at", later)
        .where("listed_at is not null")
        .select(
            "request_id",
            "received_at",
            "chain",
            "direction",
            "with_user",
            "listed_at",
            warning_message("direction", "with_user", "space").alias("message"),
        )
    )
