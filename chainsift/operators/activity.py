"""Cross-chain activity of addresses, and the daily history of wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cross_chain_activity(tx: DataFrame, min_chains: int = 2) -> DataFrame:
    """Addresses active on at least ``min_chains`` chains, and how busy they are.

    An address is active on a chain when it sends or receives there.
    ``num_transactions`` counts rows where it is sender or recipient, a
    self-transfer once.  Per (address, chain) counts combine map-side
    before the shuffle, so a hot address costs one row per task.
    """
    ends = tx.select(
        "chain",
        F.explode(F.array_distinct(F.array("from_address", "to_address"))).alias("address"),
    ).where(F.col("address").isNotNull())
    per_chain = ends.groupBy("address", "chain").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_chain.groupBy("address")
        .agg(
            F.count(F.lit(1)).cast("int").alias("num_chains"),
            F.array_sort(F.collect_list("chain")).alias("chains"),
            F.sum("n").alias("num_transactions"),
        )
        .where(F.col("num_chains") >= min_chains)
    )


#: Daily series of a wallet document, and the column each one fills.
DAILY_SERIES = {
    "dailyAllTransactions": "all_transactions",
    "dailyNumberOfTransactions": "num_transactions",
    "dailyTransactionAmounts": "amount",
}


def daily_wallet_activity(wallets: DataFrame) -> DataFrame:
    """One row per wallet document and day that any of its daily series names."""
    series = {name: F.from_json(field, "map<string, double>") for field, name in DAILY_SERIES.items()}
    rows = wallets.select("_id", "chainId", "address", *[m.alias(name) for name, m in series.items()])
    days = F.flatten(F.array_compact(F.array(*[F.map_keys(name) for name in series])))
    # Two spellings of one day, such as 86400 and 086400, make one row.
    named = rows.withColumn("key", F.explode(F.array_distinct(days))).where(F.col("key").rlike(r"^[0-9]+\z"))
    values = [F.max(F.try_element_at(name, F.col("key"))).alias(name) for name in series]
    return named.groupBy("_id", F.col("key").try_cast("bigint").alias("day"), "chainId", "address").agg(*values)


SECONDS_A_DAY = 86_400

#: Change logs of a wallet document, and the column each one fills.
CHANGE_LOGS = {
    "balanceChangeLogs": "balance",
    "depositChangeLogs": "deposit",
    "borrowChangeLogs": "borrow",
}


def wallet_worth_by_day(wallets: DataFrame) -> DataFrame:
    """What every wallet held, had deposited and owed at the end of each day, in dollars.

    A change log is a JSON object from a time (epoch seconds as text) to the
    amount that holds from then on.  The history runs without gaps from the day
    of a document's first entry in any log to that of its last; an amount is
    NULL until its log begins.  Entries whose time isn't one to ten digits or
    whose amount isn't a number don't count, nor do logs that aren't objects or
    that hold a nested object which repeats a name.

    Entries are dealt by document once; summing up days and filling gaps both
    use that partitioning, and days are multiplied only after it.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

    def entries(field: str, name: str) -> F.Column:
        amounts = F.map_entries(F.from_json(field, "map<string, variant>", strict))
        numbers = F.filter(
            amounts,
            lambda e: e["key"].rlike(r"^[0-9]{1,10}\z")
            & F.schema_of_variant(e["value"]).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        )
        none = F.lit(None).cast("double")
        return F.transform(
            numbers,
            lambda e: F.struct(
                e["key"].cast("bigint").alias("time"),
                *[
                    (F.try_variant_get(e["value"], "$", "double") if other == name else none).alias(other)
                    for other in CHANGE_LOGS.values()
                ],
            ),
        )

    logs = F.flatten(F.array_compact(F.array(*[entries(field, name) for field, name in CHANGE_LOGS.items()])))
    document = ["_id", "chainId", "address"]
    changes = wallets.select(*document, F.inline(logs)).repartition("_id")
    day = (F.col("time") - F.col("time") % SECONDS_A_DAY).alias("day")
    latest = [F.max_by(name, F.when(F.col(name).isNotNull(), F.col("time"))).alias(name) for name in CHANGE_LOGS.values()]
    by_day = Window.partitionBy(*document).orderBy("day")
    held = [F.last(name, ignorenulls=True).over(by_day).alias(name) for name in CHANGE_LOGS.values()]
    until = F.coalesce(F.lead("day").over(by_day) - SECONDS_A_DAY, "day").alias("until")
    spans = changes.groupBy(*document, day).agg(*latest).select(*document, "day", until, *held)
    days = F.explode(F.sequence("day", "until", F.lit(SECONDS_A_DAY).cast("bigint"))).alias("day")
    return spans.select("_id", days, "chainId", "address", *CHANGE_LOGS.values())
