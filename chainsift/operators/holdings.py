"""What every address holds of each token, to the last unit."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.functions.columns import DIGITS_PATTERN

# Amounts have up to 78 digits, more than any number type of Spark.  They are
# added up in three parts of 27 digits, which leaves room for 10^11 transfers.
PART_DIGITS = 27
PARTS = 3


def token_holdings(transfers: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per (chain, contract_address, address), the exact ``amount`` received minus sent, and its worth.

    Repeated transfer logs count once; those whose value isn't a plain number
    are left out.  Amounts may be negative where the history starts midway.
    ``value_usd`` uses the token listed under the contract's address, the first
    by id if there are several, and is NULL if there is none.
    """
    base = 10**PART_DIGITS

    @F.pandas_udf("string")
    def whole(high: pd.Series, middle: pd.Series, low: pd.Series) -> pd.Series:
        sums = zip(high, middle, low, strict=True)
        return pd.Series([str((int(a) * base + int(b)) * base + int(c)) for a, b, c in sums], dtype=object)

    text = F.lpad(F.ltrim(F.col("value"), F.lit("0")), PART_DIGITS * PARTS, "0")
    parts = [F.substring(text, 1 + i * PART_DIGITS, PART_DIGITS).cast("decimal(38,0)").alias(f"part{i}") for i in range(PARTS)]
    known = transfers.where(F.col("value").rlike(DIGITS_PATTERN)).dropDuplicates(["transaction_hash", "log_index"])
    ends = F.array(
        F.struct(F.col("to_address").alias("address"), F.lit(1).alias("sign")),
        F.struct(F.col("from_address").alias("address"), F.lit(-1).alias("sign")),
    )
    moved = known.select("chain", "contract_address", *parts, F.inline(ends)).where("address is not null")
    signed = [F.sum(F.when(F.col("sign") > 0, F.col(f"part{i}")).otherwise(-F.col(f"part{i}"))).alias(f"part{i}") for i in range(PARTS)]
    sums = moved.groupBy("chain", "contract_address", "address").agg(*signed)
    amount = whole(*[F.col(f"part{i}").cast("string") for i in range(PARTS)])
    prices = tokens.groupBy(F.col("address").alias("contract_address")).agg(
        F.min_by(F.struct("decimals", "price"), "_id").alias("token")
    )
    held = sums.select("chain", "contract_address", "address", amount.alias("amount")).join(prices, "contract_address", "left")
    worth = F.col("amount").cast("double") / F.pow(F.lit(10.0), F.col("token.decimals")) * F.col("token.price")
    return held.select("chain", "contract_address", "address", "amount", worth.alias("value_usd"))
