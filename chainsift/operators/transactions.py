"""Typed transactions and their per-address legs.

A transaction touches two addresses.  Address features look at it twice:
as an inbound leg of its recipient (counterparty = sender) and as an
outbound leg of its sender (counterparty = recipient).  A self-transfer
therefore counts on both sides, and a contract creation (NULL recipient)
gives an inbound leg whose address is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.functions.columns import amount, digits_to_long, epoch_to_timestamp

INBOUND = "in"
OUTBOUND = "out"


def typed_transactions(tx: DataFrame) -> DataFrame:
    """Cast raw transaction documents once, at the boundary.

    The raw amount text is kept beside its numeric reading; malformed text
    becomes NULL and never fails the job.
    """
    return tx.select(
        "chain",
        "_id",
        "hash",
        "block_number",
        "block_timestamp",
        "from_address",
        "to_address",
        "receipt_status",
        F.col("value").alias("value_text"),
        amount("value").alias("value_num"),
        digits_to_long("gas").alias("gas"),
        digits_to_long("gas_price").alias("gas_price"),
        epoch_to_timestamp("block_timestamp").alias("event_time"),
    )


def since(tx: DataFrame, epoch: int, column: str = "block_timestamp") -> DataFrame:
    """Rows at or after ``epoch`` seconds; a NULL time never qualifies."""
    return tx.where(F.col(column) >= F.lit(epoch))


def transaction_legs(tx: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One inbound and one outbound leg per transaction.

    Output columns: ``by`` columns, ``address``, ``direction`` ('in' or
    'out'), ``counterparty``, ``_id``, ``ts`` (block time), ``v`` (the
    amount as a double) and ``to_sink`` (the recipient is NULL or the
    literal '0', which the balance feature sums).
    """
    by = ["chain"] if by is None else by
    legs = F.array(
        F.struct(
            F.lit(INBOUND).alias("direction"),
            F.col("to_address").alias("address"),
            F.col("from_address").alias("counterparty"),
        ),
        F.struct(
            F.lit(OUTBOUND).alias("direction"),
            F.col("from_address").alias("address"),
            F.col("to_address").alias("counterparty"),
        ),
    )
    return tx.select(
        *by,
        "_id",
        F.col("block_timestamp").alias("ts"),
        amount("value").alias("v"),
        (F.col("to_address").isNull() | (F.col("to_address") == "0")).alias("to_sink"),
        F.inline(legs),
    )


def transaction_addresses(tx: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Every distinct sender or recipient per ``by`` group, NULL included.

    Addresses compare exactly: case, the literal '0' and the zero address
    are each distinct values.
    """
    by = ["chain"] if by is None else by
    return (
        tx.select(*by, F.explode(F.array("from_address", "to_address")).alias("user_address"))
        .distinct()
    )
