"""Validation and de-duplication of raw transaction documents.

The transaction collection is appended by extractors: some documents
arrive twice (identical rows, same ``_id``) and some transactions are
ingested again under a new ``_id`` (same chain and hash, later
``item_timestamp``).  These operators set aside unusable rows and merge
documents into one row per transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.functions.columns import DIGITS_PATTERN, is_address

# Check names written into ``reasons``.
BAD_VALUE = "bad_value"
MISSING_TIMESTAMP = "missing_timestamp"
BAD_SENDER = "bad_sender"


def _reasons() -> F.Column:
    checks = [
        (BAD_SENDER, ~is_address("from_address")),
        (BAD_VALUE, ~F.coalesce(F.col("value").rlike(DIGITS_PATTERN), F.lit(False))),
        (MISSING_TIMESTAMP, F.col("block_timestamp").isNull()),
    ]
    # Names in ascending order, so the array is already sorted.
    checks.sort(key=lambda c: c[0])
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )


def validate_transactions(tx: DataFrame) -> DataFrame:
    """Every row with ``reasons``: the failed checks, empty when the row is usable.

    Checks: ``bad_value`` (amount is not a non-empty digit string),
    ``missing_timestamp`` and ``bad_sender`` (not 0x + 40 hex digits).
    """
    return tx.withColumn("reasons", _reasons())


def split_quarantine(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reasons); together they hold every input row."""
    checked = validate_transactions(tx)
    failed = F.size("reasons") > 0
    clean = checked.where(~failed).drop("reasons")
    quarantined = checked.where(failed)
    return clean, quarantined


def quarantine_report(quarantined: DataFrame) -> DataFrame:
    """One row per quarantined document id (copies share an id and are identical)."""
    return quarantined.select(
        "_id", "chain", "hash", "value", "block_timestamp", "from_address", "reasons"
    ).dropDuplicates(["_id"])


CANONICAL_COLUMNS = [
    "chain",
    "hash",
    "_id",
    "from_address",
    "to_address",
    "value",
    "block_number",
    "block_timestamp",
    "receipt_status",
    "item_timestamp",
]


def document_counts(tx: DataFrame) -> DataFrame:
    """Merge state: one row per (chain, hash, _id) with its row count and columns.

    Rows equal in ``_id`` are identical, so a document id carries one set
    of values and a count of its exact copies.
    """
    cols = [c for c in CANONICAL_COLUMNS if c not in ("chain", "hash", "_id")]
    return tx.groupBy("chain", "hash", "_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.first(c, ignorenulls=False).alias(c) for c in cols]
    )


def merge_document_counts(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two merge states idempotently.

    Per document id the larger count wins, so merging the same rows again,
    or any subset of them, changes nothing; a new document id (a
    re-ingested copy) adds its rows.
    """
    cols = [c for c in CANONICAL_COLUMNS if c not in ("chain", "hash", "_id")]
    return existing.unionByName(new).groupBy("chain", "hash", "_id").agg(
        F.max("n").alias("n"), *[F.first(c).alias(c) for c in cols]
    )


def canonical_from_counts(state: DataFrame) -> DataFrame:
    """One row per (chain, hash): the earliest-ingested document and its copy count.

    The kept document has the smallest ``item_timestamp`` (ISO text sorts
    in time order), then the smallest ``_id``.  ``min_by`` combines
    map-side, so a hash with many copies never gathers in one task.
    """
    rest = [c for c in CANONICAL_COLUMNS if c not in ("chain", "hash")]
    winner = F.min_by(F.struct(*rest), F.struct("item_timestamp", "_id"))
    return (
        state.groupBy("chain", "hash")
        .agg(winner.alias("w"), F.sum("n").alias("copies"))
        .select("chain", "hash", *[F.col(f"w.{c}").alias(c) for c in rest], "copies")
    )


def canonical_transactions(tx: DataFrame) -> DataFrame:
    """One row per (chain, hash), collapsing duplicates and re-ingested copies."""
    return canonical_from_counts(document_counts(tx))
