"""Standalone jobs that read a source location and write their outputs.

Each job takes its input and output locations as arguments and runs in
the caller's session; run ``python -m chainsift.plans.jobs --help``.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainsift import schemas
from chainsift.operators import extract, quality
from chainsift.operators.features import address_features, feature_versions
from chainsift.plans import detection
from chainsift.session import materialize
from chainsift.sources import sinks
from chainsift.sources.tables import (
    read_feature_file,
    read_documents,
    read_feature_table,
    read_risk_list_files,
    read_transactions,
    read_transactions_csv,
    stack,
)
from chainsift.streaming import changelog


def feature_job(
    spark: SparkSession,
    transactions_path: str,
    output_path: str,
    csv_targets: dict[str, str] | None = None,
) -> DataFrame:
    """Transactions → feature table, written as Parquet partitioned by chain.

    With ``csv_targets`` (chain → file), each chain's table is also
    published as one headered CSV file for hand-over.
    """
    features = address_features(read_transactions(spark, transactions_path))
    sinks.write_parquet(features, output_path, partition_by=["chain"])
    written = read_feature_table(spark, output_path)
    if csv_targets:
        publish_feature_files(written, csv_targets)
    return written


def publish_feature_files(features: DataFrame, targets: dict[str, str]) -> None:
    """One headered CSV per chain: address first, then the 17 features."""
    cols = [c for c in features.columns if c != "chain"]
    sinks.publish_per_group(features, "chain", targets, cols)


def chained_feature_job(
    spark: SparkSession,
    transactions_path: str,
    extract_path: str,
    output_path: str,
    since: int = extract.CUTOFF,
) -> DataFrame:
    """Extract transactions from the cutoff, write the extract, then the features with a header."""
    tx = read_transactions(spark, transactions_path)
    rows = extract.extract_transactions(tx, since)
    sinks.write_parquet(rows, extract_path, partition_by=["chain"])
    extracted = spark.read.schema(rows.schema).parquet(extract_path)
    features = address_features(extracted)
    sinks.write_csv(features, output_path, partition_by=["chain"])
    return features


def detection_job(
    spark: SparkSession,
    features_path: str,
    output_path: str,
    trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
    contamination: float = 0.01,
) -> DataFrame:
    """Feature table → outlier table (headered CSV, address first, partitioned by chain)."""
    features = read_feature_table(spark, features_path)
    labelled = detection.forest_labels(features, trees, sample_size, seed, contamination)
    rows = detection.outliers(features, labelled)
    sinks.write_csv(rows, output_path, partition_by=["chain"])
    return rows


def csv_feature_job(spark: SparkSession, inputs: dict[str, str], output_path: str) -> DataFrame:
    """Transaction CSV datasets (chain → location) → headered feature table, partitioned by chain."""
    frames = [read_transactions_csv(spark, path, chain) for chain, path in inputs.items()]
    features = address_features(stack(spark, frames, schemas.TRANSACTIONS))
    sinks.write_csv(features, output_path, partition_by=["chain"])
    return sinks.read_csv(spark, output_path, schemas.CHAIN_FEATURE_FILES).select(*features.columns)


def read_feature_files(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Published feature or outlier files (chain → file) as one table."""
    frames = [read_feature_file(spark, path, chain) for chain, path in files.items()]
    return stack(spark, frames, schemas.FEATURE_TABLE)


def file_detection_job(spark: SparkSession, files: dict[str, str], folder: str) -> dict[str, str]:
    """Published feature files (chain → file) → one outlier file ``outliers_<chain>.csv`` each, in ``folder``.

    A file holds the address, then its unscaled features; one without outliers
    still has its header.  Each serves as the chain's risk list too.  Returns
    chain → outlier file.
    """
    features = materialize(read_feature_files(spark, files))
    rows = materialize(detection.outliers(features, detection.forest_labels(features)))
    targets = {chain: f"{folder}/outliers_{chain}.csv" for chain in files}
    sinks.publish_per_group(rows, "chain", targets, ["user_address", *schemas.FEATURES])
    return targets


def append_extract(spark: SparkSession, dump: str, output_path: str, run: str) -> None:
    """Add a dump of transaction documents (JSON lines) to the running CSV extract at ``output_path``.

    ``run`` names the dump, such as its month.  Its rows have a folder of
    their own, which a repeated run replaces; other runs are never touched, so
    repeating or reordering runs changes nothing.
    """
    rows = extract.extract_transactions(read_documents(spark, dump, schemas.TRANSACTIONS))
    sinks.write_csv(rows, os.path.join(output_path, f"run={run}"))


#: Parts of each chain in the table that ``merge_transactions`` keeps.
MERGE_BUCKETS = 64


def merge_transactions(batch: DataFrame, path: str, buckets: int = MERGE_BUCKETS) -> None:
    """Upsert transaction documents into the table keyed by (chain, hash) below ``path``.

    The table is dealt into ``buckets`` per chain by hash, and only buckets
    that the batch touches are read and replaced.  Beside it lies a count per
    document id, so that merging the same documents again, or some of them,
    changes nothing.  A run that fails is mended by repeating it.  One task
    writes each bucket: choose their number once, for about a GB each.
    """
    spark = batch.sparkSession
    documents = os.path.join(path, "documents")
    bucket = F.pmod(F.xxhash64("hash"), F.lit(buckets)).cast("int").alias("bucket")
    counts = materialize(quality.document_counts(batch))
    if changelog.exists(spark, documents):
        touched = counts.select("chain", bucket).distinct()  # at most chains x buckets
        stored = spark.read.schema(T.StructType([*counts.schema, T.StructField("bucket", T.IntegerType())]))
        before = stored.parquet(documents).join(F.broadcast(touched), ["chain", "bucket"], "left_semi")
        # Written before the files it was read from are replaced.
        counts = materialize(quality.merge_document_counts(before.drop("bucket"), counts))
    for table, name in ((counts, "documents"), (quality.canonical_from_counts(counts), "transactions")):
        dealt = table.select("*", bucket).repartition("chain", "bucket")
        writer = dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("chain", "bucket").parquet(os.path.join(path, name))


def read_merged_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``merge_transactions`` keeps: one row per (chain, hash) with its number of copies."""
    fields = [schemas.TRANSACTIONS[c] for c in quality.CANONICAL_COLUMNS]
    schema = T.StructType([*fields, T.StructField("copies", T.LongType())])
    return spark.read.schema(schema).parquet(os.path.join(path, "transactions")).select(*schema.names)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all runs that ``append_extract`` added."""
    columns = extract.TRANSACTION_COLUMNS
    return sinks.read_csv(spark, path, T.StructType([schemas.TRANSACTIONS[c] for c in columns])).select(*columns)


def publish_watchlists(labelled: DataFrame, folder: str) -> dict[str, str]:
    """Replace each chain's risk list ``outliers_<chain>.csv`` in ``folder``, even by an empty one.

    Returns chain → file.  Screening sees a list's old or new file, never none.
    """
    chains = [r["chain"] for r in labelled.select("chain").distinct().collect()]
    targets = {chain: f"{folder}/outliers_{chain}.csv" for chain in chains}
    lists = materialize(detection.watchlist_from_outliers(labelled))
    sinks.publish_per_group(lists.withColumnRenamed("address", "user_address"), "chain", targets, ["user_address"])
    return targets


def backfill_risk_lists(tx: DataFrame, folder: str) -> DataFrame:
    """(run_at, chain, address): the risk lists that a detection run after each past month would have published.

    A run happens at the first instant (UTC) after a month of
    ``item_timestamp`` and knows only the transactions ingested before.  Each
    writes its lists below ``folder``, one file per chain, even if empty.
    Repeating the backfill replaces them by the same.  The features of all runs
    come from one pass over the transactions.
    """
    spark, frames = tx.sparkSession, []
    month = F.trunc(F.to_date(F.substring("item_timestamp", 1, 10)), "month")
    runs = tx.select(F.add_months(month, 1).alias("run")).distinct().orderBy("run").collect()
    first_run = [F.when(F.col("item_timestamp") < f"{day}T00:00:00Z", i) for i, (day,) in enumerate(runs)]
    known = tx.withColumn("run", F.coalesce(F.lit(None).cast("int"), *first_run)).where(F.col("run").isNotNull())
    features = materialize(feature_versions(known, "run"))
    for i, (day,) in enumerate(runs):
        current = features.where((F.col("since") <= i) & (F.col("until").isNull() | (F.col("until") > i)))
        labelled = detection.forest_labels(current.drop("since", "until"))
        files = publish_watchlists(labelled, os.path.join(folder, str(day)))
        run_at = F.timestamp_seconds(F.unix_date(F.lit(day)) * 86400).alias("run_at")
        frames.append(read_risk_list_files(spark, files).select(run_at, "chain", "address"))
    return stack(spark, frames, "run_at timestamp, chain string, address string")


def _named(text: str) -> tuple[str, str]:
    name, found, location = text.partition("=")
    if not found:
        raise argparse.ArgumentTypeError(f"not of the form chain=location: {text}")
    return name, location


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Address features and outlier detection")
    sub = parser.add_subparsers(dest="job", required=True)
    f = sub.add_parser("features", help="transactions (Parquet) → feature table")
    f.add_argument("transactions")
    f.add_argument("output")
    d = sub.add_parser("detect", help="feature table → outlier table")
    d.add_argument("features")
    d.add_argument("output")
    cf = sub.add_parser("csv-features", help="one transaction CSV dataset per chain → feature table")
    cf.add_argument("output")
    cf.add_argument("inputs", nargs="+", type=_named, metavar="chain=location")
    cd = sub.add_parser("csv-detect", help="one feature file per chain → one outlier file per chain")
    cd.add_argument("output")
    cd.add_argument("inputs", nargs="+", type=_named, metavar="chain=file")
    e = sub.add_parser("append", help="add a dump of transaction documents to the running extract")
    e.add_argument("dump")
    e.add_argument("output")
    e.add_argument("run", help="name of the dump, such as its month")
    u = sub.add_parser("merge", help="upsert transactions (Parquet) into a table with one row per transaction")
    u.add_argument("transactions")
    u.add_argument("output")
    m = sub.add_parser("fit", help="feature table → saved detection model")
    m.add_argument("features")
    m.add_argument("model")
    a = sub.add_parser("apply", help="feature table and saved model → scores and labels")
    a.add_argument("features")
    a.add_argument("model")
    a.add_argument("output")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"chainsift-{args.job}")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
    if args.job == "features":
        feature_job(spark, args.transactions, args.output)
    elif args.job == "detect":
        detection_job(spark, args.features, args.output)
    elif args.job == "csv-features":
        csv_feature_job(spark, dict(args.inputs), args.output)
    elif args.job == "csv-detect":
        file_detection_job(spark, dict(args.inputs), args.output)
    elif args.job == "append":
        append_extract(spark, args.dump, args.output, args.run)
    elif args.job == "merge":
        merge_transactions(read_transactions(spark, args.transactions), args.output)
    elif args.job == "fit":
        detection.save_model(read_feature_table(spark, args.features), args.model)
    else:
        scored = detection.apply_model(read_feature_table(spark, args.features), args.model)
        sinks.write_parquet(scored, args.output, partition_by=["chain"])


if __name__ == "__main__":
    main()
