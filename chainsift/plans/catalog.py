"""Ready-to-run queries over a folder of source tables.

Each function takes a session and a folder holding the source
collections as Parquet (``transactions.parquet``, ``wallets.parquet``, …)
and returns a DataFrame.  Queries that must leave files behind (extracts,
published feature files, outlier lists) write them under a fresh folder
in the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift import schemas
from chainsift.operators import activity, detect, extract, features, forest, lof, quality, screen
from chainsift.operators.dossier import listed_address_dossier as _dossier
from chainsift.operators.holdings import token_holdings as _token_holdings
from chainsift.operators.reach import risk_distance as _risk_distance
from chainsift.operators.trails import trace_listed_funds as _trace_listed_funds
from chainsift.operators.transactions import transaction_addresses as _addresses
from chainsift.operators.transactions import transaction_legs, typed_transactions as _typed
from chainsift.plans import detection, jobs
from chainsift.session import materialize, work_path
from chainsift.sources import sinks
from chainsift.sources.tables import read_risk_list_files, read_source, table_path

#: Columns of the transaction extract that the feature job is handed as CSV.
CSV_COLUMNS = [
    "_id",
    "block_number",
    "block_timestamp",
    "from_address",
    "gas",
    "gas_price",
    "hash",
    "to_address",
    "value",
    "receipt_status",
]


#: Transactions ingested before this time are the first batch of incremental
#: runs, and what the saved detection model knows.
INCREMENT_SPLIT = "2023-12-01T00:00:00Z"


def _write_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a Parquet table and continue from the written copy (even if empty)."""
    sinks.write_parquet(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# ---------------------------------------------------------------------------
# Address features


def _tx(spark: SparkSession, base: str) -> DataFrame:
    return read_source(spark, base, "transactions")


def address_features(spark: SparkSession, base: str) -> DataFrame:
    """The 17 features of every address on every chain (the feature job)."""
    out = work_path(spark, "address_features")
    return jobs.feature_job(spark, table_path(base, "transactions"), out).select(
        "chain", "user_address", *schemas.FEATURES
    )


def address_features_all_chains(spark: SparkSession, base: str) -> DataFrame:
    """The 17 features per address over all chains together."""
    return features.address_features(_tx(spark, base), by=[])


def address_features_since_cutoff(spark: SparkSession, base: str) -> DataFrame:
    """Extract transactions from the cutoff, then compute features on the extract."""
    root = work_path(spark, "address_features_since_cutoff")
    jobs.chained_feature_job(
        spark, table_path(base, "transactions"), os.path.join(root, "extract"), os.path.join(root, "features")
    )
    written = sinks.read_csv(spark, os.path.join(root, "features"), schemas.CHAIN_FEATURE_FILES)
    return written.select("chain", "user_address", *schemas.FEATURES)


def transaction_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Every sender or recipient per chain, NULL included."""
    return _addresses(_tx(spark, base))


def address_degree(spark: SparkSession, base: str) -> DataFrame:
    """Transactions received and sent per address and chain."""
    legs = transaction_legs(_tx(spark, base))
    known = F.col("user_address").isNotNull()
    # The NULL address (contract creations) is listed with zero counts.
    return legs.groupBy("chain", F.col("address").alias("user_address")).agg(
        *[
            F.when(known, F.count_if(F.col("direction") == d)).otherwise(F.lit(0)).cast("bigint").alias(name)
            for d, name in (("in", "user_in_degree"), ("out", "user_out_degree"))
        ]
    )


def address_unique_degree(spark: SparkSession, base: str) -> DataFrame:
    """Distinct counterparties per address, chain and direction."""
    return features.unique_degree(_tx(spark, base))


def approx_unique_degree(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct counterparties (HyperLogLog, under 1% relative deviation).

    A sketch starts small and grows with what it has seen, so the many addresses
    with few counterparties take little memory.
    """
    legs = transaction_legs(_tx(spark, base))
    # Sketches skip empty texts.
    seen = F.concat(F.lit("="), "counterparty")
    return legs.groupBy("chain", F.col("address").alias("user_address"), "direction").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(seen, 14)).alias("unique_degree_est")
    )


def _stats(spark: SparkSession, base: str) -> DataFrame:
    return features.value_statistics(_tx(spark, base))


def address_mean_value(spark: SparkSession, base: str) -> DataFrame:
    """Mean amount per address, chain and direction."""
    return _stats(spark, base).select(
        "chain", "user_address", "direction", F.col("mean").alias("mean_value")
    )


def address_stddev_value(spark: SparkSession, base: str) -> DataFrame:
    """Sample deviation of amounts per address, chain and direction."""
    return _stats(spark, base).select(
        "chain", "user_address", "direction", F.col("stddev").alias("stddev_value")
    )


def address_total_value(spark: SparkSession, base: str) -> DataFrame:
    """Total amount per address, chain and direction."""
    return _stats(spark, base).select(
        "chain", "user_address", "direction", F.col("total").alias("total_value")
    )


def address_per_timestamp(spark: SparkSession, base: str) -> DataFrame:
    """Legs per distinct block time per address, chain and direction."""
    return features.per_timestamp(_tx(spark, base))


def address_transaction_rate(spark: SparkSession, base: str) -> DataFrame:
    """The transaction-rate feature: the same ratio as per-timestamp."""
    return features.per_timestamp(_tx(spark, base)).withColumnRenamed(
        "per_timestamp", "transaction_rate"
    )


def address_balance(spark: SparkSession, base: str) -> DataFrame:
    """Amount each sender sent to the NULL recipient or the literal '0'."""
    return features.balance(_tx(spark, base))


def address_max_gap(spark: SparkSession, base: str) -> DataFrame:
    """Longest gap between consecutive block times per address, chain and direction."""
    return features.max_gap(_tx(spark, base)).withColumn("max_gap", F.col("max_gap").cast("bigint"))


def address_velocity(spark: SparkSession, base: str) -> DataFrame:
    """Total amount / longest gap per address, chain and direction."""
    return features.velocity_acceleration(_tx(spark, base)).select(
        "chain", "user_address", "direction", "velocity"
    )


def address_acceleration(spark: SparkSession, base: str) -> DataFrame:
    """Velocity / longest gap per address, chain and direction."""
    return features.velocity_acceleration(_tx(spark, base)).select(
        "chain", "user_address", "direction", "acceleration"
    )


def counterparties_last_30_days(spark: SparkSession, base: str) -> DataFrame:
    """Different counterparties in the last 30 days, per address, direction and active day, from daily summaries."""
    daily = features.daily_counterparties(_tx(spark, base))
    stored = _write_read(daily, work_path(spark, "daily_counterparties"), ["day"])
    return features.recent_counterparties(stored, 30)


def inter_arrival_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Seconds since the previous leg of the same address and direction."""
    return features.inter_arrival_gaps(_tx(spark, base))


def cross_chain_address_activity(spark: SparkSession, base: str) -> DataFrame:
    """Addresses active on two or more chains."""
    return activity.cross_chain_activity(_tx(spark, base))


# ---------------------------------------------------------------------------
# Transaction quality


def typed_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Transactions cast once into declared types."""
    return _typed(_tx(spark, base))


def transaction_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rows that fail validation, with reasons; clean and quarantined tables are written."""
    root = work_path(spark, "transaction_quarantine")
    clean, quarantined = quality.split_quarantine(_tx(spark, base))
    sinks.write_parquet(clean, os.path.join(root, "clean"), partition_by=["chain"])
    written = _write_read(quarantined, os.path.join(root, "quarantine"), ["chain"])
    return quality.quarantine_report(written)


def canonical_transactions(spark: SparkSession, base: str) -> DataFrame:
    """One row per (chain, hash), upserted into a lasting table."""
    path = work_path(spark, "canonical_transactions")
    jobs.merge_transactions(_tx(spark, base), path, buckets=8)
    return jobs.read_merged_transactions(spark, path)


# ---------------------------------------------------------------------------
# Detection


def _features(spark: SparkSession, base: str) -> DataFrame:
    return features.address_features(_tx(spark, base))


def _saved_features(spark: SparkSession, base: str) -> DataFrame:
    """The feature table, computed once for jobs that read it more than once."""
    return materialize(_features(spark, base))


def feature_profile(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, deviation, min and max per chain and feature."""
    return detect.feature_profile(_features(spark, base))


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    """The 17 features standardized per chain."""
    return detect.standardize(_saved_features(spark, base))


def _stand_in_scores(spark: SparkSession, base: str) -> DataFrame:
    f = _features(spark, base)
    return f.select(
        "chain",
        "user_address",
        (F.col("user_in_degree") + F.col("user_out_degree")).cast("double").alias("score"),
    )


def label_outliers_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Top 1% per chain by a stand-in score (total degree), exact quantile rule."""
    labelled = detect.label_by_threshold(_stand_in_scores(spark, base))
    return labelled.select("chain", "user_address", "score", "threshold", "label")


def approx_outlier_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Top 1% per chain by total degree, with an approximate quantile."""
    labelled = detect.label_by_threshold(_stand_in_scores(spark, base), exact=False)
    return labelled.select("chain", "user_address", "score", "threshold", "label")


def isolation_forest_model(spark: SparkSession, base: str) -> DataFrame:
    """Fitted isolation trees per chain, persisted as a node table."""
    z = detect.standardize(_saved_features(spark, base))
    model = forest.fit_isolation_forest(materialize(z), schemas.FEATURES)
    return _write_read(model, work_path(spark, "isolation_forest_model"), ["chain"])


def isolation_forest_scores(spark: SparkSession, base: str) -> DataFrame:
    """Anomaly score of every address per chain."""
    z = materialize(detect.standardize(_saved_features(spark, base)))
    model = materialize(forest.fit_isolation_forest(z, schemas.FEATURES))
    return forest.isolation_scores(z, model, schemas.FEATURES).select("chain", "user_address", "score")


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    return detection.forest_labels(_saved_features(spark, base))


def detect_outliers(spark: SparkSession, base: str) -> DataFrame:
    """The detection job: outliers with their unscaled features."""
    root = work_path(spark, "detect_outliers")
    fpath, opath = os.path.join(root, "features"), os.path.join(root, "outliers")
    sinks.write_parquet(_features(spark, base), fpath, partition_by=["chain"])
    jobs.detection_job(spark, fpath, opath)
    return sinks.read_csv(spark, opath, schemas.CHAIN_FEATURE_FILES).select(
        "chain", "user_address", *schemas.FEATURES
    )


def outlier_map(spark: SparkSession, base: str) -> DataFrame:
    """Two principal components and the forest label for every address."""
    table = _saved_features(spark, base)
    return detection.outlier_map(table, detection.forest_labels(table))


def outlier_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows, inliers and outliers per chain."""
    return detection.outlier_counts(_labelled(spark, base))


def outlier_watchlist(spark: SparkSession, base: str) -> DataFrame:
    """Detected outliers published as per-chain risk lists."""
    lists = jobs.publish_watchlists(_labelled(spark, base), work_path(spark, "outlier_watchlist"))
    return read_risk_list_files(spark, lists)


def csv_feature_detection(spark: SparkSession, base: str) -> DataFrame:
    """Outliers found from the published feature files alone."""
    root = work_path(spark, "csv_feature_detection")
    files = _published_features(spark, base, root)
    found = jobs.file_detection_job(spark, files, os.path.join(root, "outliers"))
    return jobs.read_feature_files(spark, found)


def csv_transaction_features(spark: SparkSession, base: str) -> DataFrame:
    """The 17 features, computed from one transaction CSV dataset per chain."""
    root = work_path(spark, "csv_transaction_features")
    rows = _tx(spark, base).select("chain", *CSV_COLUMNS)
    times = F.concat(F.col("block_timestamp").cast("string"), F.lit(".0"))
    sinks.write_csv(rows.withColumn("block_timestamp", times), os.path.join(root, "extract"), partition_by=["chain"])
    chains = [r["chain"] for r in rows.select("chain").distinct().collect()]
    inputs = {c: os.path.join(root, "extract", f"chain={c}") for c in chains}
    return jobs.csv_feature_job(spark, inputs, os.path.join(root, "features"))


def address_features_by_token(spark: SparkSession, base: str) -> DataFrame:
    """The 17 address features over token transfers, per token contract."""
    transfers = read_source(spark, base, "token_transfers").withColumn("_id", F.col("transaction_hash"))
    table = features.address_features(transfers, by=["chain", "contract_address"])
    return _write_read(table, work_path(spark, "address_features_by_token"), ["chain"])


def detect_with_saved_model(spark: SparkSession, base: str) -> DataFrame:
    """Score and label of every address now, by a model fitted on the transactions before ``INCREMENT_SPLIT``."""
    tx, model = _tx(spark, base), work_path(spark, "saved_model")
    earlier = tx.where(F.col("item_timestamp") < INCREMENT_SPLIT)
    detection.save_model(materialize(features.address_features(earlier)), model)
    return detection.apply_model(features.address_features(tx), model)


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far all addresses have moved from those that ``detect_with_saved_model`` is fitted on."""
    tx = _tx(spark, base)
    earlier = features.address_features(tx.where(F.col("item_timestamp") < INCREMENT_SPLIT))
    return detect.feature_drift(earlier, features.address_features(tx))


def outlier_reasons(spark: SparkSession, base: str) -> DataFrame:
    """How far each feature of each detected outlier lies from its chain's normal."""
    table = _saved_features(spark, base)
    flagged = detection.outliers(table, detection.forest_labels(table))
    return detection.outlier_reasons(flagged, detect.scaling(table))


def pca_projection(spark: SparkSession, base: str) -> DataFrame:
    """Top two principal components of the standardized features per chain."""
    z = detect.standardize(_saved_features(spark, base))
    return detect.pca_project(z).select("chain", "user_address", "pc1", "pc2")


def _published_features(spark: SparkSession, base: str, root: str) -> dict[str, str]:
    """Publish each chain's feature file below ``root``; returns chain → file."""
    table = jobs.feature_job(spark, table_path(base, "transactions"), os.path.join(root, "table"))
    chains = [r["chain"] for r in table.select("chain").distinct().collect()]
    targets = {c: os.path.join(root, "files", f"features_{c}.csv") for c in chains}
    jobs.publish_feature_files(table, targets)
    return targets


def publish_feature_file(spark: SparkSession, base: str) -> DataFrame:
    """One headered CSV file per chain, written atomically, read back."""
    files = _published_features(spark, base, work_path(spark, "publish_feature_file"))
    return jobs.read_feature_files(spark, files)


# ---------------------------------------------------------------------------
# Extracts


def _extract_and_read(spark: SparkSession, df: DataFrame, name: str, schema=None) -> DataFrame:
    path = work_path(spark, name)
    sinks.write_csv(df, path)
    return sinks.read_csv(spark, path, schema or df.schema)


def extract_wallets(spark: SparkSession, base: str) -> DataFrame:
    """Wallets on three chains with daily transactions and balance logs; 19 columns."""
    return _extract_and_read(
        spark, extract.extract_wallets(read_source(spark, base, "wallets")), "extract_wallets"
    )


def extract_multichain_wallets(spark: SparkSession, base: str) -> DataFrame:
    """Cross-chain wallets with the required logs; 21 columns."""
    df = extract.extract_multichain_wallets(read_source(spark, base, "multichain_wallets"))
    return _extract_and_read(spark, df, "extract_multichain_wallets")


def extract_contracts(spark: SparkSession, base: str) -> DataFrame:
    """Smart contracts on three chains; 26 columns."""
    df = extract.extract_contracts(read_source(spark, base, "smart_contracts"))
    return _extract_and_read(spark, df, "extract_contracts")


def extract_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Transactions from the cutoff on, 11 columns, written as Parquet by chain."""
    path = work_path(spark, "extract_transactions")
    return _write_read(extract.extract_transactions(_tx(spark, base)), path, ["chain"])


def extract_lending_events(spark: SparkSession, base: str) -> DataFrame:
    """Lending events from the cutoff on; 10 columns."""
    df = extract.extract_lending_events(read_source(spark, base, "lending_events"))
    return _extract_and_read(spark, df, "extract_lending_events")


def extract_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token metadata, unfiltered; 10 columns."""
    return _extract_and_read(
        spark, extract.extract_tokens(read_source(spark, base, "tokens")), "extract_tokens"
    )


def extract_token_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Every token transfer, copied whole."""
    path = work_path(spark, "extract_token_transfers")
    return _write_read(extract.extract_token_transfers(read_source(spark, base, "token_transfers")), path)


def capped_transaction_extract(spark: SparkSession, base: str) -> DataFrame:
    """At most 100,000 transactions from the cutoff on, the smallest document ids."""
    return extract.extract_transactions(_tx(spark, base), limit=100_000)


def contract_token_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Token transfers of the extracted smart contracts."""
    contracts = extract.extract_contracts(read_source(spark, base, "smart_contracts"))
    transfers = extract.extract_token_transfers(read_source(spark, base, "token_transfers"))
    return extract.restrict_to_contracts(transfers, contracts)


def extract_profile(spark: SparkSession, base: str) -> DataFrame:
    """Row and column counts of each source and its extract."""
    src = {name: read_source(spark, base, name) for name in (
        "wallets", "multichain_wallets", "smart_contracts", "transactions",
        "lending_events", "tokens", "token_transfers",
    )}
    # The source's own columns, as stored.
    raw = {name: spark.read.parquet(table_path(base, name)) for name in src}
    extracts = {
        "wallets": extract.extract_wallets(src["wallets"]),
        "multichain_wallets": extract.extract_multichain_wallets(src["multichain_wallets"]),
        "smart_contracts": extract.extract_contracts(src["smart_contracts"]),
        "transactions": extract.extract_transactions(src["transactions"]),
        "lending_events": extract.extract_lending_events(src["lending_events"]),
        "tokens": extract.extract_tokens(src["tokens"]),
        "token_transfers": extract.extract_token_transfers(src["token_transfers"]),
    }
    datasets = {}
    for name in src:
        datasets[(name, "source")] = raw[name]
        datasets[(name, "extract")] = extracts[name]
    return extract.profile(datasets)


# ---------------------------------------------------------------------------
# Screening


def _watchlist(spark: SparkSession, base: str) -> DataFrame:
    return screen.build_watchlist(read_source(spark, base, "watchlist_rows"))


def build_watchlist(spark: SparkSession, base: str) -> DataFrame:
    """Risk-list file lines → one row per (chain, address)."""
    return _watchlist(spark, base)


def validate_requests(spark: SparkSession, base: str) -> DataFrame:
    """The first missing required field of each screening request."""
    return screen.validate_requests(read_source(spark, base, "screening_requests")).select(
        "request_id", "error"
    )


def screen_requests(spark: SparkSession, base: str) -> DataFrame:
    """Answer every screening request against its chain's risk list."""
    return screen.screen_requests(
        read_source(spark, base, "screening_requests"), _watchlist(spark, base)
    )


def _monitored(spark: SparkSession, base: str) -> DataFrame:
    return read_source(spark, base, "monitored_wallets")


def screen_with_published_lists(spark: SparkSession, base: str) -> DataFrame:
    """Answers to screening requests from the risk-list files that detection has just published."""
    lists = jobs.publish_watchlists(_labelled(spark, base), work_path(spark, "published_lists"))
    return screen.screen_requests(
        read_source(spark, base, "screening_requests"),
        read_risk_list_files(spark, lists),
        inbound="Warning!!! This transaction from {address} is risky.",
        outbound="Warning!!! This transaction to {address} is risky.",
    )


def watchlist_changes(spark: SparkSession, base: str) -> DataFrame:
    """Addresses that entered or left each chain's risk list from one detection run to the next."""
    return screen.watchlist_changes(spark.read.parquet(table_path(base, "watchlist_runs")))


def late_warnings(spark: SparkSession, base: str) -> DataFrame:
    """Earlier screening requests whose counterparty a later detection run has listed."""
    runs = spark.read.parquet(table_path(base, "watchlist_runs"))
    return screen.late_warnings(read_source(spark, base, "screening_requests"), runs)


def risk_distance(spark: SparkSession, base: str) -> DataFrame:
    """How many transactions every address is away from a listed one."""
    return _risk_distance(_tx(spark, base), _watchlist(spark, base))


def trace_listed_funds(spark: SparkSession, base: str) -> DataFrame:
    """The transfer that could first have brought money of a listed address to each other address."""
    return _trace_listed_funds(_tx(spark, base), _watchlist(spark, base))


def listed_address_dossier(spark: SparkSession, base: str) -> DataFrame:
    """What all extracts know about each listed address."""
    names = ["transactions", "token_transfers", "lending_events", "wallets", "smart_contracts"]
    return _dossier(_watchlist(spark, base), *[read_source(spark, base, name) for name in names])


def backfill_risk_lists(spark: SparkSession, base: str) -> DataFrame:
    """The risk lists that detection would have published after each past month."""
    return jobs.backfill_risk_lists(_tx(spark, base), work_path(spark, "backfill_risk_lists"))


def token_holdings(spark: SparkSession, base: str) -> DataFrame:
    """How much of each token every address holds, and what it is worth."""
    return _token_holdings(read_source(spark, base, "token_transfers"), read_source(spark, base, "tokens"))


def daily_wallet_activity(spark: SparkSession, base: str) -> DataFrame:
    """Activity per wallet document and day, from the documents' nested daily series."""
    return activity.daily_wallet_activity(read_source(spark, base, "wallets"))


def wallet_worth_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Daily balance, deposits and debt of every wallet, from the change logs in its document."""
    return activity.wallet_worth_by_day(read_source(spark, base, "wallets"))


def screen_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Alerts for monitored wallets dealing with listed addresses."""
    return screen.screen_transactions(_tx(spark, base), _monitored(spark, base), _watchlist(spark, base))


def screen_transactions_lowercase(spark: SparkSession, base: str) -> DataFrame:
    """Screening with every address lower-cased first."""
    return screen.screen_transactions(
        _tx(spark, base), _monitored(spark, base), _watchlist(spark, base), lowercase=True
    )


def screen_token_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Alerts for token transfers with listed addresses."""
    return screen.screen_token_transfers(
        read_source(spark, base, "token_transfers"), _monitored(spark, base), _watchlist(spark, base)
    )


def counterparty_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Per monitored wallet and chain: dealings with listed addresses."""
    return screen.counterparty_exposure(
        _tx(spark, base), _monitored(spark, base), _watchlist(spark, base)
    )


def daily_watchlist_hits(spark: SparkSession, base: str) -> DataFrame:
    """Alerts per chain, UTC day and direction."""
    return screen.daily_hits(_tx(spark, base), _monitored(spark, base), _watchlist(spark, base))


# ---------------------------------------------------------------------------
# Incremental maintenance

def incremental_address_features(spark: SparkSession, base: str) -> DataFrame:
    """Build the feature table from a first batch, then merge a second one.

    Only the addresses the second batch touches get new rows; the merge
    state (value moments, counterparty pairs, per-day time summaries) is
    kept beside the feature table.
    """
    from chainsift.streaming import jobs as stream_jobs

    root = work_path(spark, "incremental_address_features")
    state, table = os.path.join(root, "state"), os.path.join(root, "features")
    tx = _tx(spark, base)
    first = F.col("item_timestamp") < F.lit(INCREMENT_SPLIT)
    stream_jobs.update_features(tx.where(first), 0, state, table)
    stream_jobs.update_features(tx.where(~first | F.col("item_timestamp").isNull()), 1, state, table)
    return stream_jobs.read_features(spark, table)


# ---------------------------------------------------------------------------
# Local outlier factor


def _lof_labels(table: DataFrame, approximate: bool) -> DataFrame:
    z = materialize(detect.standardize(table))
    scores = lof.local_outlier_factor(z, schemas.FEATURES, approximate=approximate)
    return detect.label_by_threshold(scores, "lof")


def local_outlier_factor(spark: SparkSession, base: str) -> DataFrame:
    """LOF with 100 neighbours per chain, exact neighbour search, and 1% labels."""
    return _lof_labels(_saved_features(spark, base), False).select("chain", "user_address", "lof", "label")


def approx_local_outlier_factor(spark: SparkSession, base: str) -> DataFrame:
    """LOF with approximate neighbours, searched near the nearest pivots."""
    return _lof_labels(_saved_features(spark, base), True).select("chain", "user_address", "lof", "label")


def detect_outliers_lof(spark: SparkSession, base: str) -> DataFrame:
    """The LOF detection job: flagged rows with their unscaled features, written as CSV."""
    table = _saved_features(spark, base)
    rows = detection.outliers(table, _lof_labels(table, False))
    path = work_path(spark, "detect_outliers_lof")
    sinks.write_csv(rows, path, partition_by=["chain"])
    return sinks.read_csv(spark, path, schemas.CHAIN_FEATURE_FILES).select("chain", "user_address", *schemas.FEATURES)


# ---------------------------------------------------------------------------
# End to end


def end_to_end_screening(spark: SparkSession, base: str) -> DataFrame:
    """Raw transactions → features → forest outliers → risk lists → alerts.

    One application: the feature table and the labelled rows are written
    once under the checkpoint folder, the risk lists are the detected
    outliers, and monitored wallets are screened against them.
    """
    root = work_path(spark, "end_to_end_screening")
    table = jobs.feature_job(spark, table_path(base, "transactions"), os.path.join(root, "features"))
    labelled = detection.forest_labels(table)
    lists = detection.watchlist_from_outliers(labelled)
    watchlist = _write_read(lists, os.path.join(root, "lists"), ["chain"])
    alerts = screen.screen_transactions(_tx(spark, base), _monitored(spark, base), watchlist)
    return screen.with_alert_id(alerts)
