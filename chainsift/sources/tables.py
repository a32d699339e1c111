"""Readers for the source collections and intermediate tables.

Every reader takes the location from its caller and applies a declared
schema, so nothing is inferred and a column missing from the files reads
as NULL instead of failing.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainsift import schemas
from chainsift.sources.sinks import CSV_READ_OPTIONS


def table_path(base: str, name: str) -> str:
    """Location of a named table under a folder of Parquet tables."""
    return os.path.join(base, f"{name}.parquet")


def stack(spark: SparkSession, frames: list[DataFrame], schema: T.StructType | str) -> DataFrame:
    """All frames as one, empty but with its columns when there are none."""
    return reduce(DataFrame.unionByName, frames, spark.createDataFrame([], schema))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet files with a declared schema.

    Filters and projections applied later are pushed into the scan.
    """
    return spark.read.schema(schema).parquet(path)


def read_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the known source collections from a folder of Parquet tables."""
    return read_parquet(spark, table_path(base, name), schemas.SOURCES[name])


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Raw transaction documents with their declared schema."""
    return read_parquet(spark, path, schemas.TRANSACTIONS)


def read_transactions_csv(spark: SparkSession, path: str, chain: str | None = None) -> DataFrame:
    """Transactions from headered CSV files, as a chain's transaction export.

    Columns are matched by header name; amounts stay text, and whole numbers
    may carry a decimal part.  When the files carry no chain column,
    ``chain`` names it.
    """
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    cols = []
    for field in schemas.TRANSACTIONS.fields:
        if field.name in raw.columns:
            value = F.col(field.name).try_cast(field.dataType)
            if isinstance(field.dataType, (T.LongType, T.IntegerType)):
                value = F.coalesce(value, F.col(field.name).try_cast("double").try_cast(field.dataType))
            cols.append(value.alias(field.name))
        elif field.name == "chain" and chain is not None:
            cols.append(F.lit(chain).alias("chain"))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a document dump (JSON lines) in parallel with a declared schema.

    Nested values that the schema declares as strings are kept as their JSON
    text, so they round-trip unchanged.
    """
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def read_raw_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a JSON-lines dump as one untouched text column ``doc``."""
    return spark.read.text(path).withColumnRenamed("value", "doc")


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Scan a whole relational table in parallel range partitions.

    The bounds only decide how the range of ``partition_column`` is split;
    rows outside them are still read by the first and last partitions.
    """
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )


def read_feature_file(spark: SparkSession, path: str, chain: str | None = None) -> DataFrame:
    """Read a headered feature CSV (address and 17 features, in any order) with declared types.

    An empty address field reads back as NULL, the address of contract
    creations.  ``chain`` adds the chain column when the file has none.
    """
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    df = raw.select(*[F.col(f.name).cast(f.dataType) for f in schemas.FEATURE_FILE.fields])
    if chain is not None:
        df = df.select(F.lit(chain).alias("chain"), *df.columns)
    return df


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table written as Parquet partitioned by chain."""
    return spark.read.schema(schemas.FEATURE_TABLE).parquet(path)


def read_risk_list_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read one headered risk-list file per chain into (chain, address); without files, an empty list.

    The first column of each file is the address; the header is skipped.
    """
    frames = []
    for chain, path in paths.items():
        df = spark.read.options(**CSV_READ_OPTIONS).csv(path)
        first = df.columns[0]
        frames.append(df.select(F.lit(chain).alias("chain"), F.col(first).alias("address")))
    out = stack(spark, frames, "chain string, address string")
    return out.where(F.col("address").isNotNull()).distinct()
