"""Writers for extracts, feature tables, outlier files and risk lists.

CSV output always carries one header line per part file.  Nested values
are kept as JSON text, so a CSV written here reads back unchanged with
the same declared schema.  Single-file hand-overs are written to a
temporary folder beside the target and renamed into place, so a reader
never sees a half-written file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that make every value read back unchanged: quote text that
# holds separators, quotes or newlines; write NULL as an empty field and
# the empty string as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On reading, an unquoted empty field is NULL and a quoted one ("") is the
# empty string; the read-side null token is a character that never occurs,
# so it cannot turn "" into NULL.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def encode_nested(df: DataFrame) -> DataFrame:
    """Turn struct, array and map columns into JSON text for CSV output."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> None:
    """Write a headered CSV dataset (one header per part file), in parallel."""
    writer = encode_nested(df).write.mode(mode).options(**CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def append_csv(df: DataFrame, path: str, columns: list[str]) -> None:
    """Append records under a fixed column list; absent columns are written empty."""
    present = set(df.columns)
    cols = [F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns]
    write_csv(df.select(*cols), path, mode="append")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a dataset written by :func:`write_csv` back with its declared schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> None:
    """Write a Parquet table, optionally partitioned (for example by chain)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def publish_single_csv(df: DataFrame, target: str) -> None:
    """Publish a small result as exactly one headered CSV file at ``target``.

    The rows are written to a fresh temporary folder beside the target,
    then the one part file is renamed over the target, so readers see the
    old file or the new one, never a partial one.  The temporary folder is
    removed afterwards.  Only for results that fit one task, such as one
    chain's feature table or risk list.
    """
    spark = df.sparkSession
    jvm, fs, target_path = _hadoop_fs(spark, target)
    staging = target_path.getParent().toString() + f"/._staging-{uuid.uuid4().hex}"
    write_csv(df.coalesce(1), staging)
    staging_path = jvm.org.apache.hadoop.fs.Path(staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    # One rename that replaces the target, so it exists at all times.
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf)
    context.rename(fs.makeQualified(parts[0]), fs.makeQualified(target_path), options)
    fs.delete(staging_path, True)


def publish_per_group(df: DataFrame, key: str, targets: dict[str, str], columns: list[str]) -> None:
    """Publish each group's rows (``key`` = group) as one headered CSV file.

    ``targets`` maps a group value to its file.  Groups are few (chains),
    each file is written by its own small job.
    """
    for value, target in targets.items():
        publish_single_csv(df.where(F.col(key) == value).select(*columns), target)
