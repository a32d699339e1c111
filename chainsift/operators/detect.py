"""Feature statistics, standardization, outlier thresholds and PCA.

Everything here is an aggregate per chain followed by column arithmetic.
Only per-chain statistics (a few numbers per chain and feature) reach the
driver; no chain's rows are ever gathered in one task.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainsift import schemas
from chainsift.session import materialize

# A deviation at most this fraction of a column's largest magnitude is
# rounding noise of a constant column: such a column standardizes to 0.
CONSTANT_TOLERANCE = 1e-12

# Share of rows labelled as outliers.
CONTAMINATION = 0.01

# Rank accuracy of the approximate quantile sketch: the rank error is at
# most n / accuracy.
APPROX_ACCURACY = 10000


def feature_profile(features: DataFrame, cols: list[str] | None = None, by: list[str] | None = None) -> DataFrame:
    """Per group and feature: rows, mean, population deviation, min and max.

    One aggregate over the table; the result is unpivoted to one row per
    (group, feature).
    """
    cols = cols or schemas.FEATURES
    by = ["chain"] if by is None else by
    aggs = [F.count(F.lit(1)).alias("num_rows")]
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.avg(x).alias(f"mean_{i}"),
            F.stddev_pop(x).alias(f"sd_{i}"),
            F.min(x).alias(f"min_{i}"),
            F.max(x).alias(f"max_{i}"),
        ]
    wide = features.groupBy(*by).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"mean_{i}").alias("mean"),
                F.col(f"sd_{i}").alias("stddev"),
                F.col(f"min_{i}").alias("min_value"),
                F.col(f"max_{i}").alias("max_value"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(*by, "num_rows", F.inline(rows)).select(
        *by, "feature", "num_rows", "mean", "stddev", "min_value", "max_value"
    )


def scaling(features: DataFrame, cols: list[str] | None = None, by: list[str] | None = None) -> DataFrame:
    """One row per group: ``mean_<column>`` and ``deviation_<column>`` (population).

    The deviation is NULL where the column is constant, or within rounding
    noise of that relative to its magnitude.
    """
    cols = cols or schemas.FEATURES
    by = ["chain"] if by is None else by
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        sd = F.stddev_pop(x)
        varies = (sd > 0) & (sd > F.max(F.abs(x)) * F.lit(CONSTANT_TOLERANCE))
        aggs += [F.avg(x).alias(f"mean_{c}"), F.when(varies, sd).alias(f"deviation_{c}")]
    return features.groupBy(*by).agg(*aggs)


def rescale(
    features: DataFrame, statistics: DataFrame, cols: list[str] | None = None, by: list[str] | None = None
) -> DataFrame:
    """z = (x − mean) / deviation by the given ``scaling``; 0 where the deviation is NULL.

    The statistics hold one row per group, so they are sent to every task.
    """
    cols = cols or schemas.FEATURES
    by = ["chain"] if by is None else by
    joined = features.join(F.broadcast(statistics), by, "left") if by else features.crossJoin(F.broadcast(statistics))
    z = [
        F.coalesce((F.col(c).cast("double") - F.col(f"mean_{c}")) / F.col(f"deviation_{c}"), F.lit(0.0)).alias(c)
        for c in cols
    ]
    return joined.select(*[c for c in features.columns if c not in cols], *z)


def standardize(features: DataFrame, cols: list[str] | None = None, by: list[str] | None = None) -> DataFrame:
    """Rows scaled to mean 0 and population deviation 1 per group and column; constant columns become 0.

    ``features`` is read twice, for the statistics and for the rows.
    """
    return rescale(features, scaling(features, cols, by), cols, by)


def _bracket(df: DataFrame, value: str, q: float, by: list[str], accuracy: int, width: float = 2.0) -> DataFrame:
    """Per group: non-null count n and a value range that holds the q-quantile's neighbours."""
    delta = width / accuracy
    lo_q, hi_q = max(0.0, q - delta), min(1.0, q + delta)
    return df.groupBy(*by).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, [lo_q, hi_q], accuracy).alias("b"),
    ).select(*by, "n", F.col("b")[0].alias("lo"), F.col("b")[1].alias("hi"))


def interpolated_quantile(
    df: DataFrame,
    value: str,
    q: float,
    by: list[str] | None = None,
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Exact linearly interpolated q-quantile of ``value`` per group.

    With the group's non-null values sorted as s_0..s_{n-1} and
    p = q (n − 1), the quantile is s_⌊p⌋ + (p − ⌊p⌋)(s_⌈p⌉ − s_⌊p⌋), the
    default rule of NumPy.

    Exact without sorting a group: an approximate sketch brackets the two
    order statistics, rows below the bracket are only counted, and the
    values inside it (about 4n / accuracy distinct values, whatever the
    ties) are ranked.  Groups whose bracket misses are redone with brackets
    of four times the width until none does.  Only one row per group
    reaches the driver.
    Returns (by..., n, quantile).
    """
    by = ["chain"] if by is None else by
    spark = df.sparkSession
    rows, rest, width = [], df, 2.0
    while True:
        bounds_df = _bracket(rest, value, q, by, accuracy, width)
        bounds = spark.createDataFrame(bounds_df.collect(), bounds_df.schema)
        result = _refine(rest, value, q, by, bounds)
        found = result.collect()
        rows += [r for r in found if r["ok"]]
        misses = [tuple(r[b] for b in by) for r in found if not r["ok"]]
        if not misses:
            break
        keys = spark.createDataFrame(misses, result.select(*by).schema)
        rest, width = df.join(F.broadcast(keys), by, "left_semi"), 4 * width
    return spark.createDataFrame(rows, result.schema).select(*by, "n", "quantile")


def _refine(df: DataFrame, value: str, q: float, by: list[str], bounds: DataFrame) -> DataFrame:
    v = F.col(value)
    joined = df.where(v.isNotNull()).join(bounds, by)
    below = joined.groupBy(*by).agg(F.count_if(v < F.col("lo")).alias("below"))
    inside = (
        joined.where((v >= F.col("lo")) & (v <= F.col("hi")))
        .groupBy(*by, v.alias("x"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    w = Window.partitionBy(*by).orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("end", F.sum("c").over(w)).withColumn("start", F.col("end") - F.col("c"))
    g = bounds.join(below, by, "left").withColumn("below", F.coalesce("below", F.lit(0)))
    g = g.withColumn("p", F.lit(q) * (F.col("n") - 1))
    g = g.withColumn("r0", F.floor("p")).withColumn("r1", F.ceil("p"))
    r = ranked.join(g.select(*by, "below", "r0", "r1"), by)
    pos0 = (F.col("r0") - F.col("below") >= F.col("start")) & (F.col("r0") - F.col("below") < F.col("end"))
    pos1 = (F.col("r1") - F.col("below") >= F.col("start")) & (F.col("r1") - F.col("below") < F.col("end"))
    picks = r.groupBy(*by).agg(
        F.max(F.when(pos0, F.col("x"))).alias("s0"),
        F.max(F.when(pos1, F.col("x"))).alias("s1"),
    )
    out = g.join(picks, by, "left")
    quantile = F.col("s0") + (F.col("p") - F.col("r0")) * (F.col("s1") - F.col("s0"))
    ok = (F.col("n") == 0) | (F.col("s0").isNotNull() & F.col("s1").isNotNull())
    return out.select(*by, "n", F.when(F.col("n") > 0, quantile).alias("quantile"), ok.alias("ok"))


def label_by_threshold(
    scored: DataFrame,
    score: str = "score",
    contamination: float = CONTAMINATION,
    by: list[str] | None = None,
    exact: bool = True,
) -> DataFrame:
    """Label −1 when the score is strictly above the group's (1 − c) quantile, else 1.

    Ties at the threshold are inliers, so fewer than c·n rows, or none, may
    be flagged.  ``exact=False`` takes the threshold straight from the
    approximate sketch (rank error at most n / 10,000) for very large groups.
    """
    by = ["chain"] if by is None else by
    q = 1.0 - contamination
    # The scores are read once for the threshold and once for the labels.
    scored = materialize(scored)
    if exact:
        thresholds = interpolated_quantile(scored, score, q, by).select(
            *by, F.col("quantile").alias("threshold")
        )
    else:
        thresholds = scored.groupBy(*by).agg(
            F.percentile_approx(score, q, APPROX_ACCURACY).cast("double").alias("threshold")
        )
    # One row per group, so the scored rows need no shuffle.
    out = scored.join(F.broadcast(thresholds), by, "left")
    label = F.when(F.col(score) > F.col("threshold"), F.lit(-1)).otherwise(F.lit(1))
    return out.withColumn("label", label.cast("int"))


def feature_drift(fitted: DataFrame, current: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per chain and feature, how far the ``current`` rows' distribution is from that of the ``fitted`` ones.

    ``drift`` is the largest difference, over all numbers x, between the shares
    of rows whose feature is at most x: 0 for equal distributions, at most 1,
    and NULL without fitted rows.  Values count to nine significant digits.

    Equal values are counted first.  The distinct ones are then dealt over
    tasks in order, and each task starts from the counts of those before it,
    so no chain is sorted in one task.
    """
    cols = cols or schemas.FEATURES
    keys = ["chain", "feature"]

    def values(rows: DataFrame, fitted: int) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in cols]
        return rows.select("chain", F.inline(F.array(*pairs))).select(
            *keys, F.format_string("%.8e", "x").cast("double").alias("x"), F.lit(fitted).alias("old"), F.lit(1 - fitted).alias("new")
        )

    counts = values(fitted, 1).union(values(current, 0)).groupBy(*keys, "x").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    counts = materialize(counts.repartitionByRange(*keys, "x").withColumn("part", F.spark_partition_id()))
    # One row per chain, feature and task.
    parts = counts.groupBy(*keys, "part").agg(F.sum("old").alias("part_old"), F.sum("new").alias("part_new"))
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *keys,
        "part",
        *[F.coalesce(F.sum(f"part_{c}").over(before), F.lit(0)).alias(f"{c}_before") for c in ("old", "new")],
        F.sum("part_old").over(whole).alias("num_fitted"),
        F.sum("part_new").over(whole).alias("num_current"),
    )
    upto = Window.partitionBy(*keys, "part").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    old, new = (
        F.try_divide(F.col(f"{c}_before") + F.sum(c).over(upto), F.col(total))
        for c, total in (("old", "num_fitted"), ("new", "num_current"))
    )
    shares = counts.join(parts, [*keys, "part"]).select(*keys, "num_fitted", "num_current", F.abs(old - new).alias("apart"))
    return shares.where("num_current > 0").groupBy(*keys).agg(
        F.max("num_fitted").alias("num_fitted"), F.max("num_current").alias("num_current"), F.max("apart").alias("drift")
    )


def _fix_sign(w: np.ndarray) -> np.ndarray:
    """Make the largest-magnitude entry positive (the first one on a tie)."""
    i = int(np.argmax(np.abs(w)))
    return -w if w[i] < 0 else w


def principal_axes(cov: np.ndarray, k: int) -> list[np.ndarray]:
    """Unit eigenvectors of the k largest eigenvalues, sign-normalized."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    return [_fix_sign(vecs[:, j]) for j in order]


def pca_project(
    standardized: DataFrame,
    cols: list[str] | None = None,
    k: int = 2,
    by: list[str] | None = None,
) -> DataFrame:
    """Project rows on their group's top ``k`` principal components.

    Rows are centred by column mean.  The covariance matrix is one
    aggregate per group (a 17 × 17 matrix), the eigen-decomposition runs
    on the driver on those few numbers, and the projection is column
    arithmetic.  Columns ``pc1`` … ``pck``.
    """
    cols = cols or schemas.FEATURES
    by = ["chain"] if by is None else by
    # Read twice: once for the covariance, once for the projection.
    standardized = materialize(standardized)
    d = len(cols)
    x = [F.col(c).cast("double") for c in cols]
    # Plain sums of products: one pass, d(d + 3)/2 double sums.  The input
    # is standardized (column means near 0), so forming the covariance as
    # E[x xᵀ] − m mᵀ loses no precision.
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(x[i]).alias(f"s{i}") for i in range(d)]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.sum(x[i] * x[j]).alias(f"p{i}_{j}"))
    stats = standardized.groupBy(*by).agg(*aggs).collect()
    coef_rows = []
    for row in stats:
        n = float(row["n"])
        means = np.array([(row[f"s{i}"] or 0.0) / n for i in range(d)])
        cov = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                v = (row[f"p{i}_{j}"] or 0.0) / n - means[i] * means[j]
                cov[i, j] = cov[j, i] = v
        axes = principal_axes(cov, k)
        coef_rows.append(
            tuple(row[b] for b in by)
            + tuple(float(m) for m in means)
            + tuple(float(a) for ax in axes for a in ax)
        )
    key_fields = [f for f in standardized.schema.fields if f.name in by]
    schema = T.StructType(
        key_fields
        + [T.StructField(f"m{i}", T.DoubleType()) for i in range(d)]
        + [T.StructField(f"w{a}_{i}", T.DoubleType()) for a in range(k) for i in range(d)]
    )
    # One row per group: bounded by the number of groups, never by rows.
    coefs = standardized.sparkSession.createDataFrame(coef_rows, schema)
    joined = standardized.join(F.broadcast(coefs), by, "left")
    pcs = []
    for a in range(k):
        terms = [(x[i] - F.col(f"m{i}")) * F.col(f"w{a}_{i}") for i in range(d)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        pcs.append(total.alias(f"pc{a + 1}"))
    keep = [c for c in standardized.columns if c not in cols]
    return joined.select(*keep, *pcs)


def max_outliers(n: int, contamination: float = CONTAMINATION) -> int:
    """Upper bound on rows the strict quantile rule can flag in a group of n."""
    return math.ceil(contamination * (n - 1)) if n > 0 else 0
