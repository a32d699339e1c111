"""Isolation forest (Liu, Ting and Zhou, ICDM 2008), fitted and applied with Spark.

Fitting, per chain:

1. A *pool* of ``trees × sample_size`` rows is taken: the rows with the
   smallest hash of (seed, chain, address).  Rows are first thinned with a
   hash threshold that keeps a little more than needed, so only the
   candidates are ranked; fitting costs the same whatever the table size.
2. Each tree's sample is ``sample_size`` pool rows drawn without
   replacement by a generator seeded with (seed, chain, tree) over the
   pool sorted by address: a uniform sample of the chain.
3. Trees grow in ``applyInPandas``, one group per chain holding only its
   bounded pool.  A node splits on a random feature that is not
   constant in it, at a uniform threshold between its minimum and maximum;
   growth stops at depth ⌈log2 ψ⌉, at one row, or when all rows are equal.

Every random choice comes from the seed, the chain, the tree and the
address order, so the model does not depend on partitioning or row order.

The model is a node table: at most ``trees × (2^(depth+1) − 1)`` rows per
chain (51,100 for 100 trees of 256 rows), whatever the data size.  Scoring
broadcasts it and walks all trees over Arrow batches in ``mapInPandas``.
"""

from __future__ import annotations

import hashlib
import math
import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainsift.functions.columns import hash_unit

try:
    from pyspark import cloudpickle
except ImportError:  # older layouts ship it as a top-level package
    import cloudpickle

# The grouped and batch functions below run in Python workers, which may
# not have this package installed: ship this module's code with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649

# Broadcast about this many nodes at once; larger models are applied in rounds.
MAX_MODEL_NODES = 5_000_000

NODE_FIELDS = [
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("sample_size", T.IntegerType()),
]


def average_path(m: np.ndarray | float) -> np.ndarray:
    """c(m): average path length of an unsuccessful search in a tree of m rows."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    out[m == 2] = 1.0
    big = m > 2
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


def _rng(seed: int, group: str, tree: int) -> np.random.Generator:
    digest = hashlib.sha256(f"{seed}|{group}|{tree}".encode()).digest()
    return np.random.default_rng(int.from_bytes(digest[:8], "little"))


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree; returns (node, depth, feature, threshold, left, right, size)."""
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, None, None)]
    while stack:
        idx, depth, parent, side = stack.pop()
        node_id = len(nodes)
        nodes.append([node_id, depth, -1, 0.0, -1, -1, len(idx)])
        if parent is not None:
            nodes[parent][4 if side == 0 else 5] = node_id
        if depth >= max_depth or len(idx) <= 1:
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            continue
        f = int(candidates[rng.integers(len(candidates))])
        t = float(rng.uniform(lo[f], hi[f]))
        if t <= lo[f]:
            t = float(np.nextafter(lo[f], hi[f]))
        go_left = sub[:, f] < t
        nodes[node_id][2] = f
        nodes[node_id][3] = t
        # Push right first so the left child gets the next id.
        stack.append((idx[~go_left], depth + 1, node_id, 1))
        stack.append((idx[go_left], depth + 1, node_id, 0))
    return [tuple(n) for n in nodes]


def _pool(df: DataFrame, key: str, by: list[str], size: int, seed: int) -> DataFrame:
    """Per group, the ``size`` rows with the smallest hash of (seed, group, key).

    Rows are thinned with a hash threshold that keeps a few standard
    deviations more than needed, and only those candidates are ranked.  If a
    group kept too few (practically never), the margin grows and the
    selection is redone, so the result is always the exact smallest hashes.
    """
    u = hash_unit(F.lit(seed), F.lit("pool"), *[F.col(b) for b in by], F.col(key))
    hashed = df.withColumn("__u", u)
    counts = hashed.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*by).orderBy("__u", key)
    factor = 1.0
    while True:
        margin = size + factor * (8.0 * math.sqrt(size) + 32.0)
        keep_below = F.least(F.lit(1.0), F.lit(margin) / F.col("__n"))
        candidates = hashed.join(F.broadcast(counts), by).where(F.col("__u") < keep_below)
        ranked = candidates.withColumn("__r", F.row_number().over(w))
        short = (
            ranked.groupBy(*by)
            .agg(F.max("__r").alias("__got"), F.first("__n").alias("__n"))
            .where(F.col("__got") < F.least(F.col("__n"), F.lit(size)))
        )
        if short.limit(1).count() == 0:
            return ranked.where(F.col("__r") <= size).drop("__u", "__r", "__n")
        factor *= 4.0


def fit_isolation_forest(
    df: DataFrame,
    cols: list[str],
    key: str = "user_address",
    trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
    by: list[str] | None = None,
) -> DataFrame:
    """Fit one forest per group; returns the node table (by..., tree, node, ...).

    The pool of a group holds at most ``trees × sample_size`` rows whatever
    the data size, so one task grows all of the group's trees from it: the
    pool is sorted by key, and tree t draws its ``min(sample_size, pool)``
    rows without replacement with a generator seeded by (seed, group, t).
    """
    by = ["chain"] if by is None else by
    pool = _pool(df.select(*by, key, *cols), key, by, trees * sample_size, seed)
    key_fields = [f for f in df.schema.fields if f.name in by]
    schema = T.StructType(key_fields + NODE_FIELDS)
    ncols = list(cols)
    n_trees, psi_max = trees, sample_size

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(key, na_position="first", kind="mergesort")
        x = pdf[ncols].to_numpy(dtype=float)
        group = "|".join(str(pdf[b].iloc[0]) for b in by)
        psi = min(psi_max, len(x))
        max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
        frames = []
        for tree in range(n_trees):
            rng = _rng(seed, group, tree)
            rows = np.sort(rng.choice(len(x), size=psi, replace=False))
            nodes = grow_tree(x[rows], rng, max_depth)
            out = pd.DataFrame(nodes, columns=["node", "depth", "feature", "threshold", "left", "right", "size"])
            out["tree"] = tree
            frames.append(out)
        out = pd.concat(frames, ignore_index=True)
        for b in by:
            out[b] = pd.Series([pdf[b].iloc[0]] * len(out), dtype=object)
        out["sample_size"] = psi
        return out[[f.name for f in schema.fields]]

    return pool.groupBy(*by).applyInPandas(grow, schema)


def _pack(model: pd.DataFrame, by: list[str]) -> dict:
    """Node table → per-group arrays for vectorized traversal."""
    packed = {}
    groups = model.groupby(by, dropna=False) if by else [((), model)]
    for gkey, g in groups:
        gkey = gkey if isinstance(gkey, tuple) else (gkey,)
        trees = []
        for _, t in g.groupby("tree"):
            t = t.sort_values("node")
            trees.append(
                (
                    t["feature"].to_numpy(np.int64),
                    t["threshold"].to_numpy(float),
                    t["left"].to_numpy(np.int64),
                    t["right"].to_numpy(np.int64),
                    (t["depth"].to_numpy(float) + average_path(t["size"].to_numpy(float))),
                )
            )
        psi = int(g["sample_size"].max())
        packed[tuple(None if pd.isna(k) else k for k in gkey)] = (trees, psi)
    return packed


def path_scores(x: np.ndarray, trees: list, psi: int) -> np.ndarray:
    """Anomaly score 2^(−mean path / c(ψ)) of each row of x."""
    if psi <= 1 or not trees:
        return np.full(len(x), 0.5)
    total = np.zeros(len(x))
    values = np.ascontiguousarray(x).ravel()
    start = np.arange(len(x)) * x.shape[1]
    for feature, threshold, left, right, leaf_path in trees:
        inner = feature >= 0
        column = np.where(inner, feature, 0)
        # Each node's right and left child side by side; a leaf leads to itself.
        own = np.arange(len(feature))
        child = np.column_stack([np.where(inner, right, own), np.where(inner, left, own)]).ravel()
        node = np.zeros(len(x), dtype=np.int64)
        while inner[node].any():
            node = child[2 * node + (values[start + column[node]] < threshold[node])]
        total += leaf_path[node]
    mean = total / len(trees)
    return np.power(2.0, -mean / float(average_path(np.array([psi]))[0]))


def isolation_scores(
    df: DataFrame,
    model: DataFrame,
    cols: list[str],
    by: list[str] | None = None,
    score: str = "score",
) -> DataFrame:
    """The anomaly ``score`` of every row by its group's trees, in place of ``cols``.

    Rows are scored in Arrow batches with their group's trees from a
    broadcast.  When there are so many groups that all trees together would
    be too large for one, the groups are dealt over several rounds.
    """
    by = ["chain"] if by is None else by
    rounds = -(-2 * model.count() // MAX_MODEL_NODES) if by else 1
    if rounds <= 2:
        return _score_round(df, model, cols, by, score)
    part = F.pmod(F.xxhash64(*by), F.lit(rounds))
    scored = [_score_round(df.where(part == i), model.where(part == i), cols, by, score) for i in range(rounds)]
    return reduce(DataFrame.unionByName, scored)


def _score_round(df: DataFrame, model: DataFrame, cols: list[str], by: list[str], score: str) -> DataFrame:
    packed = _pack(model.toPandas(), by)
    shared = df.sparkSession.sparkContext.broadcast(packed)
    kept = [f for f in df.schema.fields if f.name not in cols]
    out_schema = T.StructType([*kept, T.StructField(score, T.DoubleType())])
    ncols = list(cols)

    def apply(batches):
        forests = shared.value
        for pdf in batches:
            scores = np.full(len(pdf), np.nan)
            if len(pdf):
                groups = pdf.groupby(by, dropna=False, sort=False).indices if by else {(): np.arange(len(pdf))}
                x = pdf[ncols].to_numpy(dtype=float)
                for gkey, rows in groups.items():
                    gkey = gkey if isinstance(gkey, tuple) else (gkey,)
                    trees, psi = forests.get(tuple(None if pd.isna(k) else k for k in gkey), ([], 1))
                    scores[rows] = path_scores(x[rows], trees, psi)
            pdf = pdf.drop(columns=ncols)
            pdf[score] = scores
            yield pdf

    return df.mapInPandas(apply, out_schema)
