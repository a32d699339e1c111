"""Exact top-k search by inner product with a Voronoi partition.

Vectors are grouped by their nearest pivot.  Each cell's summary (its radius
and its members' smallest distances to the pivot) bounds every inner product
with a query from above and below: a query's k-th best lower bound is a score
that its results must reach, and a cell whose upper bound stays below it is
never compared.  Queries form groups of their own, and a cell's blocks go only
to the groups with a query that needs them.  Each pair of blocks is one matrix
product in one task.

Vectors that are null or hold a null or non-finite component take no part.
Where lengths differ, a product covers the components that both vectors have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window, functions as F

from chainsift.llm.groups import map_groups

PIVOTS = 64
#: Vectors in one block of a cell or of a query group; larger ones are split.
BLOCK_ROWS = 4096
#: Relative allowance for rounding in bounds.
SLACK = 1e-9


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column whose lists all have the same length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _nearest(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and distance to each vector's nearest pivot."""
    squares = (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ pivots.T + (pivots**2).sum(axis=1)
    cells = squares.argmin(axis=1)
    return cells, np.sqrt(((vectors - pivots[cells]) ** 2).sum(axis=1))


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``v`` (doubles) of rows whose components are all finite."""
    v = F.col(vector).cast("array<double>")
    good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.select(F.col(key).alias("id"), v.alias("v")).where(F.col("id").isNotNull() & good & (F.size("v") > 0))


def _of_width(rows: DataFrame, width: int) -> DataFrame:
    """``id`` and ``v`` with ``width`` components each: filled up with zeros, or cut where no row has more."""
    filled = F.slice(F.concat("v", F.array_repeat(F.lit(0.0), width)), 1, width)
    return rows.select("id", F.when(F.size("v") == width, F.col("v")).otherwise(filled).alias("v"))


def _in_cells(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells, distances = _nearest(_matrix(batch.column(1)), pivots)
                columns = [*batch.columns, pa.array(cells.astype(np.int32)), pa.array(distances)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "v", "cell", "distance"])

    return rows.mapInArrow(run, "id long, v array<double>, cell int, distance double")


def _summaries(rows: DataFrame, k: int) -> dict[int, tuple[float, np.ndarray]]:
    """Per cell its radius and its k + 1 smallest distances; at most PIVOTS * (k + 1) values."""
    nearest = F.row_number().over(Window.partitionBy("cell", "part").orderBy("distance"))
    parts = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(BLOCK_ROWS)))
    first = parts.withColumn("n", nearest).where(F.col("n") <= k + 1)
    again = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    small = first.withColumn("n", again).where(F.col("n") <= k + 1).groupBy("cell").agg(F.collect_list("distance").alias("d"))
    radii = rows.groupBy("cell").agg(F.max("distance").alias("radius"))
    return {r["cell"]: (r["radius"], np.sort(r["d"])) for r in radii.join(small, "cell").collect()}


def _needed(queries: np.ndarray, pivots: np.ndarray, summaries: dict, k: int) -> np.ndarray:
    """Whether each query needs each cell."""
    norms = np.linalg.norm(queries, axis=1)
    centre = queries @ pivots.T
    lower = np.concatenate([centre[:, [c]] - norms[:, None] * d for c, (_, d) in summaries.items()], axis=1)
    # A query may be among the rows itself, so one more than k is asked for.
    if lower.shape[1] > k:
        reached = -np.partition(-lower, k, axis=1)[:, k]
    else:
        reached = np.full(len(queries), -np.inf)
    needed = np.zeros((len(queries), len(pivots)), dtype=bool)
    for c, (radius, _) in summaries.items():
        upper = centre[:, c] + norms * radius
        needed[:, c] = upper + SLACK * (np.abs(upper) + 1) >= reached
    return needed


def _blocks(rows: DataFrame, sizes: dict[int, int], name: str) -> DataFrame:
    """Rows packed into blocks: ``cell``, block number, ids and a matrix."""
    parts = F.create_map(*[F.lit(x) for c, n in sizes.items() for x in (c, -(-n // BLOCK_ROWS))])
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), parts[F.col("cell")]).cast("int"))

    def solve(key: tuple, group: pa.Table) -> pa.Table:
        matrix = _matrix(group["v"].combine_chunks())
        ids = group["id"].to_numpy().astype(np.int64)
        return pa.table(
            {"cell": pa.array([key[0]], pa.int32()), f"{name}_ids": [ids.tobytes()], f"{name}_rows": [matrix.tobytes()]}
        )

    return map_groups(rows.select("id", "v", "cell", "part"), ["cell", "part"], solve, f"cell int, {name}_ids binary, {name}_rows binary")


def _best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's k highest scores, ties to smaller ids, without the row's own id."""
    scores = np.where(ids[None, :] == own[:, None], -np.inf, scores)
    if scores.shape[1] > k:
        least = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
    else:
        least = np.full(len(scores), -np.inf)
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], column[rank < k]


def top_inner_products(rows: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's k best other rows, ties to smaller ids.

    ``rows`` and ``queries`` have ``id`` and ``v`` (see ``usable_vectors``).
    """
    spark = rows.sparkSession
    schema = "query_id long, vec_id long, score double"
    seen = Observation()
    different = rows.select("v").observe(seen, F.max(F.size("v")).alias("width")).distinct()
    chosen = different.orderBy(F.xxhash64("v")).limit(PIVOTS).collect()
    if not chosen:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = seen.get["width"]
    pivots = np.array([r["v"] + [0.0] * (width - len(r["v"])) for r in chosen])
    rows, queries = (_in_cells(_of_width(frame, width), pivots) for frame in (rows, queries))
    summaries = _summaries(rows, k)

    def groups(frame: DataFrame) -> dict[int, int]:
        return {r["cell"]: r["count"] for r in frame.groupBy("cell").count().collect()}

    row_sizes, query_sizes = groups(rows), groups(queries)
    # Neighbouring query cells share a group until it fills a block.
    order = np.argsort(pivots @ pivots.mean(axis=0))
    filled = np.cumsum([query_sizes.get(int(c), 0) for c in order]) // BLOCK_ROWS
    group_of = {int(c): int(g) for c, g in zip(order, filled, strict=True)}
    queries = queries.withColumn("cell", F.create_map(*[F.lit(x) for p in group_of.items() for x in p])[F.col("cell")])

    def needs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                needed = _needed(_matrix(batch.column(1)), pivots, summaries, k)
                owner = batch.column(2).to_numpy()
                pairs = {(int(owner[i]), int(c)) for i, c in zip(*np.nonzero(needed), strict=True)}
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int32()) for x in zip(*pairs, strict=True)], ["g", "c"])

    # At most PIVOTS**2 pairs.
    pairs = queries.mapInArrow(needs, "g int, c int").distinct()
    sizes = {g: n for g, n in groups(queries).items()}
    query_blocks = _blocks(queries, sizes, "query").withColumnRenamed("cell", "g")
    row_blocks = _blocks(rows, row_sizes, "row").withColumnRenamed("cell", "c")
    joined = row_blocks.join(F.broadcast(pairs), "c").join(query_blocks, "g")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                own, ids = (np.frombuffer(batch.column(n)[r].as_buffer(), np.int64) for n in ("query_ids", "row_ids"))
                left, right = (np.frombuffer(batch.column(n)[r].as_buffer()) for n in ("query_rows", "row_rows"))
                right = right.reshape(len(ids), -1)
                for start in range(0, len(own), 512):
                    part = own[start : start + 512]
                    scores = left.reshape(len(own), -1)[start : start + 512] @ right.T
                    i, j = _best(scores, ids, part, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part[i]), pa.array(ids[j]), pa.array(scores[i, j])], ["query_id", "vec_id", "score"]
                    )

    found = joined.select("query_ids", "query_rows", "row_ids", "row_rows").repartition("row_ids").mapInArrow(solve, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
