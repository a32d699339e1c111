"""Shared steps of the grouped operators: streaming groups, packed arrays, connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from chainsift.session import materialize

#: Links that a task of the component search reads, on average at most.
TASK_LINKS = 1 << 12


def pack(values: np.ndarray) -> bytes:
    """Bytes of an array with equal places side by side, which Spark's shuffle compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    """The array that ``pack`` wrote."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def map_groups(
    rows: DataFrame,
    keys: list[str],
    solve: Callable[[tuple, pa.Table], pa.Table | None],
    schema: str,
    partitions: int | None = None,
) -> DataFrame:
    """``solve(key, rows of the key)`` for every key, streaming the groups of a partition one after another.

    The session decides the number of partitions, unless ``partitions`` does.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        current = None
        for batch in batches:
            if not batch.num_rows:
                continue
            changed = np.zeros(batch.num_rows, dtype=bool)
            for name in keys:
                column = batch.column(name).to_numpy(zero_copy_only=False)
                changed[1:] |= column[1:] != column[:-1]
            edges = [0, *np.flatnonzero(changed), batch.num_rows]
            for start, end in zip(edges, edges[1:], strict=False):
                key = tuple(batch.column(name)[start].as_py() for name in keys)
                if waiting and key != current:
                    yield from _batches(solve(current, pa.Table.from_batches(waiting)))
                    waiting = []
                current = key
                waiting.append(batch.slice(start, end - start))
        if waiting:
            yield from _batches(solve(current, pa.Table.from_batches(waiting)))

    dealt = rows.repartition(*keys) if partitions is None else rows.repartition(partitions, *keys)
    return dealt.sortWithinPartitions(*keys).mapInArrow(run, schema)


def _batches(table: pa.Table | None) -> list[pa.RecordBatch]:
    return [] if table is None else table.combine_chunks().to_batches(max_chunksize=65536)


def _stars(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The linked nodes beside the smallest node that they reach, without those smallest ones."""
    nodes, places = np.unique(np.concatenate([low, high]), return_inverse=True)
    low, high = places.reshape(2, -1)
    least = np.arange(len(nodes))
    while len(low):
        np.minimum.at(least, least[high], least[low])
        np.minimum.at(least, least[low], least[high])
        while (least[least] != least).any():
            least = least[least]
        apart = least[low] != least[high]
        low, high = low[apart], high[apart]
    moved = np.flatnonzero(least != np.arange(len(nodes)))
    return nodes[moved], nodes[least[moved]]


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links (``a``, ``b``): ``node`` and ``component``, its smallest node.

    Every round points all neighbours of a node to the smallest of them, first
    the larger neighbours, then the smaller ones, until the links are stars.
    The number of rounds grows with the logarithm of the longest path.  Before
    each, the links that a task holds anyway become stars among themselves,
    which leaves few and short paths, and few links share a task.
    """

    def star(pairs: DataFrame, kept: Column) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        return pairs.where(kept).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _stars(batch.column(1).to_numpy(), batch.column(0).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(nodes) for nodes in found], ["a", "b"])

    def shortened(pairs: DataFrame) -> DataFrame:
        return materialize(pairs.coalesce(tasks).mapInArrow(shorten, "a long, b long"))

    def unfinished(pairs: DataFrame) -> bool:
        ends = pairs.selectExpr("a AS node", "1 AS up").union(pairs.selectExpr("b", "0"))
        return not ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n")).where("up > 0 AND n > 1").isEmpty()

    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links)
    tasks = links.count() // TASK_LINKS + 1
    links = shortened(links)
    while unfinished(links):
        both = links.union(links.select("b", "a"))
        larger = star(both, F.col("b") > F.col("a")).distinct()
        down = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(down, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("p")
        )
        links = shortened(materialize(smaller.select("p.*").where("a <> b").distinct()))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
