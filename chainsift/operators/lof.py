"""Local outlier factor (Breunig, Kriegel, Ng and Sander, SIGMOD 2000).

Per chain, with k = min(``neighbours``, n − 1) and Euclidean distance:

* neighbours of p: the k other rows nearest to p, ties broken by address
  (NULL first);
* kdist(o): distance from o to its k-th neighbour;
* reach(p, o) = max(kdist(o), d(p, o));
* lrd(p) = 1 / (mean reach(p, ·) + 1e-10);
* lof(p) = mean lrd of p's neighbours / lrd(p).

The neighbour search is the expensive part.  Rows are numbered in the order
of their addresses and dealt into blocks; the rows that a block may find
stream past it in that order, and only each row's k nearest so far are kept.
So a task's memory depends on the block alone, and one list per row is
written.  ``exact_neighbours`` lets all rows of a chain pass every block: the
work is quadratic in the chain size, as exact k-NN in 17 dimensions is.
``approx_neighbours`` makes a block of the rows nearest to one pivot, and a
row passes only the blocks of its nearest few pivots, which suits very large
chains.

After the search the lists of neighbours stay in blocks of consecutive rows.
What a row needs to know of its neighbours, first their kdist and then their
lrd, is one number per row of the chain and streams past the blocks, so no
neighbour becomes a row of its own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsift.session import materialize

try:
    from pyspark import cloudpickle
except ImportError:  # older layouts ship it as a top-level package
    import cloudpickle

# The functions below run in Python workers: ship this module's code with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEIGHBOURS = 100
#: Rows that search together; every row of their chain passes each such block.
BLOCK_SIZE = 32768
#: Blocks of one chain, from which on they grow to as many times that size before there are more.
FEW_BLOCKS = 4
#: Rows per pivot of the approximate search.
CELL_SIZE = 2048
#: Nearest pivots whose blocks a row passes in the approximate search.
PIVOTS = 8
LRD_EPSILON = 1e-10
#: Rows compared at once: searching ones, and passing ones at most.
TILE = (512, 2048)
#: Bound of the relative rounding error of a product of two vectors.
ROUNDING = 1e-13


def _numbered(df: DataFrame, by: list[str], key: str) -> DataFrame:
    """``df`` with ``id``: the row's place in the order of ``by`` and ``key``, NULL first."""
    others = [c for c in df.columns if c not in (*by, key)]
    placed = df.repartitionByRange(*by, key).sortWithinPartitions(*by, key, *others)
    placed = materialize(placed.withColumn("__place", F.monotonically_increasing_id()))
    # The upper bits hold the partition, the lower 33 the place in it.
    part = F.shiftright("__place", 33)
    sizes = placed.groupBy(part.alias("part")).count().orderBy("part").collect()
    before = accumulate((r["count"] for r in sizes), initial=0)
    starts = [(r["part"], start) for r, start in zip(sizes, before)]
    offsets = df.sparkSession.createDataFrame(starts, "__part long, __start long")
    numbered = placed.join(F.broadcast(offsets), part == F.col("__part"))
    place = F.col("__start") + F.col("__place").bitwiseAND((1 << 33) - 1)
    return numbered.select(*df.columns, place.alias("id"))


class _Tile:
    """The nearest ``k`` rows so far of a few searching rows."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, k: int):
        self.ids, self.x, self.k = ids, x, k
        self.norms = (x**2).sum(axis=1)
        self.near = np.full((len(ids), k), -1)
        self.far = np.full((len(ids), k), np.inf)
        self.waiting: list[tuple] = []
        self.bound()

    def bound(self) -> None:
        # Later rows lose ties, so a row with k neighbours at distance 0 is done.
        self.limit = self.far[:, -1]
        self.live = np.flatnonzero(self.limit > 0)
        norms, limit = self.norms[self.live], np.minimum(self.limit[self.live], 1e100) ** 2
        reach = (limit - norms) / 2 + ROUNDING * (limit + norms)
        self.left = np.column_stack([self.x[self.live], np.ones(len(norms)), reach])

    def meet(self, ids: np.ndarray, x: np.ndarray, right: np.ndarray) -> None:
        if not len(self.live):
            return
        # (limit² − distance²) / 2, or slightly more: only what is not negative can be near enough.
        rows, cols = np.divmod(np.flatnonzero(self.left @ right >= 0), len(ids))
        rows = self.live[rows]
        distance = np.sqrt(((self.x[rows] - x[cols]) ** 2).sum(axis=1))
        kept = (distance < self.limit[rows]) & (self.ids[rows] != ids[cols])
        self.waiting.append((rows[kept], distance[kept], ids[cols[kept]]))
        if sum(len(w[0]) for w in self.waiting) >= self.near.size:
            self.settle()

    def settle(self) -> None:
        n = len(self.ids)
        old = (np.repeat(np.arange(n), self.k), self.far.ravel(), self.near.ravel())
        rows, far, near = (np.concatenate(part) for part in zip(old, *self.waiting))
        # Stable sorts: among equal distances the earlier row stays first.
        order = np.argsort(far, kind="stable")
        order = order[np.argsort(rows[order].astype(np.uint16), kind="stable")]
        counts = np.bincount(rows, minlength=n)
        rank = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        order = order[rank < self.k]
        self.far, self.near = far[order].reshape(n, self.k), near[order].reshape(n, self.k)
        self.waiting = []
        self.bound()


def _nearest(ids: np.ndarray, x: np.ndarray, passing: Iterator[tuple], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` nearest rows of each searching row among those that pass in order of their ids."""
    tiles = [_Tile(ids[i : i + TILE[0]], x[i : i + TILE[0]], k) for i in range(0, len(ids), TILE[0])]
    seen = 0
    for r_ids, r_x in passing:
        start = 0
        while start < len(r_ids):
            # Few at first, when all are near enough.
            end = start + min(max(seen, TILE[1] // 8), TILE[1])
            some, y = r_ids[start:end], r_x[start:end]
            norms = (y**2).sum(axis=1)
            right = np.vstack([y.T, (ROUNDING - 0.5) * norms, np.ones(len(y))])
            for tile in tiles:
                tile.meet(some, y, right)
            seen, start = seen + len(some), end
    for tile in tiles:
        tile.settle()
        found = tile.near >= 0
        ends = np.concatenate([[0], np.cumsum(found.sum(axis=1))]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(v[found])) for v in (tile.near, tile.far)]
        yield pa.RecordBatch.from_arrays([pa.array(tile.ids), *lists], ["q", "o", "d"])


def _vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    x = batch.column("x").flatten().to_numpy(zero_copy_only=False)
    return batch.column("id").to_numpy(), x.reshape(batch.num_rows, -1)


def _search(searching: DataFrame, passing: DataFrame, k: int, block_size: int) -> DataFrame:
    """(q, o, d): for every searching row the ``k`` nearest passing rows of its ``block``, nearest first.

    Rows are (block, id, x).  A block with more than ``block_size`` searching
    rows is split, and all its passing rows pass each part, so large blocks
    have larger parts instead of many.
    """
    sizes = searching.groupBy("block").count().orderBy("block").collect()
    least = [-(-r["count"] // (FEW_BLOCKS * block_size)) for r in sizes]
    parts = [max(n, min(-(-r["count"] // block_size), FEW_BLOCKS)) for r, n in zip(sizes, least)]
    starts = [(r["block"], start, n) for r, start, n in zip(sizes, accumulate(parts, initial=0), parts)]
    split = F.broadcast(searching.sparkSession.createDataFrame(starts, "block long, start long, parts long"))
    part = F.col("start") + F.pmod("id", F.col("parts"))
    every = F.explode(F.sequence("start", F.col("start") + F.col("parts") - 1))
    both = searching.join(split, "block").select(part.alias("block"), F.lit(False).alias("passes"), "id", "x").union(
        passing.join(split, "block").select(every.alias("block"), F.lit(True).alias("passes"), "id", "x")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple]:
            for batch in batches:
                block, passes = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "passes"))
                changed = np.flatnonzero((block[1:] != block[:-1]) | (passes[1:] != passes[:-1])) + 1
                for start, end in zip([0, *changed], [*changed, len(block)]):
                    if end > start:
                        yield block[start], passes[start], *_vectors(batch.slice(start, end - start))

        rest = pieces()
        piece = next(rest, None)
        while piece is not None:
            block, mine = piece[0], []
            while piece is not None and piece[0] == block and not piece[1]:
                mine.append(piece[2:])
                piece = next(rest, None)

            def others() -> Iterator[tuple]:
                nonlocal piece
                while piece is not None and piece[0] == block:
                    yield piece[2:]
                    piece = next(rest, None)

            if mine:
                yield from _nearest(*(np.concatenate(part) for part in zip(*mine)), others(), k)
            else:
                for _ in others():
                    pass

    dealt = both.repartitionById(max(1, sum(parts)), F.col("block").cast("int"))
    return dealt.sortWithinPartitions("block", "passes", "id").mapInArrow(run, "q long, o array<long>, d array<double>")


def _prepared(numbered: DataFrame, cols: list[str], by: list[str]) -> tuple[DataFrame, DataFrame]:
    """All rows as (group, id, x), and the groups as (by..., group, last) with their ranges of ids."""
    vector = F.array(*[F.col(c).cast("double") for c in cols]).alias("x")
    groups = numbered.groupBy(*by).agg(F.min("id").alias("group"), F.max("id").alias("last"))
    groups = materialize(groups)
    within = F.col("id").between(F.col("group"), F.col("last"))
    return materialize(numbered.select("id", vector).join(F.broadcast(groups), within).select("group", "id", "x")), groups


def _possible(rows: DataFrame, k: int) -> DataFrame:
    """Rows that can be neighbours: of equal vectors, only the first k + 1 are among the k nearest of any row."""
    copies = Window.partitionBy("group", "x").orderBy("id")
    return rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)


def _exact_lists(rows: DataFrame, k: int, block_size: int) -> DataFrame:
    searching, passing = (r.select(F.col("group").alias("block"), "id", "x") for r in (rows, _possible(rows, k)))
    return _search(searching, passing, k, block_size)


def _with_pivots(rows: DataFrame, cell_size: int, pivots: int) -> DataFrame:
    """``rows`` with ``cells``: the ids of the nearest pivots of their group, nearest first.

    About one different vector in ``cell_size`` is a pivot, and the first of each group.
    """
    chosen = (F.col("id") == F.col("group")) | (F.pmod(F.xxhash64("id"), F.lit(cell_size)) == 0)
    found = _possible(rows, 0).where(chosen).orderBy("id").collect()
    p_group, p_ids = (np.array([r[c] for r in found], dtype=np.int64) for c in ("group", "id"))
    p_x = np.array([r["x"] for r in found], dtype=float)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, TILE[0]):
                batch = whole.slice(start, TILE[0])
                group = batch.column("group").to_numpy()
                _, x = _vectors(batch)
                cells: list = [None] * len(x)
                for g in np.unique(group):
                    here, there = np.flatnonzero(group == g), np.flatnonzero(p_group == g)
                    y = p_x[there]
                    order = np.argsort((y**2).sum(axis=1) - 2 * x[here] @ y.T, axis=1, kind="stable")
                    for i, nearest in zip(here, p_ids[there][order[:, :pivots]]):
                        cells[i] = nearest
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int64()))], [*batch.schema.names, "cells"])

    return rows.mapInArrow(assign, "group long, id long, x array<double>, cells array<long>")


def _approx_lists(rows: DataFrame, k: int, cell_size: int, pivots: int) -> DataFrame:
    placed = materialize(_with_pivots(rows, cell_size, pivots))
    searching = placed.select(F.col("cells")[0].alias("block"), "id", "x")
    passing = _possible(placed, k).select(F.explode("cells").alias("block"), "id", "x")
    return _search(searching, passing, k, BLOCK_SIZE)


def _one_by_one(lists: DataFrame, groups: DataFrame, by: list[str]) -> DataFrame:
    """(by..., q, o, d, rank, k) from one list of neighbours per row."""
    named = lists.join(F.broadcast(groups), F.col("q").between(F.col("group"), F.col("last")))
    each = named.select(*by, "q", F.size("o").alias("k"), F.posexplode(F.arrays_zip("o", "d")).alias("i", "n"))
    return each.select(*by, "q", "n.o", "n.d", (F.col("i") + 1).alias("rank"), "k")


def exact_neighbours(
    df: DataFrame, cols: list[str], key: str, by: list[str], k: int = NEIGHBOURS, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """(by..., q, o, d, rank, k): each row's exact k nearest neighbours, as places in the order of ``by`` and ``key``."""
    rows, groups = _prepared(_numbered(df.select(*by, key, *cols), by, key), cols, by)
    return _one_by_one(materialize(_exact_lists(rows, k, block_size)), groups, by)


def approx_neighbours(
    df: DataFrame,
    cols: list[str],
    key: str,
    by: list[str],
    k: int = NEIGHBOURS,
    cell_size: int = CELL_SIZE,
    pivots: int = PIVOTS,
) -> DataFrame:
    """(by..., q, o, d, rank, k): approximate k nearest neighbours, as places in the order of ``by`` and ``key``.

    A row finds the rows that have its nearest pivot among their ``pivots``
    nearest; a group with no more pivots than that is searched exactly.
    """
    rows, groups = _prepared(_numbered(df.select(*by, key, *cols), by, key), cols, by)
    return _one_by_one(materialize(_approx_lists(rows, k, cell_size, pivots)), groups, by)


_LISTS = "group long, last long, q long, o array<long>, d array<double>"


def _batch(group: pa.Array, last: pa.Array, q: pa.Array, *lists: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """Rows of ``_LISTS``; ``o`` and ``d`` are given as all their values and the length of each list."""
    ends = [pa.array(np.append(0, np.cumsum(lengths)), pa.int32()) for _, lengths in lists]
    o, d = (pa.ListArray.from_arrays(end, pa.array(values)) for end, (values, _) in zip(ends, lists))
    return pa.RecordBatch.from_arrays([group, last, q, o, d], ["group", "last", "q", "o", "d"])


def _opened(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())


def _announced(group: np.ndarray, last: np.ndarray, ids: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row without ``q`` per group: the ``ids`` as ``o`` and their ``values`` as ``d``."""
    for g in np.unique(group):
        here = group == g
        lists = [(v[here], here.sum()) for v in (ids, values)]
        yield _batch(pa.array([g]), pa.array([last[here][0]]), pa.array([None], pa.int64()), *lists)


def _with_kdist(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lists, and every row's distance to its last neighbour."""
    for batch in batches:
        if batch.num_rows:
            rows = [batch.column(c) for c in ("group", "last", "q")]
            far, lengths = _opened(batch.column("d"))
            yield _batch(*rows, _opened(batch.column("o")), (far, lengths))
            yield from _announced(*(c.to_numpy() for c in rows), far[np.cumsum(lengths) - 1])


def _told(batches: Iterator[pa.RecordBatch]) -> tuple | None:
    """A block's lists, their lengths, and the value announced for each neighbour."""
    lists, known = [], None
    for batch in batches:
        own = batch.num_rows - batch.column("q").null_count
        if own:
            lists.append(batch.slice(0, own))
        if own < batch.num_rows and lists:
            if known is None:
                table = pa.Table.from_batches(lists).combine_chunks()
                columns = {name: table[name].combine_chunks() for name in table.column_names}
                neighbours, lengths = _opened(columns["o"])
                known, place = np.unique(neighbours, return_inverse=True)
                values = np.full(len(known), np.nan)
            ids, news = (batch.column(c).slice(own).flatten().to_numpy() for c in ("o", "d"))
            at = np.minimum(np.searchsorted(known, ids), len(known) - 1)
            met = known[at] == ids
            values[at[met]] = news[met]
    return None if known is None else (columns, lengths, values[place])


def _means(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(lengths) - lengths) / lengths


def _with_density(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lists with the row's own lrd as ``d``, and every row's lrd."""
    if (found := _told(batches)) is not None:
        columns, lengths, kdist = found
        reach = np.maximum(kdist, columns["d"].flatten().to_numpy())
        lrd = 1 / (_means(reach, lengths) + LRD_EPSILON)
        rows = [columns[c] for c in ("group", "last", "q")]
        whole = _batch(*rows, (columns["o"].flatten().to_numpy(), lengths), (lrd, np.ones(len(lrd), dtype=np.int64)))
        for start in range(0, len(lrd), TILE[1]):
            yield whole.slice(start, TILE[1])
        yield from _announced(*(c.to_numpy() for c in rows), lrd)


def _factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's mean lrd of its neighbours by its own."""
    if (found := _told(batches)) is not None:
        columns, lengths, lrd = found
        factor = _means(lrd, lengths) / columns["d"].flatten().to_numpy()
        yield pa.RecordBatch.from_arrays([columns["q"], pa.array(factor)], ["id", "lof"])


def _factors(lists: DataFrame, groups: DataFrame, block_size: int) -> DataFrame:
    """(id, lof) of every row that has neighbours, from one list of neighbours per row."""
    total = groups.agg(F.max("last")).first()[0]
    parts = 1 if total is None else total // block_size + 1

    def dealt(rows: DataFrame) -> DataFrame:
        # A list goes to the block of its row, an announcement to all blocks of its group.
        own = F.array(F.expr(f"q div {block_size}"))
        every = F.expr(f"sequence(group div {block_size}, last div {block_size})")
        blocks = rows.select("*", F.explode(F.when(F.col("q").isNotNull(), own).otherwise(every)).alias("block"))
        placed = blocks.repartitionById(parts, F.col("block").cast("int")).drop("block")
        return placed.sortWithinPartitions(F.col("q").isNull(), "q")

    ranges = F.broadcast(groups.select("group", "last"))
    named = lists.where(F.size("o") > 0).join(ranges, F.col("q").between(F.col("group"), F.col("last")))
    known = named.select("group", "last", "q", "o", "d").mapInArrow(_with_kdist, _LISTS)
    dense = dealt(known).mapInArrow(_with_density, _LISTS)
    return materialize(dealt(dense).mapInArrow(_factor, "id long, lof double"))


def _named(numbered: DataFrame, factors: DataFrame, key: str, by: list[str]) -> DataFrame:
    lof = F.coalesce(F.col("lof"), F.lit(1.0)).alias("lof")
    return numbered.select(*by, key, "id").join(factors, "id", "left").select(*by, key, lof)


def lof_from_neighbours(neighbours: DataFrame, rows: DataFrame, key: str, by: list[str]) -> DataFrame:
    """(by..., key, lof) from a neighbour table of the same rows; a row without neighbours gets 1."""
    listed = neighbours.groupBy("q").agg(F.array_sort(F.collect_list(F.struct("rank", "o", "d"))).alias("n"))
    groups = neighbours.groupBy(*by).agg(F.min("q").alias("group"), F.max("q").alias("last"))
    factors = _factors(listed.select("q", "n.o", "n.d"), groups, BLOCK_SIZE)
    return _named(_numbered(rows, by, key), factors, key, by)


def local_outlier_factor(
    df: DataFrame,
    cols: list[str],
    key: str = "user_address",
    by: list[str] | None = None,
    k: int = NEIGHBOURS,
    approximate: bool = False,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """LOF of every row per group; ``approximate`` searches only near the nearest pivots."""
    by = ["chain"] if by is None else by
    numbered = _numbered(df.select(*by, key, *cols), by, key)
    rows, groups = _prepared(numbered, cols, by)
    lists = _approx_lists(rows, k, CELL_SIZE, PIVOTS) if approximate else _exact_lists(rows, k, block_size)
    return _named(numbered, _factors(lists, groups, block_size), key, by)
