"""How unusual the words of each text are among all texts of its language.

The word counts of a language grow with the corpus, so no task holds them all.
Texts are read in blocks; a block asks for the counts of its own distinct words,
which are summed by hash range over all blocks, and the answers go back to it.

Only words with a letter count: marks between columns are no language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from chainsift.llm.groups import map_groups, pack, unpack
from chainsift.llm.words import mix, per_row, words
from chainsift.session import materialize

BLOCK_WORDS = 1 << 21
#: What is taken from every count for words not seen yet.
DISCOUNT = 0.5

_LETTER = np.arange(256) >= 128
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(block, text ids, languages, words per text, words) of consecutive (id, language, text) rows."""
    block, parts, waiting = TaskContext.get().partitionId() << 24, [], 0
    for batch in batches:
        ids, langs = (batch.column(i).to_numpy() for i in (0, 1))
        for found in words(batch.column(2)):
            letters = np.append(0, np.cumsum(_LETTER[found.data]))
            spoken = letters[found.ends] > letters[found.starts]
            rows = slice(found.first_row, found.first_row + found.rows)
            own = np.repeat(mix(langs[rows].astype(np.uint64)), np.diff(found.bounds))
            parts.append((ids[rows], langs[rows], per_row(spoken, found.bounds), mix(found.hashes + own)[spoken]))
            waiting += len(parts[-1][3])
            if waiting >= BLOCK_WORDS:
                yield block, *map(np.concatenate, zip(*parts, strict=True))
                block, parts, waiting = block + 1, [], 0
    if parts:
        yield block, *map(np.concatenate, zip(*parts, strict=True))


def _requests(texts: DataFrame, buckets: int) -> DataFrame:
    """Per block and hash range: the distinct words and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, _, _, found in _blocks(batches):
            every, counts = np.unique(found, return_counts=True)
            bucket = ((every >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            bounds = np.searchsorted(bucket, np.arange(buckets + 1))
            for b, (s, e) in enumerate(zip(bounds, bounds[1:], strict=False)):
                if s < e:
                    row = [pa.array([b], pa.int32()), pa.array([block], pa.int64())]
                    row += [pa.array([pack(x)], pa.binary()) for x in (every[s:e], counts[s:e].astype(np.uint32))]
                    yield pa.RecordBatch.from_arrays(row, ["bucket", "block", "keys", "counts"])

    return texts.mapInArrow(run, "bucket int, block long, keys binary, counts binary")


def _answers(requests: DataFrame) -> DataFrame:
    """The totals for every request."""

    def total(key: tuple, group: pa.Table) -> pa.Table:
        keys = [unpack(x, np.uint64) for x in group["keys"].to_pylist()]
        counts = np.concatenate([unpack(x, np.uint32) for x in group["counts"].to_pylist()])
        every, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(at, weights=counts, minlength=len(every)).astype(np.int64)
        asked = np.split(totals[at], np.cumsum([len(x) for x in keys])[:-1])
        checks = [int(np.bitwise_xor.reduce(x).view(np.int64)) for x in keys]
        columns = [pa.array([key[0]] * len(keys), pa.int32()), group["block"], [pack(x) for x in asked], checks]
        return pa.table(columns, names=["bucket", "block", "totals", "check"])

    return map_groups(requests, ["bucket"], total, "bucket int, block long, totals binary, check long")


def _places(texts: DataFrame) -> DataFrame:
    """Per block: its texts, and each word's place among the block's distinct words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, langs, lengths, found in _blocks(batches):
            every, places = np.unique(found, return_inverse=True)
            row = [pa.array([block], pa.int64()), pa.array([int(np.bitwise_xor.reduce(every).view(np.int64))], pa.int64())]
            row += [
                pa.array([pack(x)], pa.binary())
                for x in (ids, langs, lengths.astype(np.uint32), places.astype(np.uint32))
            ]
            yield pa.RecordBatch.from_arrays(row, ["block", "check", "ids", "langs", "lengths", "places"])

    return texts.mapInArrow(run, "block long, check long, ids binary, langs binary, lengths binary, places binary")


def word_costs(texts: DataFrame) -> DataFrame:
    """Per row of (id, language, text), all but the text as longs: its words with a letter, and their cost.

    The cost is the sum of ``-log10(count - DISCOUNT)``; add the logarithm of the
    language's number of words per word for the log-probability.  ``texts`` is read
    twice and must give the same rows in the same order; otherwise the run fails.
    """
    buckets = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    answers = materialize(_answers(_requests(texts, buckets)))

    def solve(key: tuple, group: pa.Table) -> pa.Table:
        own = group.filter(group["ids"].is_valid())
        given = group.filter(group["totals"].is_valid()).sort_by("bucket")
        checks = given["check"].to_numpy()
        if len(own) != 1 or np.bitwise_xor.reduce(checks, initial=0) != own["check"][0].as_py():
            raise ValueError("the texts changed between two reads")
        ids, langs, lengths, places = (
            unpack(own[name][0].as_py(), kind)
            for name, kind in (("ids", np.int64), ("langs", np.int64), ("lengths", np.uint32), ("places", np.uint32))
        )
        totals = np.concatenate([np.zeros(0, np.int64), *(unpack(x, np.int64) for x in given["totals"].to_pylist())])
        # Multiples of 2**-20 add up exactly, however the texts are dealt into blocks.
        costs = np.rint(-np.log10(totals - DISCOUNT) * (1 << 20)) / (1 << 20)
        sums = per_row(costs[places], np.append(0, np.cumsum(lengths, dtype=np.int64)))
        return pa.table([ids, langs, lengths.astype(np.int64), sums], names=["id", "lang", "n", "cost"])

    both = _places(texts).unionByName(answers, allowMissingColumns=True)
    return map_groups(both, ["block"], solve, "id long, lang long, n long, cost double")
