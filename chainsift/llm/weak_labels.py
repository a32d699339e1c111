"""A document quality classifier that learns from heuristics instead of labels.

Simple labellers each vote good or bad, or abstain.  Expectation-maximisation
over the counts of all vote patterns estimates how each labeller votes on good
and on bad documents, which gives every pattern the probability that its
documents are good.  These probabilities train a linear scorer over hashed
four-byte sequences, which then scores every document.

There are at most 3**7 vote patterns, counted over all documents.  The scorer
is fitted on about ``SAMPLE`` documents, chosen by the hash of their key.

Null texts count as empty; an empty text has the lowest score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from chainsift.llm.words import Words, mix, per_row, sequence_hashes, words

SAMPLE = 4000
BINS = 1 << 16
KEPT_FROM = 0.5
LABELLERS = 7


def _repeated(found: Words) -> np.ndarray:
    """Whether each word equals the one before it in the same text."""
    same = np.zeros(len(found.hashes) + 1, dtype=bool)
    same[1:-1] = found.hashes[1:] == found.hashes[:-1]
    same[found.bounds] = False
    return same[:-1]


def votes(found: Words) -> np.ndarray:
    """One row per text with each labeller's vote: 2 good, 0 bad, 1 abstains.

    They look at the number of words, capitals among ASCII letters and other
    characters, symbols per word, bytes per word, words without letters, words
    that repeat the one before, and full stops per word.
    """
    lengths = np.diff(found.bounds)
    n = np.maximum(lengths, 1)
    data = found.data
    letter = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128)
    capitals = found.count((data >= 65) & (data <= 90)) / np.maximum(found.count(letter), 1)
    symbols = found.count(np.isin(data, np.frombuffer(b"#*$%&|<>!", np.uint8))) / n
    size = per_row(found.ends - found.starts, found.bounds) / n
    before = np.append(0, np.cumsum(letter))
    bare = per_row(before[found.ends] == before[found.starts], found.bounds) / n
    again = per_row(_repeated(found), found.bounds) / n
    stops = found.count(data == ord(".")) / n

    def vote(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
        return np.where(bad, 0, np.where(good, 2, 1))

    return np.column_stack(
        [
            vote(lengths == 0, lengths >= 40),
            vote(capitals > 0.2, capitals < 0.1),
            vote(symbols > 0.1, symbols < 0.05),
            vote((size < 3) | (size > 12), (size > 4) & (size < 10)),
            vote(bare > 0.2, bare < 0.05),
            vote(again > 0.1, again < 0.05),
            vote(stops > 0.5, (stops > 0.01) & (stops < 0.3)),
        ]
    )


def _patterns(found: Words) -> np.ndarray:
    return votes(found) @ 3 ** np.arange(LABELLERS)


def pattern_probabilities(counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of good for every vote pattern, from the number of documents with it."""
    patterns = np.arange(3**LABELLERS)[:, None] // 3 ** np.arange(LABELLERS) % 3
    good = np.clip(0.5 + 0.4 * (patterns - 1).mean(axis=1), 0.02, 0.98)
    for _ in range(rounds):
        logs = np.zeros((2, len(good)))
        for side, weight in enumerate((counts * (1 - good), counts * good)):
            logs[side] = np.log(weight.sum() + 1)
            for labeller in range(LABELLERS):
                votes_of = patterns[:, labeller]
                table = np.bincount(votes_of, weights=weight, minlength=3) + 1
                logs[side] += np.log(table / table.sum())[votes_of]
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return good


def _bins(data: np.ndarray) -> np.ndarray:
    """Bin of the four bytes from each place on."""
    return (sequence_hashes(data.astype(np.uint64), 4) & np.uint64(BINS - 1)).astype(np.int64)


def fit_scorer(texts: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Weights per bin and the bias, by logistic regression on (bins, shares) of each text."""
    row = np.repeat(np.arange(len(texts)), [len(b) for b, _ in texts])
    bins = np.concatenate([b for b, _ in texts])
    shares = np.concatenate([s for _, s in texts]) * 100
    weights, speed = np.zeros(BINS + 1), np.zeros(BINS + 1)
    balance = np.where(good > 0.5, 0.5 / max((good > 0.5).sum(), 1), 0.5 / max((good <= 0.5).sum(), 1))
    for _ in range(rounds):
        value = np.bincount(row, weights=shares * weights[bins], minlength=len(texts)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(value, -50, 50))) - good) * balance
        step = np.append(np.bincount(bins, weights=shares * error[row], minlength=BINS), error.sum()) + 1e-4 * weights
        speed = 0.9 * speed - step
        weights += speed
    return weights


def quality_scores(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``weak_label`` by the labellers, the scorer's ``score`` and ``kept``."""
    rows = docs.select(F.col(key), F.col(text).alias("_text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(3**LABELLERS, dtype=np.int64)
        for batch in batches:
            for found in words(batch.column(0)):
                total += np.bincount(_patterns(found), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["pattern", "n"])

    counted = rows.select("_text").mapInArrow(count, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n"))
    counts = np.zeros(3**LABELLERS)
    for r in counted.collect():
        counts[r["pattern"]] = r["n"]
    good = pattern_probabilities(counts)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch.column(0)):
                found_bins, shares = [], []
                for start, end in zip(found.offsets, found.offsets[1:], strict=False):
                    bins, n = np.unique(_bins(found.data[start:end]), return_counts=True)
                    found_bins.append(bins.astype(np.int32).tobytes())
                    shares.append((n / max(n.sum(), 1)).astype(np.float32).tobytes())
                columns = [pa.array(good[_patterns(found)]), pa.array(found_bins, pa.binary()), pa.array(shares, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["good", "bins", "shares"])

    share = min(1.0, SAMPLE / max(counts.sum(), 1))
    chosen = F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = rows.where(chosen).select("_text").mapInArrow(features, "good double, bins binary, shares binary").toArrow()
    texts = [
        (np.frombuffer(b, np.int32), np.frombuffer(s, np.float32))
        for b, s in zip(sample["bins"].to_pylist(), sample["shares"].to_pylist(), strict=True)
    ]
    weights = fit_scorer(texts, sample["good"].to_numpy()) if texts else np.zeros(BINS + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch.column(1)):
                size = np.diff(found.offsets)
                each = np.append(weights[_bins(found.data)], np.zeros(min(3, len(found.data))))
                # Sequences that reach into the next text do not count.
                for back in (1, 2, 3):
                    ends = found.offsets[1:] - back
                    each[ends[(ends >= found.offsets[:-1])]] = 0
                value = per_row(each, found.offsets) * 100 / np.maximum(size - 3, 1) + weights[-1]
                value = np.where(size > 0, 1 / (1 + np.exp(-np.clip(value, -50, 50))), 0.0)
                ids = batch.column(0).slice(found.first_row, found.rows)
                columns = [ids, pa.array(good[_patterns(found)]), pa.array(value), pa.array(value >= KEPT_FROM)]
                yield pa.RecordBatch.from_arrays(columns, [key, "weak_label", "score", "kept"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    return rows.mapInArrow(score, f"`{key}` {kind}, weak_label double, score double, kept boolean")
