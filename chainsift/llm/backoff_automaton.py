"""Score texts by a word language model that Spark counts over all training texts.

The model knows single words, word pairs and word triples, and is read as a
weighted backoff automaton.  Its states are the contexts: the root, every known
word and every known pair.  An arc leads from a context over a word that was seen
after it to the longest context that then holds, and costs the word's
log-probability.  Where a word has no arc, the failure arc drops the context's
first word at the context's backoff weight, down to the root, which has an arc for
every word.  A text is scored in one walk from left to right that carries the state.

No task holds the whole automaton.  Texts are read in blocks; a block asks for
the counts of just the words, pairs and triples in it, its requests are summed by
hash range together with those of all other blocks, and the answers build the part
of the automaton that the block's texts can reach.  So memory per task is
bounded by the block, and what is gathered grows with the corpus.

Each context mixes what followed it with what its shorter context expects.  The
weight depends only on how often the context occurs: it is the share of new words
that Heaps' law expects after so many draws.  All unknown words share one
discounted mass, so the probabilities of every context add up to one.

Words are read in lower case, and each text ends with one more token, which is
also the context of the next text's first word.  Null texts count as empty; a null
key counts as training; every row is scored, repeated keys included.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from chainsift.llm.groups import map_groups, pack, unpack
from chainsift.llm.words import mix, ragged, words
from chainsift.session import materialize

BLOCK_TOKENS = 3 << 19
#: One text in so many is held out of training.
HELD_OUT_PARTS = 10
#: What the plain word score adds to every count.
ADDED = 0.1
#: Text bytes for each hash range, and for each task that scores.
PART_BYTES = 16 << 20
#: Longer texts are walked in pieces of so many tokens at once.
PIECE_TOKENS = 512
_END = np.uint64(1)
#: Pairs and triples keep 56 bits of their hashes: zero bytes cost no room in the shuffle.
_KEPT_BITS = ~np.uint64(0xFF)
_ZSTD = pa.Codec("zstd", 1)


def _squeeze(values: np.ndarray) -> bytes:
    """Compressed bytes of an array; sorted hashes take less room as steps."""
    return len(values).to_bytes(8, "little") + _ZSTD.compress(pack(values), asbytes=True)


def _restore(data: bytes, kind: type) -> np.ndarray:
    """The array that ``_squeeze`` wrote."""
    size = int.from_bytes(data[:8], "little") * np.dtype(kind).itemsize
    return unpack(_ZSTD.decompress(data[8:], size, asbytes=True), kind)


def _steps(keys: np.ndarray) -> np.ndarray:
    return np.diff(keys, prepend=np.uint64(0))


def _sequences(tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each token with the one before, places of triples' last tokens, and hashes of triples.

    A text's first token follows the end token and ends no triple.
    """
    firsts = np.cumsum(lengths) - lengths
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[firsts] = _END
    pairs = mix(mix(before) + tokens)
    inner = np.ones(len(tokens), dtype=bool)
    inner[firsts] = False
    third = np.flatnonzero(inner)
    return pairs & _KEPT_BITS, third, mix(pairs[third - 1] + mix(tokens[third])) & _KEPT_BITS


def _counted(keys: np.ndarray, trains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how often each occurs in training."""
    seen, counts = np.unique(keys[trains], return_counts=True)
    every = np.union1d(seen, np.unique(keys[~trains])) if not trains.all() else seen
    total = np.zeros(len(every), dtype=np.uint32)
    total[np.searchsorted(every, seen)] = counts
    return every, total


def _token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list, np.ndarray, np.ndarray, np.ndarray]]:
    """(block, keys, held out, tokens per text, tokens) of consecutive (key, held out, text) rows."""
    block = TaskContext.get().partitionId() << 24
    keys, held, lengths, tokens, waiting = [], [], [], [], 0
    for batch in batches:
        for found in words(batch.column(2), lower=True):
            # Every text's end follows its words.
            both = np.full(len(found.hashes) + found.rows, _END, dtype=np.uint64)
            both[np.arange(len(found.hashes)) + found.row_of_word()] = found.hashes
            keys.append(batch.column(0).slice(found.first_row, found.rows))
            held.append(batch.column(1).slice(found.first_row, found.rows).to_numpy(zero_copy_only=False).astype(bool))
            lengths.append(np.diff(found.bounds) + 1)
            tokens.append(both)
            waiting += len(both)
            if waiting >= BLOCK_TOKENS:
                yield block, keys, np.concatenate(held), np.concatenate(lengths), np.concatenate(tokens)
                block, keys, held, lengths, tokens, waiting = block + 1, [], [], [], [], 0
    if waiting:
        yield block, keys, np.concatenate(held), np.concatenate(lengths), np.concatenate(tokens)


def _requests(rows: DataFrame, buckets: int) -> DataFrame:
    """Per block, order and hash range: the distinct hashes and their training counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, held, lengths, tokens in _token_blocks(batches):
            trains = np.repeat(~held, lengths)
            pairs, third, triples = _sequences(tokens, lengths)
            for order, keys, trained in ((1, tokens, trains), (2, pairs, trains), (3, triples, trains[third])):
                keys, counts = _counted(keys, trained)
                bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                bounds = np.searchsorted(bucket, np.arange(buckets + 1))
                for b, (s, e) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    if s < e:
                        row = [[b], [order], [block], [_squeeze(_steps(keys[s:e]))], [_squeeze(counts[s:e])]]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x, t) for x, t in zip(row, _REQUEST_TYPES, strict=True)], _REQUEST_NAMES
                        )

    return rows.mapInArrow(run, "bucket int, level int, block long, keys binary, counts binary")


_REQUEST_TYPES = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
_REQUEST_NAMES = ["bucket", "level", "block", "keys", "counts"]


def _answers(requests: DataFrame, partitions: int) -> DataFrame:
    """The totals for every request, and per hash range the numbers of all, of distinct ones, and of those met once and twice."""

    def total(key: tuple, group: pa.Table) -> pa.Table:
        keys = [np.cumsum(_restore(x, np.uint64), dtype=np.uint64) for x in group["keys"].to_pylist()]
        counts = np.concatenate([_restore(x, np.uint32) for x in group["counts"].to_pylist()]).astype(np.int64)
        every, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(at, weights=counts, minlength=len(every)).astype(np.int64)
        asked = np.split(totals[at], np.cumsum([len(x) for x in keys])[:-1])
        stats = [int(totals.sum()), int((totals > 0).sum()), int((totals == 1).sum()), int((totals == 2).sum())]
        rows = len(keys)
        return pa.table(
            {
                "bucket": pa.array([key[0]] * rows, pa.int32()),
                "level": pa.array([key[1]] * rows, pa.int32()),
                "block": group["block"],
                "totals": [_squeeze(x) for x in asked],
                "check": [int(np.bitwise_xor.reduce(x).view(np.int64)) for x in keys],
                "stats": pa.array([stats] + [None] * (rows - 1), pa.list_(pa.int64())),
            }
        )

    schema = "bucket int, level int, block long, totals binary, check long, stats array<long>"
    return map_groups(requests, ["bucket", "level"], total, schema, partitions)


def _token_rows(rows: DataFrame, kind: str) -> DataFrame:
    """Per block: keys, held-out flags, lengths, the distinct tokens, and each token's place among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, keys, held, lengths, tokens in _token_blocks(batches):
            every, places, counts = np.unique(tokens, return_inverse=True, return_counts=True)
            # Frequent tokens get low numbers, which compress well.
            order = np.argsort(-counts, kind="stable")
            rank = np.empty(len(order), dtype=np.uint32)
            rank[order] = np.arange(len(order))
            every, places = every[order], rank[places]
            ids = pa.concat_arrays(keys)
            columns = [
                pa.array([block], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                *(pa.array([_squeeze(x)], pa.binary()) for x in (held, lengths.astype(np.uint32), every, places)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["block", "ids", "held", "lengths", "tokens", "places"])

    schema = f"block long, ids array<{kind}>, held binary, lengths binary, tokens binary, places binary"
    return rows.mapInArrow(run, schema)


def new_word_share(count: np.ndarray, n: int, v: int, once: int) -> np.ndarray:
    """Share of new words among those that follow a word met ``count`` times, by Heaps' law."""
    growth = _growth(v, once)
    count = np.maximum(count, 1).astype(np.float64)
    return growth * np.minimum(v * (count / max(n, 1)) ** growth / count, 1)


def _growth(distinct: int, once: int) -> float:
    """Exponent by which the number of distinct items grows with the number of draws."""
    return min(max(once / max(distinct, 1), 0.05), 0.95)


@dataclass
class Grams:
    """Distinct words, pairs or triples of some texts: their counts, and for each token which of them it ends."""

    counts: np.ndarray
    which: np.ndarray
    first: np.ndarray  # one place where each of them ends


@dataclass
class Automaton:
    """States and arcs that some texts can reach; state 0 is the root.

    ``arcs`` are sorted numbers of state and token; states other than the root fail to shorter contexts.
    """

    tokens: int
    arcs: np.ndarray
    logs: np.ndarray
    targets: np.ndarray
    shorter: np.ndarray
    backoff: np.ndarray
    start: int

    def read(self, state: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of one token after each state, and the state that follows."""
        state, log, waiting = state.copy(), np.zeros(len(state)), np.arange(len(state))
        while len(waiting):
            wanted = state[waiting] * self.tokens + token[waiting]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            found = self.arcs[arc] == wanted
            there, arc = waiting[found], arc[found]
            log[there] += self.logs[arc]
            state[there] = self.targets[arc]
            waiting = waiting[~found]
            log[waiting] += self.backoff[state[waiting]]
            state[waiting] = self.shorter[state[waiting]]
        return log, state

    def walk(self, token: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """log10 probability of every token; all texts advance together.

        A state depends on two tokens at most.  So the pieces of a long text can be walked at
        once: each but the first starts at the root, two tokens early, and is in the right state
        when its own tokens begin.
        """
        pieces = -(-lengths // PIECE_TOKENS)
        within = ragged(np.zeros(len(lengths), dtype=np.int64), pieces) * PIECE_TOKENS
        early = np.where(within > 0, 2, 0)
        size = np.minimum(np.repeat(lengths, pieces) - within, PIECE_TOKENS) + early
        begin = np.repeat(np.cumsum(lengths) - lengths, pieces) + within - early
        order = np.argsort(-size, kind="stable")
        begin, size, early = begin[order], size[order], early[order]
        state = np.where(early > 0, 0, self.start)
        logs = np.empty(len(token))
        for step in range(size.max(initial=0)):
            live = np.searchsorted(-size, -step)
            at = begin[:live] + step
            log, state = self.read(state[:live], token[at])
            own = early[:live] <= step
            logs[at[own]] = log[own]
        return logs


def build_automaton(words: Grams, pairs: Grams, triples: Grams, third: np.ndarray, before: np.ndarray, end: int, stats: dict) -> Automaton:
    """The automaton of the counted words, pairs and triples.

    ``third`` holds the places where triples end, ``before`` the word before each place, ``end`` is
    the end token; ``stats`` has, by length, the numbers of all, of distinct ones, and of those met
    once and twice.
    """
    n, v, once, twice = stats[1]
    discount = (once + 1) / (once + 2 * twice + 2)
    # One unknown class gets what is taken from the known words.
    root = np.where(words.counts > 0, words.counts - discount, max(discount * v, ADDED)) / max(n, ADDED)
    fail = new_word_share(words.counts, n, v, once)
    context, word = before[pairs.first], words.which[pairs.first]
    after_word = (1 - fail[context]) * pairs.counts / np.maximum(words.counts[context], 1) + fail[context] * root[word]
    growth = _growth(*stats[3][1:3])
    pair_fail = growth * np.maximum(pairs.counts, 1.0) ** (growth - 1)
    last = third[triples.first]
    wide, narrow = pairs.which[last - 1], pairs.which[last]
    after_pair = (1 - pair_fail[wide]) * triples.counts / np.maximum(pairs.counts[wide], 1) + pair_fail[wide] * after_word[narrow]

    # States: the root, then words, then pairs; those that never occur in training have no arcs.
    size, first_pair = len(words.counts), 1 + len(words.counts)
    known, seen = np.flatnonzero(pairs.counts), np.flatnonzero(triples.counts)
    parts = [(np.arange(size), root, np.where(words.counts > 0, 1 + np.arange(size), 0))]
    for state, token, log, target in (
        (1 + context[known], word[known], after_word[known], first_pair + known),
        (first_pair + wide[seen], words.which[last[seen]], after_pair[seen], first_pair + narrow[seen]),
    ):
        arcs = state.astype(np.int64) * size + token
        order = np.argsort(arcs)
        parts.append((arcs[order], log[order], target[order]))
    arcs, chances, targets = (np.concatenate(x) for x in zip(*parts, strict=True))
    return Automaton(
        tokens=size,
        arcs=arcs,
        logs=np.log10(chances, out=chances),
        targets=targets,
        shorter=np.concatenate([np.zeros(first_pair, dtype=np.int64), 1 + word]),
        backoff=np.log10(np.concatenate([[1.0], fail, pair_fail])),
        start=1 + end if words.counts[end] else 0,
    )


def _grams(given: pa.Table, level: int, hashes: np.ndarray) -> Grams:
    """The distinct ones of a block's words, pairs or triples, with their answered counts."""
    distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    return Grams(_totals(given, level, distinct), which.astype(np.int32), first.astype(np.int32))


def _totals(given: pa.Table, level: int, keys: np.ndarray) -> np.ndarray:
    """The answered counts of a block's sorted ``keys``."""
    part = given.filter(pc.equal(given["level"], level))
    totals = [_restore(x, np.int64) for x in part["totals"].to_pylist()]
    ends = np.cumsum([0, *map(len, totals)])
    same = ends[-1] == len(keys)
    if same and len(keys):
        same = (np.bitwise_xor.reduceat(keys, ends[:-1]).view(np.int64) == part["check"].to_numpy()).all()
    if not same:
        raise ValueError("the texts changed between two reads")
    return np.concatenate([np.zeros(0, np.int64), *totals])


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: counts of tokens and known tokens, the plain word score and the automaton's score.

    Texts whose ``crc32`` of the key leaves no remainder by ``HELD_OUT_PARTS`` are
    held out; the model learns from all others.  ``docs`` is read twice and must
    give the same rows in the same order, as files do; otherwise the run fails.
    """
    held = F.coalesce(F.crc32(F.col(key).cast("string")) % HELD_OUT_PARTS == 0, F.lit(False))
    rows = docs.select(F.col(key), held.alias("_held"), F.col(text).alias("_text"))
    kind = docs.select(key).schema[0].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(8, -(-size // PART_BYTES))
    answers = materialize(_answers(_requests(rows, parts), parts))
    sums = [F.coalesce(F.sum(F.col("stats")[i]), F.lit(0)).alias(f"n{i}") for i in range(4)]
    stats = {level: (0, 0, 0, 0) for level in (1, 2, 3)}
    stats |= {level: tuple(found) for level, *found in answers.groupBy("level").agg(*sums).collect()}
    names = [key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def solve(_, group: pa.Table) -> pa.Table:
        own = group.filter(group["ids"].is_valid())
        given = group.filter(group["totals"].is_valid()).sort_by("bucket")
        if len(own) != 1:
            raise ValueError("the texts changed between two reads")
        held, lengths, tokens, places = (
            _restore(own[name][0].as_py(), kind)
            for name, kind in (("held", bool), ("lengths", np.uint32), ("tokens", np.uint64), ("places", np.uint32))
        )
        lengths = lengths.astype(np.int64)
        # Each step replaces the hashes of the one before, which take much memory.
        pairs, third, triples = _sequences(tokens[places], lengths)
        triples = _grams(given, 3, triples)
        pairs = _grams(given, 2, pairs)
        single = _grams(given, 1, tokens[places])
        places, end = single.which, int(single.which[lengths[0] - 1])
        starts = np.cumsum(lengths) - lengths
        before = np.append(np.int32(end), places[:-1])
        before[starts] = end
        automaton = build_automaton(single, pairs, triples, third, before, end, stats)
        count, (n, v, *_) = single.counts, stats[1]
        plain = np.log10((count + ADDED) / (n + ADDED * (v + 1)))
        return pa.table(
            [
                own["ids"].combine_chunks().flatten(),
                pa.array(held),
                pa.array(lengths),
                pa.array(np.add.reduceat((count > 0).astype(np.int64)[places], starts)),
                pa.array(np.full(len(held), n)),
                pa.array(np.add.reduceat(plain[places], starts)),
                pa.array(np.add.reduceat(automaton.walk(places, lengths), starts)),
            ],
            names=names,
        )

    both = _token_rows(rows, kind).unionByName(answers.drop("stats"), allowMissingColumns=True)
    schema = f"`{key}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return map_groups(both, ["block"], solve, schema, parts)
