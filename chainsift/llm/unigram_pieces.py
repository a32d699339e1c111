"""Encode texts as SentencePiece ids by the best-scored split into pieces, and decode them.

The pieces stand in a double-array trie over UTF-8 bytes.  A Viterbi pass finds
the split with the highest sum of log scores.  Characters that no piece covers
become their bytes' pieces.  A space belongs to the start of the next piece, so
a text splits exactly at the spaces that follow other characters, and each
distinct part of a batch is encoded once.

A null text has null ids; an empty one has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from chainsift.llm.words import ragged, running_sums, slices, span_hashes

MARKER = "▁"
#: How far an uncovered character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Encoded parts that a task keeps for later texts.
REMEMBERED_PARTS = 1 << 20


@dataclass
class PieceModel:
    """Pieces with log scores and their double-array trie; spaces stand for markers."""

    pieces: list[bytes]  # text of each id; empty for control ids
    scores: np.ndarray
    byte_ids: np.ndarray  # id of each byte's piece, or the unknown id
    base: np.ndarray
    owner: np.ndarray
    piece_at: np.ndarray
    splits: bool  # no piece has a space after another character

    @staticmethod
    def build(pieces: list[tuple[str, float]], byte_ids: dict[int, int], unknown: int) -> PieceModel:
        """``pieces`` by id; those with an empty text are never produced."""
        texts = [piece.replace(MARKER, " ").encode() for piece, _ in pieces]
        base, owner, piece_at = _double_array({text: i for i, text in enumerate(texts) if text})
        for byte, i in byte_ids.items():
            texts[i] = bytes([byte])
        return PieceModel(
            texts,
            np.array([score for _, score in pieces], dtype=np.float64),
            np.array([byte_ids.get(byte, unknown) for byte in range(256)], dtype=np.int32),
            base,
            owner,
            piece_at,
            not any(b" " in text.lstrip(b" ") for text in texts),
        )


def _double_array(ids: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``owner`` and ``piece_at``: the child of state s by byte b is base[s] + b if s owns it."""
    children: list[dict[int, int]] = [{}]
    value = [-1]
    for text, i in ids.items():
        node = 0
        for byte in text:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                value.append(-1)
            node = children[node][byte]
        value[node] = i
    size = 2 * len(children) + 512
    base, owner, piece_at = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    free, state_of = bytearray(b"\1") * size, {0: 0}
    free[0] = 0
    # Where to look for room, for single children and for several; crowded stretches are left behind.
    room = {True: 1, False: 1}
    queue = [0]
    while queue:
        node = queue.pop()
        found = children[node]
        if found:
            single = len(found) == 1
            while not free[room[single]]:
                room[single] += 1
            first, start = min(found), room[single]
            while start < first + 1 or not all(free[start - first + byte] for byte in found):
                start += 1
                if start + 512 > len(free):
                    more = len(free)
                    free += bytearray(b"\1") * more
                    base = np.append(base, np.zeros(more, np.int32))
                    owner, piece_at = (np.append(x, np.full(more, -1, np.int32)) for x in (owner, piece_at))
            if start > room[single] + 256:
                room[single] += 64
            state = state_of[node]
            base[state] = start - first
            for byte, child in found.items():
                at = start - first + byte
                free[at], owner[at], piece_at[at], state_of[child] = 0, state, value[child], at
            queue.extend(found.values())
    return base, owner, piece_at


def read_model(path: str, ranked: bool = False) -> PieceModel:
    """The pieces of a SentencePiece model file.

    ``ranked``: the file's scores only order its pieces, as those of merge models
    do; by Zipf's law, the log score of a piece is then minus the log of its rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in ids]
    scores = np.array([model.get_score(i) for i in ids])
    if ranked:
        order = np.argsort(np.where(special, -np.inf, scores))[::-1]
        scores[order] = -np.log(np.arange(len(order)) + 2.0)
    pieces = [("" if special[i] else model.id_to_piece(i), float(scores[i])) for i in ids]
    return PieceModel.build(pieces, {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}, model.unk_id())


def _split(model: PieceModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the best split of every span between ``offsets``, and the number of ids of each."""
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    span_end = np.repeat(offsets[1:], np.diff(offsets))
    next_head = np.append(heads[1:], len(data))
    char_end = np.minimum(next_head, span_end[heads])
    starts, ends, ids = [], [], []
    covered = np.zeros(len(data), dtype=bool)
    start, at, state = heads, heads, np.zeros(len(heads), dtype=np.int64)
    last = np.zeros(len(data), dtype=np.int64)
    last[heads] = char_end
    while len(start):
        to = model.base[state] + data[at]
        good = model.owner[to] == state
        start, at, state = start[good], at[good] + 1, to[good]
        piece = model.piece_at[state]
        hit = piece >= 0
        starts.append(start[hit])
        ends.append(at[hit])
        ids.append(piece[hit])
        single = start[hit & (at == last[start])]
        covered[single] = True
        more = at < span_end[start]
        start, at, state = start[more], at[more], state[more]
    bare = ~covered[heads]
    starts, ends = np.concatenate([*starts, heads[bare]]), np.concatenate([*ends, char_end[bare]])
    ids = np.concatenate([*ids, np.full(int(bare.sum()), -1)])
    worst = float(model.scores.min()) - UNKNOWN_PENALTY
    scores = np.where(ids >= 0, model.scores[ids], worst)
    # All spans advance together: edges that start at the same distance never share an end.
    distance = starts - np.repeat(offsets[:-1], np.diff(offsets))[starts]
    order = np.argsort(distance, kind="stable")
    bounds = np.searchsorted(distance[order], np.arange(distance.max(initial=-1) + 2))
    best = np.full(len(data) + 1, -np.inf)
    # A span's start and the span before it share a place, so ends are kept one further.
    value_at_start, edge_to = np.full(len(data) + 1, -np.inf), np.full(len(data) + 1, -1)
    value_at_start[offsets[:-1]] = 0
    is_start = np.zeros(len(data) + 1, dtype=bool)
    is_start[offsets[:-1]] = True
    for low, high in zip(bounds, bounds[1:], strict=False):
        edges = order[low:high]
        begin = starts[edges]
        value = np.where(is_start[begin], value_at_start[begin], best[begin]) + scores[edges]
        better = value > best[ends[edges]]
        edges, value = edges[better], value[better]
        best[ends[edges]], edge_to[ends[edges]] = value, edges
    spans, at, found = np.arange(len(offsets) - 1), offsets[1:].copy(), []
    live = at > offsets[:-1]
    spans, at = spans[live], at[live]
    while len(spans):
        edge = edge_to[at]
        found.append((spans, edge))
        at = starts[edge]
        live = at > offsets[spans]
        spans, at = spans[live], at[live]
    if not found:
        return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
    span = np.concatenate([s for s, _ in found])
    edge = np.concatenate([e for _, e in found])
    order = np.argsort(starts[edge])
    span, edge = span[order], edge[order]
    length = np.where(ids[edge] >= 0, 1, ends[edge] - starts[edge])
    result = np.repeat(ids[edge], length)
    unknown = result < 0
    result[unknown] = model.byte_ids[data[ragged(starts[edge], length)[unknown]]]
    return result.astype(np.int32), np.bincount(span, weights=length, minlength=len(offsets) - 1).astype(np.int64)


class Encoded:
    """Parts of texts that a task has encoded before, by hash; it starts anew when it holds too many."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start in ``ids`` and number of ids of every span of ``data``."""
        hashes, first, which = np.unique(
            span_hashes(running_sums(data), starts, ends), return_index=True, return_inverse=True
        )
        if len(self.hashes) > REMEMBERED_PARTS:
            self._clear()
        at = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[at] != hashes
        new |= at == len(self.hashes)
        lengths = (ends - starts)[first[new]]
        ids, sizes = _split(self.model, data[ragged(starts[first[new]], lengths)], np.append(0, np.cumsum(lengths)))
        every = np.append(self.hashes, hashes[new])
        order = np.argsort(every, kind="stable")
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)[order]
        self.sizes = np.append(self.sizes, sizes)[order]
        self.hashes, self.ids = every[order], np.append(self.ids, ids)
        at = np.searchsorted(self.hashes, hashes)[which]
        return self.starts[at], self.sizes[at]


def encode(model: PieceModel, column: pa.Array, before: Encoded | None = None) -> pa.Array:
    """Ids of every text of a string column; ``before`` keeps what earlier columns had in common."""
    before = before or Encoded(model)
    spaced = pc.binary_join_element_wise("", pc.replace_substring(column.cast(pa.string()), MARKER, " "), " ")
    column = pc.if_else(pc.equal(pc.binary_length(spaced), 1), "", spaced)
    ids, counts = [], []
    for _, data, offsets in slices(column):
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[offsets] = True
        if model.splits:
            space = data == 0x20
            begins[1:-1] |= space[1:] & ~space[:-1]
        bounds = np.flatnonzero(begins)
        starts, ends = bounds[:-1], bounds[1:]
        places, sizes = before.find(data, starts, ends)
        ids.append(before.ids[ragged(places, sizes)])
        total = np.append(0, np.cumsum(sizes))[np.searchsorted(starts, offsets)]
        counts.append(np.diff(total))
    ends = np.cumsum(np.concatenate(counts)) if counts else np.zeros(0, np.int64)
    offsets = pa.array(np.append(0, ends).astype(np.int32), mask=np.append(column.is_null().to_numpy(zero_copy_only=False), False))
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32)))


def decode(model: PieceModel, ids: pa.Array) -> list[str | None]:
    """The text of every list of ids; bytes that are no UTF-8 become replacement characters."""
    flat = ids.flatten().to_numpy(zero_copy_only=False)
    sizes = np.array([len(text) for text in model.pieces])
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(model.pieces), np.uint8)[ragged(starts[flat], sizes[flat])].tobytes()
    counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    bounds = np.append(0, np.cumsum(sizes[flat]))[np.append(0, np.cumsum(counts))].tolist()
    spans = zip(ids.is_valid().to_pylist(), bounds[:-1], bounds[1:], strict=True)
    return [data[start:end].removeprefix(b" ").decode(errors="replace") if valid else None for valid, start, end in spans]


def encode_documents(docs: DataFrame, model: PieceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` and ``n_ids`` of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = Encoded(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                ids = encode(shared.value, part.column(1), before)
                yield pa.RecordBatch.from_arrays([part.column(0), ids, pc.list_value_length(ids)], [key, "ids", "n_ids"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(F.col(key), F.col(text).alias("_text")).mapInArrow(run, f"`{key}` {kind}, ids array<int>, n_ids int")


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Every row with the ``text`` of its ``ids``."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    names = [name for name in encoded.columns if name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                texts = pa.array(decode(shared.value, part.column("ids")), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*names, "text"])

    rows = encoded.select(*[F.col(f"`{name}`") for name in names])
    return rows.mapInArrow(run, T.StructType([*rows.schema, T.StructField("text", T.StringType())]))
