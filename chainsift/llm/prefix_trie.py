"""A trie of conversations: which of them share their first turns, and how much text that saves.

Every task puts its conversations into a z-fast trie.  Such a trie has nodes
only where conversations end or part.  A hash table finds each node by its
handle: the prefix whose depth, among the depths of the node's edge, is
divisible by the highest power of two.  A binary search over such depths finds
where a conversation leaves the trie with few lookups, however long it is.

Full tries are expanded into one row per depth of every edge, and Spark merges
equal prefixes of all tasks.  So copies and common openings are counted before
they are shuffled, and a prefix that a third of all conversations share is no
more work than others.

Turns sort by number, null first, then by role and text; null roles and texts
count as empty.  Rows without a ``conv_id`` are left out.  One conversation's
turn digests (not its texts) are held in the memory of one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from chainsift.llm.groups import map_groups
from chainsift.session import materialize

ROOT = hashlib.blake2b(digest_size=16).digest()
#: Turns that a trie holds before it is expanded and a new one begins.
TRIE_TURNS = 200_000


def handle_depth(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the highest power of two."""
    return high & -(1 << ((low ^ high).bit_length() - 1))


class Node:
    """The edge of depths (``start``, ``end``] of ``path``, the hashes of a conversation's prefixes."""

    __slots__ = ("start", "end", "path", "chars", "children", "count", "least")

    def __init__(self, start: int, end: int, path: list[bytes], chars: list[int]) -> None:
        self.start, self.end, self.path, self.chars = start, end, path, chars
        self.children: dict[bytes, Node] = {}
        self.count, self.least = 0, None


class Trie:
    """A z-fast trie of prefix hashes; ``path[d]`` stands for the first d turns and ``chars[d]`` for the d-th text."""

    def __init__(self) -> None:
        self.root = Node(-1, 0, [ROOT], [0])
        self.handles: dict[bytes, Node] = {}
        self.size = 0

    def _exit(self, path: list[bytes]) -> tuple[Node, Node]:
        """The deepest node whose whole prefix begins ``path``, and the node in whose edge the path ends or leaves."""
        low, high, above = 0, len(path) - 1, self.root
        while low < high:
            middle = handle_depth(low, high)
            node = self.handles.get(path[middle])
            if node is None:
                high = middle - 1
            elif node.end < len(path) and path[node.end] == node.path[node.end]:
                low, above = node.end, node
            else:
                high = node.start
        if above.end + 1 < len(path):
            return above, above.children.get(path[above.end + 1], above)
        return above, above

    def insert(self, key: int, path: list[bytes], chars: list[int]) -> None:
        above, node = self._exit(path)
        if node is not above:
            low, high = node.start + 1, min(node.end, len(path) - 1)
            while low < high:  # the last depth at which both agree
                middle = (low + high + 1) // 2
                low, high = (middle, high) if path[middle] == node.path[middle] else (low, middle - 1)
            if low < node.end:
                node = self._split(above, node, low)
        if node.end + 1 < len(path):
            leaf = Node(node.end, len(path) - 1, path, chars)
            node.children[path[node.end + 1]] = leaf
            self.handles[path[handle_depth(leaf.start, leaf.end)]] = leaf
            self.size += leaf.end - leaf.start
            node = leaf
        node.count += 1
        node.least = key if node.least is None else min(node.least, key)

    def _split(self, above: Node, node: Node, depth: int) -> Node:
        """Cut the edge of ``node`` below ``above`` at ``depth``; returns the new upper part."""
        del self.handles[node.path[handle_depth(node.start, node.end)]]
        upper = Node(node.start, depth, node.path, node.chars)
        above.children[node.path[node.start + 1]] = upper
        upper.children[node.path[depth + 1]] = node
        node.start = depth
        for part in (upper, node):
            self.handles[part.path[handle_depth(part.start, part.end)]] = part
        return upper

    def expand(self) -> Iterator[tuple]:
        """Every depth of every edge: prefix hash, that of its parent, depth, characters of its last text,
        conversations below, the smallest of them, and the characters they all hold from there on."""
        order = [self.root]
        for node in order:
            order.extend(node.children.values())
        text: dict[int, int] = {}
        for node in reversed(order):
            below = sum(text.pop(id(child)) for child in node.children.values())
            for child in node.children.values():
                node.count += child.count
                node.least = child.least if node.least is None else min(node.least, child.least)
            for depth in range(node.end, node.start, -1):
                below += node.count * node.chars[depth]
                parent = node.path[depth - 1] if depth else None
                yield node.path[depth], parent, depth, node.chars[depth], node.count, node.least, below
            text[id(node)] = below


def _batches(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(rows), 65536):
        part = rows[at : at + 65536]
        columns = [pa.array(column, field.type) for column, field in zip(zip(*part, strict=True), schema, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path, chars, last): each conversation's prefix hashes and text lengths, both from depth 0."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.unhex(F.substring(digest, 1, 32)).alias("digest"), F.length(text).cast("long").alias("chars")
    )

    def solve(key: tuple, group: pa.Table) -> pa.Table:
        numbers, digests, lengths = (group[name].to_pylist() for name in ("turn", "digest", "chars"))
        path, chars = [ROOT], [0]
        for _, _, digest, length in sorted((n is not None, n or 0, d, c) for n, d, c in zip(numbers, digests, lengths, strict=True)):
            path.append(hashlib.blake2b(path[-1] + digest, digest_size=16).digest())
            chars.append(length)
        lists = pa.array([path], pa.list_(pa.binary())), pa.array([chars], pa.list_(pa.int64()))
        return pa.table({"conv_id": group["conv_id"][:1], "path": lists[0], "chars": lists[1], "last": [path[-1]]})

    return map_groups(rows, ["conv_id"], solve, "conv_id long, path array<binary>, chars array<long>, last binary")


def _merged_nodes(paths: DataFrame) -> DataFrame:
    """One row per distinct prefix, from the tries of all tasks."""
    names = ["node", "parent", "depth", "chars", "n_convs", "conv_id", "text"]
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 5]
    schema, limit = pa.schema(list(zip(names, types, strict=True))), TRIE_TURNS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie()
        for batch in batches:
            for key, path, chars in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                trie.insert(key, path, chars)
                if trie.size >= limit:
                    yield from _batches(list(trie.expand()), schema)
                    trie = Trie()
        if trie.root.children or trie.root.count:
            yield from _batches(list(trie.expand()), schema)

    rows = paths.select("conv_id", "path", "chars").mapInArrow(
        run, "node binary, parent binary, depth long, chars long, n_convs long, conv_id long, text long"
    )
    return rows.groupBy("node").agg(
        F.first("parent").alias("parent"),
        F.first("depth").alias("depth"),
        F.first("chars").alias("chars"),
        F.sum("n_convs").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
        F.sum("text").alias("text"),
    )


def _subtrees(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per node, the childless nodes below it and the characters of the distinct texts below it.

    Every node belongs to its smallest conversation.  A conversation's own
    nodes are the last ones of its path, so it adds them to each of its prefixes.
    """
    own = nodes.groupBy("conv_id").agg(F.count("*").alias("own"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    rows = paths.select("conv_id", "path", "chars").join(own, "conv_id")
    schema = pa.schema([("node", pa.binary()), ("n_leaves", pa.int64()), ("distinct_text", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bytes, list[int]] = {}
            for path, chars, own, leaf in zip(*(batch.column(i).to_pylist() for i in range(1, 5)), strict=True):
                total = 0
                for depth in range(len(path) - 1, -1, -1):
                    total += chars[depth] if depth >= len(path) - own else 0
                    sums = found.setdefault(path[depth], [0, 0])
                    sums[0] += leaf
                    sums[1] += total
            yield from _batches([(node, *sums) for node, sums in found.items()], schema)

    spread = rows.mapInArrow(run, "node binary, n_leaves long, distinct_text long")
    return spread.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("distinct_text").alias("distinct_text"))


def _ends(paths: DataFrame) -> DataFrame:
    """Per node where conversations end, the SHA-256 of their ids, ascending and joined by commas.

    The ids of a node stream through one task in order; none are collected.
    """
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, done = None, None, []
        for batch in batches:
            for node, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if node != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = node, hashlib.sha256(str(key).encode())
                else:
                    digest.update(f",{key}".encode())
            yield from _batches(done, schema)
            done = []
        if digest:
            yield from _batches([(current, digest.hexdigest())], schema)

    rows = paths.select(F.col("last").alias("node"), "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return rows.mapInArrow(run, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct sequence of first turns of (conv_id, turn, role, text) as a node, from the empty one on.

    A node is named by ``depth`` and the smallest of its ``n_convs``
    conversations.  ``saved_tokens`` are the characters that storing the texts
    of its subtree once each saves.  ``conversations`` may list further
    ``conv_id`` without turns; they end at the root.  Without any conversation
    there are no nodes.
    """
    paths = _paths(turns)
    if conversations is not None:
        without = conversations.select("conv_id").where("conv_id is not null").distinct().join(turns, "conv_id", "left_anti")
        root = F.lit(ROOT)
        paths = paths.union(without.select("conv_id", F.array(root), F.array(F.lit(0).cast("long")), root))
    paths = materialize(paths)
    nodes = materialize(_merged_nodes(paths))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").na.fill(0, ["n_children"])
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(_subtrees(paths, nodes), "node")
        .join(_ends(paths), "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            (F.col("text") - F.col("distinct_text")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
