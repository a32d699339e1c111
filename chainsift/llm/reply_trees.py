"""Conversations from reply trees: find every branch, rank the branches, and format the best as one text each.

Messages point to the message they answer.  Branches are found by joining the
messages with themselves: after n joins each message knows its ancestor 2**n
steps up and the sum of scores between, so long threads take few rounds.

In the formatted text, control strings start with ``<|``.  A ``<``, any
backslashes and a ``|`` inside a message get one more backslash, and lose it
when read back, so no message can imitate a control string.

Null texts and roles count as empty.  A message whose parent is missing starts
a tree; messages whose parents form a circle belong to no branch.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from chainsift.llm.groups import map_groups
from chainsift.session import materialize

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<(\\*)\\\|")
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    """The text with no control string in it."""
    return _CONTROL.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return _ESCAPED.sub(r"<\1|", text)


def format_turns(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """One text of (role, text) turns, and the spans of ``learned`` turns' texts for the loss."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == learned:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


def replies_in_order(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text): each turn answers the one before.

    Turns sort by number, null first, then by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order)
    return turns.select(
        F.col("conv_id").alias("tree_id"),
        number.cast("long").alias("message_id"),
        F.when(number > 1, number - 1).cast("long").alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages (``tree_id``, ``leaf_id``, ``message_id``, ``back``) on each tree's best branches.

    Branches rank by the mean score of their messages, ties to the smaller leaf;
    ``back`` counts the steps from the leaf.
    """
    ids = messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("total"))
    known = ids.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    parent = F.when(F.col("known"), F.col("parent_id"))
    level = ids.join(known, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", parent.alias("up"), "total", F.lit(1).cast("long").alias("n")
    )
    level = materialize(level)
    rounds = max(1, level.count().bit_length())
    levels = [level]
    while len(levels) <= rounds and not level.where("up is not null").isEmpty():
        above = level.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("up2"), F.col("total").alias("t2"), F.col("n").alias("n2"))
        higher = level.where("up is not null").join(above, ["tree_id", "up"], "left").select(
            "tree_id",
            "message_id",
            F.col("up2").alias("up"),
            (F.col("total") + F.coalesce("t2", F.lit(0.0))).alias("total"),
            (F.col("n") + F.coalesce("n2", F.lit(0))).alias("n"),
        )
        # Messages that have met their root are done and stay as they are.
        level = materialize(higher.union(level.where("up is null").select(*higher.columns)))
        levels.append(level)
    parents = levels[0].where("up is not null").select("tree_id", F.col("up").alias("message_id")).distinct()
    leaves = level.where("up is null").join(parents, ["tree_id", "message_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("n")), "message_id"))
    found = leaves.withColumn("rank", rank).where(F.col("rank") <= branches)
    found = found.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("back"))
    for power in range(len(levels) - 1, -1, -1):
        steps = levels[power].where("up is not null").select("tree_id", "message_id", "up")
        more = found.join(steps, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("up").alias("message_id"), (F.col("back") + (1 << power)).alias("back")
        )
        # Written every round: the next one reads it twice.
        found = materialize(found.union(more))
    return found


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Each chosen branch as one text: ``tree_id``, ``leaf_id``, ``conversation`` and its ``loss_spans``."""
    rows = best_branches(messages, branches).join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def solve(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("back", "descending")])
        turns = [(r or "", t or "") for r, t in zip(group["role"].to_pylist(), group["text"].to_pylist(), strict=True)]
        text, loss = format_turns(turns)
        loss = pa.array([[{"start": s, "end": e} for s, e in loss]], spans)
        return pa.table({"tree_id": [key[0]], "leaf_id": [key[1]], "conversation": [text], "loss_spans": loss})

    schema = "tree_id long, leaf_id long, conversation string, loss_spans array<struct<start: long, end: long>>"
    return map_groups(rows, ["tree_id", "leaf_id"], solve, schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the learned texts, as read from the formatted conversations."""
    names = ["tree_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                turns = read_turns(text)
                learned = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                every = "".join(f"{role}\n{body}\n" for role, body in turns)
                digests = [hashlib.sha256(x.encode()).hexdigest() for x in (every, learned)]
                rows.append((len(turns), digests[0], len(learned), digests[1], len(text)))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows, strict=True))], names)

    schema = "tree_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("tree_id", "conversation", "loss_spans").mapInArrow(run, schema)
