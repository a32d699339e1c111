"""Quality rules: repetition and length rules, then perplexity bands per language.

One band is over whole words, whose counts are kept per language and grow with
the corpus.  The other is over characters: an interpolated modified Kneser-Ney
model over four of them, for all languages.  Characters are read as 64 classes
(lower-case letters one by one, all capitals together, digits together, and so
on), so that model has at most 64**4 entries whatever the corpus holds; Spark
counts them over every text.  It is stored as sorted code arrays and expanded
to a table in each Python worker.

Nulls count as empty texts; an empty text has no words and fails the length
rule.  A null language is a language of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from chainsift.llm.word_costs import word_costs
from chainsift.llm.words import Words, mix, per_row, sequence_hashes, slices, words
from chainsift.session import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: How far the perplexity band reaches below and above the quartiles, in interquartile ranges.
BAND_BELOW, BAND_ABOVE = 6.0, 4.0
#: Length at which a text's band is wider by the square root of two.
SHORT_TEXT_CHARS = 500
#: How far the band of word perplexity reaches above its upper quartile.  It has no lower end: common words are no fault.
WORD_BAND_ABOVE = 3.5
SHORT_TEXT_WORDS = 50
#: Least interquartile ranges, for languages with few texts or many near-copies.
LEAST_RANGE, LEAST_WORD_RANGE = 0.01, 0.1

CLASSES = 64
ORDER = 4
_SYMBOLS = b"#*$%&|<>"
_MARKS = b".,;:!?'\"-()"


def _character_classes() -> np.ndarray:
    classes = np.full(256, 29, dtype=np.uint32)  # other ASCII
    classes[ord("a") : ord("z") + 1] = np.arange(26)
    classes[ord("A") : ord("Z") + 1] = 26
    classes[ord("0") : ord("9") + 1] = 27
    classes[list(b" ")] = 28
    classes[list(b"\n\r\t\x0b\x0c")] = 30
    classes[list(_SYMBOLS)] = 31
    classes[list(_MARKS)] = 32 + np.arange(len(_MARKS))
    first = 32 + len(_MARKS)
    classes[128:] = first + np.arange(128) % (CLASSES - first)
    return classes


_CLASS_OF = _character_classes()
_IS_SYMBOL = np.isin(np.arange(256), list(_SYMBOLS))


def _codes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Code of the four classes that end at each byte; line breaks stand before a text's start."""
    classes = _CLASS_OF[data]
    codes = classes.copy()
    starts = offsets[:-1][np.diff(offsets) > 0]
    for back in range(1, ORDER):
        before = np.full(len(classes), 30, dtype=np.uint32)
        before[back:] = classes[:-back]
        for step in range(back):
            inside = starts + step
            before[inside[inside < len(before)]] = 30
        codes += before << np.uint32(6 * back)
    return codes


@dataclass
class CharacterModel:
    """Sorted codes of the seen four-class sequences and their counts."""

    codes: np.ndarray
    counts: np.ndarray

    @cached_property
    def table(self) -> np.ndarray:
        """log10 probability of the last class given the three before, for every code."""
        counts = np.zeros(CLASSES**ORDER, dtype=np.float32)
        counts[self.codes] = self.counts
        levels = []
        for _ in range(ORDER):
            levels.append(counts.reshape(-1, CLASSES))
            # The next lower order counts in how many ways each sequence is preceded.
            counts = (counts.reshape(CLASSES, -1) > 0).sum(axis=0).astype(np.float32)
        lower = np.full((1, CLASSES), 1 / CLASSES, dtype=np.float32)
        for counts in reversed(levels):
            discounts = _discounts(counts)
            # Replacing the counts a few contexts at a time keeps the worker's memory small.
            for start in range(0, len(counts), CLASSES**2):
                part = slice(start, start + CLASSES**2)
                below = lower[np.arange(len(counts))[part] % len(lower)]
                counts[part] = _interpolated(counts[part].astype(np.float64), discounts, below)
            lower = counts
        table = np.log10(lower, out=lower).ravel()
        # Multiples of 2**-20 add up exactly, however the texts are dealt into batches.
        table *= 1 << 20
        np.rint(table, out=table)
        table /= 1 << 20
        return table


def _interpolated(counts: np.ndarray, discounts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probabilities per context (row): discounted shares, and what is freed spread as ``lower``."""
    taken = np.minimum(discounts[np.minimum(counts, 3).astype(np.int8)], counts)
    total = counts.sum(axis=1, keepdims=True)
    seen = np.maximum(total, 1)
    share = np.where(total > 0, taken.sum(axis=1, keepdims=True) / seen, 1.0)
    return (counts - taken) / seen + share * lower


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more, from the counts of counts."""
    n = [float((counts == k).sum()) for k in (1, 2, 3, 4)]
    base = n[0] / (n[0] + 2 * n[1]) if n[0] and n[1] else 0.5
    estimates = [k - (k + 1) * base * n[k] / n[k - 1] if n[k - 1] and n[k] else k * base for k in (1, 2, 3)]
    return np.array([0.0, *(min(max(d, 0.05), k - 0.05) for k, d in zip((1, 2, 3), estimates, strict=True))])


def fit_character_model(docs: DataFrame, text: str = "text") -> CharacterModel:
    """Count the four-class sequences of every text; at most 64**4 rows reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CLASSES**ORDER, dtype=np.uint32)
        full = []
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                codes, seen = np.unique(_codes(data, offsets), return_counts=True)
                before = counts[codes]
                counts[codes] = before + seen.astype(np.uint32)
                over = counts[codes] < before  # a count passed 2**32
                full.extend(codes[over])
        for codes, values in ((np.flatnonzero(counts), None), (np.array(full, dtype=np.int64), 1 << 32)):
            values = counts[codes].astype(np.int64) if values is None else np.full(len(codes), values)
            for i in range(0, len(codes), 65536):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes[i : i + 65536].astype(np.int32)), pa.array(values[i : i + 65536])], ["code", "n"]
                )

    counted = docs.select(text).mapInArrow(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n"))
    found = counted.toArrow().sort_by("code")
    return CharacterModel(found["code"].to_numpy(), found["n"].to_numpy())


def _repeated_words(found: Words) -> np.ndarray:
    """Words per row that lie in a window of eight words found twice or more in the text."""
    row = found.row_of_word()
    marks = np.zeros(len(row) + 1, dtype=np.int64)
    if len(row) >= REPEAT_WINDOW:
        first = np.flatnonzero(row[: len(row) - REPEAT_WINDOW + 1] == row[REPEAT_WINDOW - 1 :])
        keys = mix(sequence_hashes(found.hashes, REPEAT_WINDOW)[first] + mix(row[first].astype(np.uint64)))
        ordered = np.sort(keys)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
            first = first[twice[at] == keys]
            marks[first] += 1
            marks[first + REPEAT_WINDOW] -= 1
    return per_row((np.cumsum(marks)[:-1] > 0).astype(np.int64), found.bounds)


def _repeated_lines(found: Words) -> np.ndarray:
    """Lines per row that hold a word and equal an earlier line of the text."""
    breaks = np.flatnonzero(found.data == 0x0A)
    starts = np.union1d(found.offsets[:-1], breaks + 1)
    starts = starts[starts < len(found.data)]
    row = np.searchsorted(found.offsets, starts, side="right") - 1
    ends = np.append(starts[1:], len(found.data))
    ends = ends - ((ends > starts) & (found.data[ends - 1] == 0x0A))
    filled = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    row, hashes = row[filled], found.span_hashes(starts[filled], ends[filled])
    _, first = np.unique(mix(hashes + mix(row.astype(np.uint64))), return_index=True)
    return np.bincount(row, minlength=found.rows) - np.bincount(row[first], minlength=found.rows)


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, log_perplexity double"


def _measure(column: pa.Array, table: np.ndarray) -> dict[str, np.ndarray]:
    """The measures of every text of a batch."""
    parts = []
    for found in words(column):
        n_words = np.diff(found.bounds)
        inside = per_row((found.data & 0xC0) != 0x80, np.ravel(np.column_stack([found.starts, found.ends])))[::2]
        repeated = _repeated_words(found)
        size = np.diff(found.offsets)
        score = per_row(table[_codes(found.data, found.offsets)].astype(np.float64), found.offsets)
        parts.append(
            {
                "n_words": n_words,
                "word_chars": per_row(inside, found.bounds) if len(inside) else np.zeros(found.rows, dtype=np.int64),
                "n_symbols": found.count(_IS_SYMBOL[found.data]),
                "n_dup_lines": _repeated_lines(found),
                "n_repeat_words": repeated,
                "base_failed": (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words),
                "log_perplexity": -score / np.maximum(size, 1),
            }
        )
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]} if parts else {}


def measure(docs: DataFrame, model, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` of every document beside its measures; ``model`` is a broadcast CharacterModel."""
    columns = [field for field in docs.select(*keys).schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _measure(batch.column(len(keys)), model.value.table)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[: len(keys)], *map(pa.array, found.values())], [*keys, *found]
                )

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in columns)
    return docs.select(*keys, F.col(text).alias("_text")).mapInArrow(run, f"{schema}, {MEASURES}")


def _texts(docs: DataFrame, lang: str, text: str) -> DataFrame:
    """A hash of language and text, a hash of the language, and the text of every row."""
    return docs.select(_text_id(lang, text).alias("id"), F.xxhash64(lang).alias("lang"), F.col(text).alias("text"))


def _text_id(lang: str, text: str) -> Column:
    return F.xxhash64(F.col(lang), F.coalesce(F.col(text), F.lit("")))


def _with_band(
    scores: DataFrame, value: str, least: float, reach: float, wider: Column
) -> tuple[DataFrame, Column, Column]:
    """``scores`` with the quartiles of ``value`` per language, and the band's unit and upper end.

    The quartiles are exact over values of four decimals, so reruns give the same bands.
    """
    counted = scores.where(F.col(value).isNotNull()).groupBy("lang", value).count()
    quartiles = counted.groupBy("lang").agg(F.percentile(value, [0.25, 0.75], F.col("count")).alias(f"{value}_q"))
    first, third = (F.col(f"{value}_q")[i] for i in (0, 1))
    unit = F.greatest(third - first, F.lit(least)) * wider
    return scores.join(F.broadcast(quartiles), "lang", "left"), unit, third + reach * unit


def text_scores(docs: DataFrame, model, lang: str = "lang", text: str = "text") -> DataFrame:
    """Per distinct text that passes the other rules: its word perplexity, and whether it lies in both bands.

    Copies count once for the bands, however many there are.
    """
    texts = _texts(docs, lang, text)
    costs = materialize(word_costs(texts))
    sizes = costs.groupBy("lang").agg(F.log10(F.sum("n")).alias("size"))
    of_words = costs.groupBy("id").agg(F.max("lang").alias("lang"), F.max("n").alias("n"), F.max("cost").alias("cost"))
    measured = measure(texts, model, ["id"]).where(~F.col("base_failed")).groupBy("id")
    measured = measured.agg(
        F.round(F.max("log_perplexity"), 4).alias("characters"),
        F.max("word_chars").alias("size_chars"),
        F.count("*").alias("copies"),
    )
    per_word = F.when(F.col("n") > 0, F.round(F.col("cost") / F.col("n") + F.col("size"), 4))
    scores = materialize(
        measured.join(of_words, "id").join(F.broadcast(sizes), "lang").withColumn("words", per_word).drop("cost", "size")
    )
    # Short texts vary more.
    wider = F.sqrt(1 + SHORT_TEXT_CHARS / F.greatest("size_chars", F.lit(1)))
    scores, unit, highest = _with_band(scores, "characters", LEAST_RANGE, BAND_ABOVE, wider)
    # The model knows a repeated text by heart, so a low perplexity says nothing about it.
    lowest = F.col("characters_q")[0] - BAND_BELOW * unit
    usual = (F.col("characters") <= highest) & ((F.col("characters") >= lowest) | (F.col("copies") > 1))
    wider = F.sqrt(1 + SHORT_TEXT_WORDS / F.greatest("n", F.lit(1)))
    scores, _, highest = _with_band(scores, "words", LEAST_WORD_RANGE, WORD_BAND_ABOVE, wider)
    usual &= F.coalesce(F.col("words") <= highest, F.lit(True))
    word_perplexity = F.col("words").alias("log_word_perplexity")
    return materialize(scores.select(F.col("id").alias("_id"), word_perplexity, usual.alias("_usual")))


def quality_verdicts(docs: DataFrame, key: str = "doc_id", lang: str = "lang", text: str = "text") -> DataFrame:
    """Per document its measures and ``kept``: whether it passes every rule.

    Every row gets a verdict, repeated keys included.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_character_model(docs, text))
    scores = text_scores(docs, model, lang, text)
    narrow = docs.select(F.col(key), _text_id(lang, text).alias("_id"), F.col(text).alias("_body"))
    judged = measure(narrow, model, [key, "_id"], "_body").join(scores, "_id", "left")
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce("_usual", F.lit(False))).drop("_id", "_usual")


def keep_good_documents(docs: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame:
    """The rows that pass every rule, with exactly the columns they came with."""
    model = docs.sparkSession.sparkContext.broadcast(fit_character_model(docs, text))
    unusual = text_scores(docs, model, lang, text).where(~F.col("_usual")).select("_id")
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("_row")
    packed = docs.select(row, _text_id(lang, text).alias("_id"), F.col(text).alias("_body"))
    good = measure(packed, model, ["_row", "_id"], "_body").where(~F.col("base_failed"))
    return good.join(unusual, "_id", "left_anti").select("_row.*")
