"""Secrets in texts: known patterns, and strings that pass a battery of randomness tests.

The patterns find assignments to password-like names, access keys and long
hexadecimal runs.  Every other long string of key characters is tested against
its inferred encoding: its symbols must be spread as evenly as random ones
(chi-squared), without too many or few runs and without serial correlation.
What is left counts as a secret only if ordinary text would rarely look so much
like a random string of that encoding.  That chance is bounded by the string's
likelihood as text over its likelihood as random characters, so it depends on
length and encoding; the false-discovery rate over all strings of a text is held
at ``FALSE_DISCOVERIES``.

A null text counts as an empty one.  Positions are code points, ends exclusive.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_STRING = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

#: Alphabets of encoded keys, in the order in which they are tried.
ENCODINGS = {
    "hexadecimal": "0123456789abcdef",
    "capital hexadecimal": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "small base32": "abcdefghijklmnopqrstuvwxyz234567",
    "capitals and digits": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "small letters and digits": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
#: A test rejects randomness below this probability.
REJECTED = 0.001
#: How often neighbouring characters of ordinary text change between digits, capitals and small letters.
ORDINARY_CHANGES = 0.1
#: Rounded shares of the letters a to z in European languages, in thousandths; rare letters count generously.
_LETTERS = (80, 14, 30, 42, 140, 15, 17, 35, 72, 5, 9, 46, 26, 74, 64, 24, 8, 66, 68, 72, 38, 13, 12, 5, 10, 8)
_LOG_SHARE = {c: math.log(n / sum(_LETTERS)) for c, n in zip("abcdefghijklmnopqrstuvwxyz", _LETTERS, strict=True)}
_LOG_SHARE |= {c.upper(): x for c, x in _LOG_SHARE.items()} | dict.fromkeys("0123456789", math.log(0.1))
FALSE_DISCOVERIES = 1e-4


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _alphabet(string: str) -> str | None:
    """The first alphabet that holds every character."""
    return next((x for x in ENCODINGS.values() if set(string) <= set(x)), None)


def looks_random(string: str) -> bool:
    """Whether no test rejects that the string's symbols are random in its inferred encoding."""
    string = string.rstrip("=")
    alphabet = _alphabet(string)
    if alphabet is None:
        return False
    values = np.array([alphabet.index(c) for c in string], dtype=np.float64)
    n, k = len(values), len(alphabet)
    expected = n / k
    spread = ((np.bincount(values.astype(int), minlength=k) - expected) ** 2).sum() / expected
    # Wilson and Hilferty's normal approximation of chi-squared, for too uneven symbols only.
    z = ((spread / (k - 1)) ** (1 / 3) - 1 + 2 / (9 * (k - 1))) / math.sqrt(2 / (9 * (k - 1)))
    if 0.5 * math.erfc(z / math.sqrt(2)) < REJECTED:
        return False
    high = values >= k / 2
    ups, downs = int(high.sum()), int(n - high.sum())
    if not ups or not downs:
        return False
    mean = 2 * ups * downs / n + 1
    deviation = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    if _two_sided((1 + int((high[1:] != high[:-1]).sum()) - mean) / deviation) < REJECTED:
        return False
    centred = values - values.mean()
    correlation = (centred[1:] * centred[:-1]).sum() / (centred**2).sum()
    return _two_sided((correlation + 1 / n) * math.sqrt(n)) >= REJECTED


def chance_as_text(string: str) -> float:
    """Bound on the chance that ordinary text looks at least as random in the string's inferred encoding.

    By Markov's inequality, text is x times likelier as random characters with a chance of at most 1 / x.
    """
    string = string.rstrip("=")
    alphabet = _alphabet(string)
    if alphabet is None:
        return 1.0
    ratio, before = 0.0, None
    for c in string:
        if c not in _LOG_SHARE:  # marks join words as well as they encode bits
            before = None
            continue
        kind = 0 if c.isdigit() else 1 if c.isupper() else 2
        share = 1 / 3 if before is None else 1 - ORDINARY_CHANGES if kind == before else ORDINARY_CHANGES / 2
        ratio -= math.log(len(alphabet)) + math.log(share) + _LOG_SHARE[c]
        before = kind
    return math.exp(min(-ratio, 0.0))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the patterns find, sorted."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def random_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(start, kind, end) of random strings that none of the sorted known spans touches."""
    tested, passed, reach = [], 0, 0
    for m in _STRING.finditer(text):
        while passed < len(known) and known[passed][0] < m.end():
            reach = max(reach, known[passed][2])
            passed += 1
        if reach <= m.start():
            tested.append((chance_as_text(m[0]), m.start(), m.end(), m[0]))
    tested.sort()
    below = [i for i, x in enumerate(tested, 1) if x[0] <= FALSE_DISCOVERIES * i / len(tested)]
    return [(start, 3, end) for _, start, end, string in tested[: max(below, default=0)] if looks_random(string)]


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, counts by pattern, a digest of the patterns' spans, and all spans."""
    names = [key, "n_assign", "n_access", "n_hex", "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                body = value.as_py() or ""
                base = pattern_spans(body)
                counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
                every = _joined(sorted(base + random_spans(body, base)))
                rows.append((*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), every))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names
            )

    kind = docs.select(key).schema[0].dataType.simpleString()
    schema = f"`{key}` {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select(F.col(key), F.col(text).alias("_text")).mapInArrow(run, schema)


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same rows and columns, with each secret in ``text`` replaced by ``mark``."""
    place = docs.columns.index(text)

    def clean(body: str | None) -> str | None:
        if not body:
            return body
        base = pattern_spans(body)
        parts, at = [], 0
        for start, _, end in sorted(base + random_spans(body, base)):
            if start >= at:
                parts += [body[at:start], mark]
            at = max(at, end)
        return "".join([*parts, body[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cleaned = pa.array([clean(x.as_py()) for x in batch.column(place)], pa.string())
            yield batch.set_column(place, text, cleaned)

    return docs.mapInArrow(run, docs.schema)
