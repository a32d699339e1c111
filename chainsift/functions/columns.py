"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation and never call into Python.  None of them
depends on ``spark.sql.ansi.enabled``: malformed text becomes NULL
instead of failing the job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain or scientific decimal number: optional sign, digits with an
# optional fraction, optional exponent.  Anything else (empty text, NaN,
# hex, embedded or surrounding blanks) is not an amount.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An EVM address: 0x followed by 40 hexadecimal digits, either case.
ADDRESS_PATTERN = r"^0x[0-9a-fA-F]{40}\z"

# Only digits, at least one.
DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount(text: Column | str) -> Column:
    """Read an amount written as text into a double.

    Chain amounts can have 78 digits, beyond ``bigint`` and
    ``decimal(38, 0)``, so they are read as doubles with relative accuracy.
    """
    text = _col(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def digits_to_long(text: Column | str) -> Column:
    """Read a plain digit string into a bigint; NULL when not digits or out of range."""
    text = _col(text)
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))


def is_address(text: Column | str) -> Column:
    """True when the text is a well-formed EVM address."""
    return F.coalesce(_col(text).rlike(ADDRESS_PATTERN), F.lit(False))


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds as a UTC timestamp, independent of the session time zone."""
    return F.timestamp_seconds(_col(seconds))


def epoch_to_date(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86400)).cast("int"))


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """a / b, NULL when b is NULL or 0."""
    return F.try_divide(_col(a), _col(b))


# Chains that have their own risk list; every other requested space is
# screened against the ethereum list.
ROUTED_CHAINS = ["arbitrum", "fantom", "polygon"]
DEFAULT_CHAIN = "ethereum"

# Direction words that mean the counterparty sent to the user.  The
# misspelling is what clients send; the correct spelling is also accepted.
INBOUND_WORDS = ["recive", "receive"]

# Warning texts: {address} is the risky counterparty, {chain} the chain as named.
INBOUND_WARNING = "Warning!!! The user address {address} send transaction in {chain} space to you is at risk ."
OUTBOUND_WARNING = "Warning!!! The user address {address} you send transaction in {chain} space to is at risk."


def route_chain(space: Column | str) -> Column:
    """Chain whose risk list answers a request: the named chain, else ethereum."""
    space = _col(space)
    return F.when(space.isin(ROUTED_CHAINS), space).otherwise(F.lit(DEFAULT_CHAIN))


def route_direction(transaction: Column | str) -> Column:
    """'inbound' when the counterparty is the sender, else 'outbound'."""
    t = _col(transaction)
    return F.when(t.isin(INBOUND_WORDS), F.lit("inbound")).otherwise(F.lit("outbound"))


def _fill(template: str, address: Column, chain: Column) -> Column:
    """The template with ``{address}`` and ``{chain}`` filled in; marks within the values stay."""
    marks = {"{address}": address, "{chain}": chain}
    parts = re.split(r"(\{address\}|\{chain\})", template)
    return F.concat(*[marks.get(part, F.lit(part)) for part in parts])


def warning_message(
    direction: Column | str,
    address: Column | str,
    chain: Column | str,
    inbound: str = INBOUND_WARNING,
    outbound: str = OUTBOUND_WARNING,
) -> Column:
    """The warning text for a risky counterparty, by direction."""
    direction, address, chain = _col(direction), _col(address), _col(chain)
    return F.when(direction == "inbound", _fill(inbound, address, chain)).otherwise(
        _fill(outbound, address, chain)
    )


def hash_unit(*cols: Column | str) -> Column:
    """A deterministic pseudo-random number in [0, 1) from the given columns.

    Built from the first 8 hex digits of md5, so the same number comes out
    of any engine and does not depend on partitioning or row order.
    """
    # NULL gets its own marker so it neither vanishes nor equals "".
    parts = [F.coalesce(_col(c).cast("string"), F.lit("\u0000")) for c in cols]
    text = F.concat_ws("|", *parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
