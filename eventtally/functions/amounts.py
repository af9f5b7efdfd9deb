"""Strict reading of signed 64-bit integers written as decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, nothing else: no white space, decimal
# point, exponent, separator or non-ASCII digit.  \A and \z anchor the whole
# text (a Java "$" would also match before a final newline).
STRICT_INTEGER = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(text: Column | str) -> Column:
    """The integer a text denotes, or null when it is not a strict integer.

    Leading zeros and a ``+`` sign are accepted; values outside the signed
    64-bit range give null.
    """
    t = _col(text)
    return F.when(t.rlike(STRICT_INTEGER), t.try_cast("bigint"))


def is_strict_long(text: Column | str) -> Column:
    """Whether a non-null text is a strict signed 64-bit integer."""
    return strict_long(text).isNotNull()


def strict_long_or_fail(text: Column | str, context: Column | None = None) -> Column:
    """The integer a text denotes; evaluating an invalid text fails the job.

    ``context`` (for example the record's seq) is added to the error message.
    """
    t = _col(text)
    parsed = strict_long(t)
    what = F.concat(F.lit("invalid integer value '"), F.coalesce(t, F.lit("null")), F.lit("'"))
    if context is not None:
        what = F.concat(what, F.lit(" at seq "), context.cast("string"))
    return F.when(parsed.isNotNull() | t.isNull(), parsed).otherwise(F.raise_error(what).cast("bigint"))


def double_or_fail(text: Column | str, context: Column | None = None) -> Column:
    """A text read as a double; evaluating an unreadable text fails the job."""
    t = _col(text)
    parsed = t.try_cast("double")
    what = F.concat(F.lit("invalid double value '"), F.coalesce(t, F.lit("null")), F.lit("'"))
    if context is not None:
        what = F.concat(what, F.lit(" at seq "), context.cast("string"))
    return F.when(parsed.isNotNull() | t.isNull(), parsed).otherwise(F.raise_error(what).cast("double"))


def wide(amount: Column | str) -> Column:
    """A 64-bit integer as a decimal whose sums are exact for any table's size."""
    return _col(amount).cast("decimal(28,0)")


def narrow_or_fail(total: Column, name: str) -> Column:
    """A decimal total as a 64-bit integer; one that does not fit fails the job."""
    fits = total.try_cast("bigint")
    return F.when(total.isNull() | fits.isNotNull(), fits).otherwise(
        F.raise_error(F.lit(f"ARITHMETIC_OVERFLOW: sum of {name} exceeds the 64-bit range")).cast("bigint"))


def exact_sum(amount: Column | str, name: str) -> Column:
    """Exact sum of 64-bit amounts that fails only if the sum itself does not fit.

    Amounts are added as decimals, so neither their order nor the session's
    ANSI setting matters, and sums on the way may leave the 64-bit range.
    """
    return narrow_or_fail(F.sum(wide(amount)), name)
