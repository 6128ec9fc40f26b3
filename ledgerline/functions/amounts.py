"""Amount parsing and scaling for the ledger.

Token amounts are text (up to 78 digits for 256-bit values) and native amounts
are whole wei.  The ledger stores ``amount / 10^6`` as a double, whatever the
asset's own decimals.  The lenient reading keeps a row and gives NULL for text
that is not a plain decimal number or is beyond the wide-decimal range the
warehouse reads it into; the strict reading fails the job instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain ASCII decimal text: outer spaces, optional sign, digits with an optional
# point (digits on at least one side) and an optional exponent.  \z, unlike $,
# does not match before a final newline.
DECIMAL_TEXT = r"^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *\z"

# Largest magnitude of the warehouse's 256-bit BIGNUMERIC; beyond it a safe cast gives NULL.
WIDE_DECIMAL_MAX = 5.7896044618658098e38

# Every ledger amount is divided by 10^6.
SCALE = 1_000_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_text(text: Column | str) -> Column:
    """Text read as a double when it is plain decimal text in range, else NULL."""
    t = _col(text)
    number = F.regexp_extract(t, DECIMAL_TEXT, 1).cast("double")
    parsed = F.when(t.rlike(DECIMAL_TEXT), number)
    return F.when(F.abs(parsed) <= F.lit(WIDE_DECIMAL_MAX), parsed)


def lenient_quantity(text: Column | str) -> Column:
    """Scaled token amount; NULL for unreadable or out-of-range text."""
    return parse_decimal_text(text) / F.lit(SCALE)


def strict_quantity(text: Column | str, what: str = "amount") -> Column:
    """Scaled amount from text; text that is not a number fails the job.  NULL stays NULL."""
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit(None).cast("double"))
        .when(t.rlike(DECIMAL_TEXT), F.regexp_extract(t, DECIMAL_TEXT, 1).cast("double") / F.lit(SCALE))
        .otherwise(F.raise_error(F.concat(F.lit(f"unreadable {what}: "), t)).cast("double"))
    )


def scaled_wei(value: Column | str) -> Column:
    """A whole-wei decimal divided by 10^6, as a double."""
    return _col(value).cast("double") / F.lit(SCALE)
