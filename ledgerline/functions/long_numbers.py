"""Exact arithmetic on whole numbers of any length, such as 256-bit token amounts.

Spark's decimals end at 38 digits.  A longer number is held as an array of parts of 26
digits, lowest first.  Parts are added up each on its own, as plain decimal sums that
tasks combine before the shuffle (up to a trillion numbers), and carried over once, when
the result is turned into text.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PART_DIGITS = 26
_PART = "decimal(38,0)"


def parts_for(digits: int) -> int:
    """Parts that hold sums of numbers of up to ``digits`` digits."""
    return digits // PART_DIGITS + 2


def split_digits(text: Column, parts: int) -> Column:
    """The parts of a number given as ASCII digits, no more than ``parts`` hold.  NULL for NULL."""
    padded = F.lpad(text, parts * PART_DIGITS, "0")
    return F.when(text.isNotNull(), F.array(*[
        F.substring(padded, 1 + k * PART_DIGITS, PART_DIGITS).cast(_PART) for k in reversed(range(parts))
    ]))


def sum_parts(numbers: Column, parts: int, where: Column | None = None) -> Column:
    """Aggregate: the sum of the numbers that are not NULL (and fulfil ``where``), 0 if there are none."""
    chosen = numbers if where is None else F.when(where, numbers)
    return F.array(*[F.coalesce(F.sum(chosen[k]).cast(_PART), F.lit(0).cast(_PART)) for k in range(parts)])


def add(a: Column, b: Column) -> Column:
    """Sum of two numbers with as many parts."""
    return F.zip_with(a, b, lambda x, y: (x + y).cast(_PART))


def negative(number: Column) -> Column:
    return F.transform(number, lambda x: (-x).cast(_PART))


def _carried(number: Column) -> Column:
    """``text``, the digits of all parts with what each carries into the next, and
    ``carry``, what is left over at the end: below 0 exactly if the number is."""
    base = F.lit(Decimal(10**PART_DIGITS))

    def take(done: Column, part: Column) -> Column:
        whole = (part + done["carry"]).cast(_PART)
        low = F.pmod(whole, base)
        return F.struct(
            ((whole - low) / base).cast(_PART).alias("carry"),
            F.concat(F.lpad(low.cast("decimal(26,0)").cast("string"), PART_DIGITS, "0"), done["text"]).alias("text"),
        )

    return F.aggregate(number, F.struct(F.lit(0).cast(_PART).alias("carry"), F.lit("").alias("text")), take)


def to_text(number: Column) -> Column:
    """Decimal digits without leading zeros, ``-`` before negative numbers."""
    digits = lambda n: F.regexp_replace(_carried(n)["text"], r"\A0+(?=[0-9])", "")
    return F.when(_carried(number)["carry"] < 0, F.concat(F.lit("-"), digits(negative(number)))).otherwise(digits(number))
