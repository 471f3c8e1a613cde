"""String expressions with JVM string semantics (UTF-16 units, regex split).

Spark counts code points and keeps trailing empty pieces when splitting; the
sensor jobs need the JVM rules instead, so these are spelled out with
built-in functions and stay inside whole-stage code generation where Spark
allows it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf16_units(c: Column | str) -> Column:
    """Array of the UTF-16 code units of a string, each as a 4-digit hex text."""
    return F.regexp_extract_all(F.hex(F.encode(_col(c), "UTF-16BE")), F.lit("...."), 0)


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units, so a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")


def java_string_hash(c: Column | str) -> Column:
    """The JVM string hash as an unsigned 32-bit value in a BIGINT.

    h = 31 * h + unit over the UTF-16 units, modulo 2^32.
    """
    return F.aggregate(
        utf16_units(c),
        F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * 31 + F.conv(u, 16, 10).cast("bigint"), F.lit(_TWO_32)),
    )


def scaled_hash(c: Column | str, factor: int = 23, offset: int = -10000) -> Column:
    """``hash(s) * factor + offset`` in wrapping signed 32-bit arithmetic."""
    h = java_string_hash(c)
    wrapped = F.pmod(h * F.lit(factor) + F.lit(offset + _TWO_31), F.lit(_TWO_32)) - F.lit(_TWO_31)
    return wrapped.cast("int")


def java_split(c: Column | str, separator: str = "_") -> Column:
    """Split on a literal separator, dropping trailing empty pieces.

    An empty input gives one empty piece; an input made only of separators
    gives no pieces.
    """
    s = _col(c)
    pieces = F.split(s, re.escape(separator), -1)
    last_filled = F.array_max(F.transform(pieces, lambda x, i: F.when(x != "", i + 1).otherwise(0)))
    return F.when(s == "", F.array(F.lit(""))).otherwise(F.slice(pieces, 1, last_filled))


def double_text(c: Column | str) -> Column:
    """Shortest decimal text that reads back to the same double, in plain notation.

    At least one digit follows the point (``850.0``, ``1000000.0``); NaN and the
    infinities are written ``NaN``, ``Infinity`` and ``-Infinity``.  The JVM text
    is already the shortest form; this only rewrites its exponent notation.
    """
    x = _col(c)
    s = x.cast("string")
    neg = F.startswith(s, F.lit("-"))
    body = F.when(neg, F.substring(s, 2, 400)).otherwise(s)
    mantissa = F.substring_index(body, "E", 1)
    exp = F.substring_index(body, "E", -1).cast("int")
    digits = F.regexp_replace(F.replace(mantissa, F.lit("."), F.lit("")), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    n = F.length(digits)
    int_part = F.when(
        exp + 1 >= n, F.rpad(digits, exp + 1, "0")
    ).otherwise(F.substring(digits, 1, exp + 1))
    # Characters after the first exp+1 digits form the fraction.
    frac_part = F.when(exp + 1 >= n, F.lit("0")).otherwise(F.substring(digits, exp + 2, F.lit(400)))
    pos_exp = F.concat(int_part, F.lit("."), frac_part)
    neg_exp = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.when(exp >= 0, pos_exp).otherwise(neg_exp)
    plain = F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), plain)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(F.contains(s, F.lit("E")), plain)
        .otherwise(s)
    )
