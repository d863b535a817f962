"""Text expressions: canonical district names and readable storage quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_MB = 1024 * 1024


def canonical_name(name: Column) -> Column:
    """A district name with trailing ``[digits]`` footnote marks removed, surrounding white
    space trimmed, inner runs of white space collapsed to one space, in Unicode lower case."""
    no_marks = F.regexp_replace(name, r"(?U)(?:\s*\[[0-9]+\])+\s*$", "")
    trimmed = F.regexp_replace(no_marks, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def strip_spaces(text: Column) -> Column:
    """Text with surrounding white space (any Unicode space) removed."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def megabytes_label(max_bytes: Column) -> Column:
    """``UNLIMITED`` for -1, else the size in MB as a plain decimal number plus `` MB``.

    The value is printed exactly, without trailing zeros or a trailing point: a byte count
    divided by 2^20 has at most 20 decimal places, and the fraction ``rem / 2^20`` equals
    ``rem * 5^20 / 10^20``, so its digits are those of an integer product.
    """
    rem = F.pmod(max_bytes, F.lit(BYTES_PER_MB))
    whole = ((max_bytes - rem) / F.lit(BYTES_PER_MB)).cast("long").cast("string")
    digits = F.lpad((rem.cast("decimal(38,0)") * F.lit(5**20).cast("decimal(38,0)")).cast("string"), 20, "0")
    fraction = F.regexp_replace(digits, "0+$", "")
    number = F.when(fraction == "", whole).otherwise(F.concat(whole, F.lit("."), fraction))
    return F.when(max_bytes == -1, F.lit("UNLIMITED")).otherwise(F.concat(number, F.lit(" MB")))
