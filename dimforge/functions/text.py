"""Text expressions used by loads and checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rtrim_spaces(c: Column) -> Column:
    """Remove trailing U+0020 spaces only."""
    return F.rtrim(c)


def text_key(c: Column) -> Column:
    """Comparison key that ignores case and trailing spaces ('ATM' == 'atm ')."""
    return F.lower(rtrim_spaces(c))


def stored_length(c: Column) -> Column:
    """Length in Unicode characters once trailing spaces are removed."""
    return F.char_length(rtrim_spaces(c))


def split_at_first_space(full_name: Column) -> tuple[Column, Column]:
    """(first, last): first keeps everything up to and including the first space ('' if none),
    last is everything after it (the whole text when there is no space)."""
    pos = F.locate(" ", full_name, 1)
    first = F.when(pos > 0, F.substring(full_name, F.lit(1), pos)).otherwise(F.lit(""))
    last = F.when(pos > 0, full_name.substr(pos + 1, F.char_length(full_name))).otherwise(full_name)
    return first, last
