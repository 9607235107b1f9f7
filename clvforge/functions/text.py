"""Text cleaning expressions.

Two notions of "blank" are used on purpose. Cleaning strips every character that
Python's ``str.isspace`` accepts (tabs, no-break spaces and the like), because the
cleaning rules were defined that way. Audits only trim ASCII spaces, as SQL ``TRIM``
does, so an audit may flag less than the cleaning later fixes.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_EMAIL_PLACEHOLDER = "unknown@domain.com"

# Every code point that Python's str.isspace() accepts, derived by rule rather than listed.
PYTHON_WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (the ``str.strip()`` set)."""
    return F.btrim(_col(c), F.lit(PYTHON_WHITESPACE))


def ascii_blank(c: Column | str) -> Column:
    """NULL, or empty after trimming ASCII spaces only (SQL ``TRIM`` semantics)."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def phone_digits(c: Column | str) -> Column:
    """Keep only Unicode decimal digits; NULL when nothing is left.

    Letters are dropped rather than mapped to keypad digits, non-ASCII digits such as
    Thai ones are kept, and no length or country check is made.
    """
    digits = F.regexp_replace(_col(c), r"\P{Nd}", "")
    return F.when(digits != F.lit(""), digits)


def filled_email(c: Column | str, placeholder: str = DEFAULT_EMAIL_PLACEHOLDER) -> Column:
    """Strip Unicode whitespace; missing, empty or 'nan' (any case) becomes the placeholder."""
    s = strip_whitespace(c)
    missing = s.isNull() | (s == F.lit("")) | (F.lower(s) == F.lit("nan"))
    return F.when(missing, F.lit(placeholder)).otherwise(s)


def currency_key(c: Column | str) -> Column:
    """Join key for a currency code: stripped, upper-cased, NULL when blank."""
    s = F.upper(strip_whitespace(c))
    return F.when(s != F.lit(""), s)
