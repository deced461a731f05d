"""Text expressions: white-space stripping, case/accent folding and form integers.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen on the executors. Character tables are derived from the Unicode
database at import time by a rule, never listed by hand.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space as Python's str.strip sees it: every character for which
# str.isspace() holds (Unicode white space plus the ASCII separators 0x1C-0x1F).
_WHITE_SPACE = "".join(chr(cp) for cp in range(sys.maxunicode + 1) if chr(cp).isspace())

_BLOCKS_WITH_ACCENTS = [
    (0x00C0, 0x0250),  # Latin-1 supplement, Latin extended A and B
    (0x0370, 0x0530),  # Greek and Cyrillic
    (0x1E00, 0x2000),  # Latin extended additional, Greek extended
]


def _accent_table() -> tuple[str, str]:
    """Precomposed letters and the base letter their canonical decomposition starts with."""
    src, dst = [], []
    for lo, hi in _BLOCKS_WITH_ACCENTS:
        for cp in range(lo, hi):
            ch = chr(cp)
            parts = unicodedata.normalize("NFD", ch)
            if len(parts) > 1 and not unicodedata.category(parts[0]).startswith("M"):
                if all(unicodedata.category(p).startswith("M") for p in parts[1:]):
                    src.append(ch)
                    dst.append(parts[0])
    return "".join(src), "".join(dst)


def _combining_marks() -> str:
    """Every combining mark (categories Mn, Mc, Me); translate() deletes them."""
    return "".join(chr(cp) for cp in range(sys.maxunicode + 1) if unicodedata.category(chr(cp)).startswith("M"))


def _digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit outside ASCII and the ASCII digit of the same value."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_ACCENTED, _UNACCENTED = _accent_table()
# One translate() maps precomposed letters to their base letter and drops every
# combining mark (characters of the first string without a counterpart are removed).
_FOLD_FROM = _ACCENTED + _combining_marks()
_FOLD_TO = _UNACCENTED
_DIGITS_ANY, _DIGITS_ASCII = _digit_table()

# Optional sign, digits, single underscores between digits (after digits are made ASCII).
_FORM_INT = r"^[+-]?[0-9]+(_[0-9]+)*\z"

LONG_MAX = (1 << 63) - 1
LONG_MIN = -(1 << 63)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding Unicode white space; null stays null."""
    return F.btrim(col_of(c), F.lit(_WHITE_SPACE))


def clean_text(c: Column | str) -> Column:
    """Form cleaning: a missing value becomes '' and surrounding white space is stripped."""
    return strip_ws(F.coalesce(col_of(c), F.lit("")))


def fold_key(c: Column | str) -> Column:
    """Comparison key that ignores case, accents (composed or decomposed) and padding."""
    return F.lower(F.translate(strip_ws(col_of(c)), _FOLD_FROM, _FOLD_TO))


def name_key(c: Column | str) -> Column:
    """Comparison key for person names: stripped and lower-cased; accents still count."""
    return F.lower(strip_ws(col_of(c)))


def parse_form_int(c: Column | str, default: int) -> Column:
    """Read form text as an integer the way Python's int() reads it.

    Accepts surrounding white space, an optional sign, decimal digits of any script
    and single underscores between digits. Any other text, null or blank, gives
    ``default``. A well-formed number too large for 64 bits saturates at the long
    bounds, so a later range check rejects it instead of taking the default.
    """
    s = F.translate(strip_ws(col_of(c)), _DIGITS_ANY, _DIGITS_ASCII)
    digits = F.regexp_replace(s, "_", "")
    well_formed = s.rlike(_FORM_INT)
    saturated = F.when(F.substring(digits, 1, 1) == "-", F.lit(LONG_MIN)).otherwise(F.lit(LONG_MAX))
    value = F.coalesce(digits.try_cast("bigint"), saturated)
    return F.when(s.isNotNull() & well_formed, value).otherwise(F.lit(default).cast("bigint"))
