"""Reading the free-text adult count as a number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole text of: optional sign, ASCII digits, then optionally a dot followed by
# more ASCII digits. Group 1 is the integer part; the fraction is dropped, never
# rounded. `\z` anchors at the true end, so a trailing line break does not match.
ADULT_COUNT_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"


def adult_count(text: Column | str = "srch_adults_cnt") -> Column:
    """The adult count as an INT, or NULL when the text is not a plain number.

    ``'2'``, ``'02'``, ``'+2'``, ``'2.0'`` and ``'2.9'`` read as 2. Padded text
    (``' 2'``), exponents (``'2e0'``), words, non-ASCII digits, values outside the
    INT range and NULL give NULL. The result is the same whether ANSI mode is on
    or off, because the cast is a ``try_cast`` of text already known to be digits.
    """
    column = F.col(text) if isinstance(text, str) else text
    # No match extracts '', which try_cast turns into NULL like any non-number.
    return F.regexp_extract(column, ADULT_COUNT_PATTERN, 1).try_cast("int")
