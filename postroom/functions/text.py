"""Text normalisation.

Spark has no built-in Unicode normalisation, so the canonical form of a word or name is computed
by a small Arrow-batched helper around :mod:`unicodedata`; everything else stays in the JVM.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _form_udf(casefold: bool):
    """The Arrow-batched normaliser. It is built inside this factory so that Spark ships it to
    the Python workers by value: the workers need no installed copy of this package."""

    def forms(texts: pd.Series) -> pd.Series:
        import unicodedata

        def one(text):
            text = unicodedata.normalize("NFC", text).strip()
            text = text.casefold() if casefold else text.lower()
            return text or None

        return texts.map(one, na_action="ignore")

    return pandas_udf(forms, T.StringType())


_lower_form = _form_udf(False)
_folded_form = _form_udf(True)


# White space as Python's str.strip() removes it, for the ASCII range.
_ASCII_SPACE = "\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f "


def normalized_form(text: Column | str, casefold: bool = False) -> Column:
    """NFC, surrounding white space removed, then lower-cased (or case-folded).

    Empty results become null so that callers can drop them with one null test. ASCII text is
    normalised in the JVM (NFC leaves it unchanged, and Spark's lower-casing agrees with Unicode
    rules on it); only text with other characters goes to the Python helper.
    """
    col = F.col(text) if isinstance(text, str) else text
    ascii_only = F.regexp_like(col, F.lit(r"^[\x00-\x7F]*\z"))
    stripped = F.regexp_replace(col, f"^[{_ASCII_SPACE}]+|[{_ASCII_SPACE}]+\\z", "")
    fast = F.nullif(F.lower(stripped), F.lit(""))
    slow = (_folded_form if casefold else _lower_form)(F.when(~ascii_only, col))
    return F.when(ascii_only, fast).otherwise(slow)


def is_blank(text: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    col = F.col(text) if isinstance(text, str) else text
    return col.isNull() | F.regexp_like(col, F.lit(r"(?U)^\s*\z"))


def only_digits(text: Column | str) -> Column:
    """The digits 0-9 of a text, in order; null when there are none."""
    col = F.col(text) if isinstance(text, str) else text
    digits = F.regexp_replace(col, r"[^0-9]", "")
    return F.when(F.length(digits) > 0, digits)


def strip_space(text: Column | str) -> Column:
    """The text without leading and trailing white space (Unicode white space included)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(col, r"(?U)^\s+|\s+\z", "")
