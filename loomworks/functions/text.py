"""Normal form of names and emails, used to find keys that exact matching keeps apart."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_text(s: str | None) -> str | None:
    """NFC, lower case, outer white space removed, inner white-space runs made one space.

    White space is Unicode white space (tabs, no-break spaces, ...), which Spark's ``trim`` and
    Java's ``\\s`` do not fully cover; NFC has no Spark built-in at all.
    """
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).lower().split())


@F.pandas_udf(T.StringType())
def _normal_text(text: pd.Series) -> pd.Series:
    # Self-contained (standard library only), so it is shipped to the Python workers by value.
    import unicodedata as ud

    return text.map(lambda s: " ".join(ud.normalize("NFC", s).lower().split()) if isinstance(s, str) else None)


def normal_form(col) -> Column:
    """The normal form of a text column (an Arrow-batched helper; apply it to distinct values)."""
    return _normal_text(F.col(col) if isinstance(col, str) else col)
