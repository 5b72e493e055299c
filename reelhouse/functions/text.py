"""Text normalisation helpers (vectorised Python, run per Arrow batch).

Spark has no built-in Unicode NFC normalisation or full case folding, so
these two small steps run as pandas UDFs; splitting, exploding and counting
stay in the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from reelhouse.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

# Runs of characters that are neither letters nor decimal digits separate terms.
TERM_SEPARATOR = r"[^\p{L}\p{Nd}]+"


def _fold(text):
    if text is None:
        return None
    return unicodedata.normalize("NFC", text).casefold()


def _normalise_title(text):
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).casefold().split())


@pandas_udf(StringType())
def fold_text(texts: pd.Series) -> pd.Series:
    """Unicode NFC form, then full case folding."""
    return texts.map(_fold, na_action="ignore")


@pandas_udf(StringType())
def normalise_title(titles: pd.Series) -> pd.Series:
    """NFC, case-folded, trimmed, inner white-space runs made one space."""
    return titles.map(_normalise_title, na_action="ignore")
