"""Text normalization for names and departments.

Unicode normalization has no built-in Spark function, so it runs as an
Arrow-batched pandas UDF. Callers apply it to distinct values after a
pre-aggregation, never to every record.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions with the job, so executors need not have the
# library installed to run the UDFs below.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_spelling(value: str | None) -> str | None:
    """NFC form, surrounding white space removed, inner white-space runs made
    one space, lower-cased. Accents are kept."""
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).split()).lower()


def fold_spelling(value: str | None) -> str | None:
    """``normalize_spelling`` with accents removed as well, for matching
    spellings typed without them."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    bare = "".join(c for c in decomposed if not unicodedata.combining(c))
    return " ".join(bare.split()).lower()


@F.pandas_udf(T.StringType())
def normalized_text(s: pd.Series) -> pd.Series:
    """Column form of ``normalize_spelling``."""
    return s.map(normalize_spelling, na_action="ignore")


@F.pandas_udf(T.StringType())
def folded_text(s: pd.Series) -> pd.Series:
    """Column form of ``fold_spelling``."""
    return s.map(fold_spelling, na_action="ignore")
