"""Storm-name normalization.

Spark has no Unicode normalization function, so this one step is an
Arrow-batched pandas UDF applied to distinct names only. The module is
self-contained and shipped to workers by value.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


def name_key(name: str | None) -> str | None:
    """Compatibility-decompose, drop combining marks, upper-case, strip and
    collapse white space: 'Ána  maría ' -> 'ANA MARIA'."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFKD", name)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(bare.upper().split())


@F.pandas_udf(T.StringType())
def name_key_udf(names: pd.Series) -> pd.Series:
    return names.map(name_key, na_action="ignore")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
