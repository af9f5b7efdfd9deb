"""Folding keys that people would read as the same label.

Metrics group keys exactly, so ``3D-тур``, ``3d-тур`` and `` 3D-тур`` count
apart.  The folded form (NFC normalization, outer white space removed, full
Unicode lower-casing) shows which exact keys a person would merge.

Spark has no Unicode normalization function, so folding is an Arrow-batched
pandas UDF.  Callers apply it to distinct keys after aggregation, never to raw
records, so its cost follows the key vocabulary rather than the data volume.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The UDF below is shipped to Python workers by value (this small module's
# code travels with the task), so workers need no copy of the package on
# their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_text(text: str | None) -> str | None:
    """NFC-normalize, strip outer white space, lower-case (full mapping)."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", text).strip().lower()


@F.pandas_udf(T.StringType())
def folded_key(keys: pd.Series) -> pd.Series:
    """Vectorized :func:`fold_text` over a batch of keys."""
    return keys.map(fold_text, na_action="ignore")
