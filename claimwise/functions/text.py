"""Text normalisation for matching names, e-mails and addresses.

Unicode NFKC and full case folding have no JVM built-in, so this is the one
vectorised Python helper: an Arrow-batched pandas UDF over a single column.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_value(value: str | None) -> str | None:
    """NFKC, case-folded, white-space runs made one space, ends trimmed."""
    if value is None:
        return None
    folded = unicodedata.normalize("NFKC", value).casefold()
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def _normalize_series(values: pd.Series) -> pd.Series:
    return values.map(normalize_value, na_action="ignore")


# Ship this module's code with the UDF itself, so Python workers need no copy
# of the package installed to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_text(c: str | Column) -> Column:
    """Column form of :func:`normalize_value`; accents are kept."""
    return _normalize_series(F.col(c) if isinstance(c, str) else c)
