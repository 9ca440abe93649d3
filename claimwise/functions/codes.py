"""Code lists: the ';'-separated diagnosis and procedure codes of a claim."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimwise.schemas import CODE_SEPARATOR

# Leading or trailing white space of one token.
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_exact(c: str | Column) -> Column:
    """Split a code list exactly as sent: no trimming, empty tokens kept.

    ``'A;B;'`` gives ``['A', 'B', '']``, ``''`` gives ``['']`` and NULL gives NULL.
    """
    return F.split(_col(c), CODE_SEPARATOR, -1)


def clean_tokens(c: str | Column) -> Column:
    """Split a code list into trimmed, non-empty tokens, case kept.

    NULL, ``''`` and a trailing ``';'`` add no token; NULL gives an empty array.
    """
    trimmed = F.transform(split_exact(c), lambda t: F.regexp_replace(t, _EDGE_SPACE, ""))
    kept = F.filter(trimmed, lambda t: t != "")
    return F.coalesce(kept, F.array().cast("array<string>"))
