"""Findings: labelled boolean checks rendered as one comma-joined text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimwise.schemas import FINDING_SEPARATOR


def join_findings(*checks: tuple[Column, str], empty: str | None = None) -> Column:
    """Join the labels of the checks that are true, in the order given.

    A check that is false or NULL adds nothing. With no finding the result is
    ``empty`` (NULL by default), never ``''``.
    """
    parts = [F.when(cond, F.lit(label)) for cond, label in checks]
    joined = F.nullif(F.concat_ws(FINDING_SEPARATOR, *parts), F.lit(""))
    if empty is None:
        return joined
    return F.coalesce(joined, F.lit(empty))
