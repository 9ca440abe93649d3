"""Claims for outside analysis, without anything that identifies a member.

Ids become tokens by a keyed hash. The key lives in the memory of the job alone: it is no
literal of the query, so it shows in no plan, event log or table.
"""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.plans.silver import AuditState
from claimwise.sources.tables import land

OLDEST_AGE = 90  # stands for all ages above 89


def tokens(kind: str, column: str, key: bytes) -> Column:
    """A token for each id; those of different kinds differ even for equal ids."""

    @F.pandas_udf("string")
    def token(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: hmac.digest(key, f"{kind}:{x}".encode(), "sha256").hex()[:40], na_action="ignore")

    return token(F.col(column))


def completed_years(born: str, day: str) -> Column:
    """Age on a day; NULL if a date is missing or the day is before the birth."""
    before_birthday = F.struct(F.month(day), F.dayofmonth(day)) < F.struct(F.month(born), F.dayofmonth(born))
    return F.when(F.col(born) <= F.col(day), F.year(day) - F.year(born) - before_birthday.cast("int"))


def _agreed(column: str) -> Column:
    """A group's value if all of its rows have the same one, NULL counting as a value."""
    value = F.struct(column)
    return F.when(F.min(value).eqNullSafe(F.max(value)), F.max(column)).alias(column)


def deidentified_claims_extract(
    spark: SparkSession, base_dir: str, key: bytes | None = None, warehouse: str | None = None
) -> DataFrame:
    """Every current claim with tokens for its ids, years for its dates, and no names or notes.

    Extracts made with the same ``key`` have the same tokens; without one, a new key is drawn
    and forgotten.
    """
    key = key or secrets.token_bytes(32)
    state = AuditState.from_dir(spark, base_dir)
    members = state.members.where(F.col("MemberID").isNotNull()).groupBy("MemberID").agg(_agreed("Gender"), _agreed("DOB"))
    claims = state.current_headers.join(members, "MemberID", "left")
    age = completed_years("DOB", "ServiceDate")
    extract = claims.select(
        *(tokens(x, f"{x.capitalize()}ID", key).alias(f"{x}_token") for x in ("claim", "member", "provider")),
        F.year("ServiceDate").alias("service_year"),
        F.when(age > OLDEST_AGE, OLDEST_AGE).otherwise(age).alias("member_age"),
        "Gender", "ClaimType", "Status", "Amount", "ICD10Codes", "CPTCodes",
    )
    return land(extract, spark, warehouse, "extract/claims")
