"""Scores of unusual claims and providers, on made-up claims with a known outlier."""

from __future__ import annotations

import pytest
from fixtures import DAY2, MEMBER_RAW

from claimwise.plans import churn


def test_churn_fails_on_several_updates_of_one_member(spark):
    def member(name, day):
        return ("M1", name, "1990-01-01", "F", "East", "PPO", "2022-07-01", None, "1.0", "2024-06-01", day)

    first = DAY2.replace(day=1)
    once = spark.createDataFrame([member("A B", first), member("C D", DAY2)], MEMBER_RAW)
    assert churn.member_status(once).count() > 0
    twice = once.unionByName(spark.createDataFrame([member("E F", DAY2)], MEMBER_RAW))
    with pytest.raises(Exception, match="ambiguous upsert"):
        churn.member_status(twice).collect()
