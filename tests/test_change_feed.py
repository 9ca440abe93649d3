"""The change feed rebuilds the daily job's claim headers as of any date, and appends only new dates."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from claimwise.plans.change_feed import TABLE, VALUES, claim_change_feed, header_changes
from claimwise.plans.daily import daily_headers
from claimwise.plans.silver import CLAIM_IDS
from claimwise.sources.feeds import Feeds
from claimwise.sources.tables import Warehouse


def applied(changes) -> dict:
    """The headers after all changes, in date order; a deleted header must be there with its last values."""
    headers = {}
    for day in sorted({x.DeliveryDate for x in changes}):
        for x in (x for x in changes if x.DeliveryDate == day):
            key, values = tuple(x[c] for c in CLAIM_IDS), tuple(x[c] for c in VALUES)
            assert (key in headers) == (x.change != "insert") and (x.change != "update" or headers[key] != values)
            if x.change == "delete":
                assert headers.pop(key) == values
            else:
                headers[key] = values
    return headers


@pytest.mark.parametrize("until", [dt.date(2024, 2, 10), dt.date(2024, 7, 1), dt.date(2024, 12, 31)])
def test_changes_rebuild_the_headers_of_a_date(spark, data_root, until):
    claims = Feeds(spark, f"{data_root}/sf0.001").claims
    whole = header_changes(claims).where(f"DeliveryDate <= date'{until}'").collect()
    part = claims.where(f"DeliveryDate <= date'{until}'")
    assert Counter(whole) == Counter(header_changes(part).collect())
    want = {tuple(x[c] for c in CLAIM_IDS): tuple(x[c] for c in VALUES) for x in daily_headers(part).collect()}
    assert applied(whole) == want and want


def test_only_new_dates_are_appended(spark, data_root, scratch):
    base, root = f"{data_root}/sf0.001", f"{scratch}/changes"
    rows = header_changes(Feeds(spark, base).claims)
    wh = Warehouse(spark, root)
    first = wh.append(rows.where("DeliveryDate <= date'2024-06-01'"), TABLE).inputFiles()
    both = claim_change_feed(spark, base, root)
    assert Counter(both.collect()) == Counter(rows.collect()) and set(first) < set(both.inputFiles())
    assert claim_change_feed(spark, base, root).count() == both.count()
