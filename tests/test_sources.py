"""Raw delivery files (CSV, JSON Lines) type the same way as the stored feeds."""

from __future__ import annotations

import csv
import json
import os
import tempfile

import pytest
from fixtures import DAY1, DAY1_CLAIMS, DAY1_MEMBERS, DAY1_PROVIDERS, write_feeds
from oracle import rows_of_spark

from claimwise.sources import Feeds, read_claims_csv, read_members_csv, read_providers_json
from claimwise.sources.tables import Warehouse


@pytest.fixture(scope="module")
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _csv(path, header, rows):
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])


def test_claims_csv_round_trip(spark, folder):
    path = os.path.join(folder, "claims_batch.csv")
    header = ["ClaimID", "MemberID", "ProviderID", "ClaimDate", "ServiceDate", "Amount", "Status", "ICD10Codes",
              "CPTCodes", "ClaimType", "SubmissionChannel", "Notes", "IngestTimestamp"]
    _csv(path, header, [r[:12] + (r[12].strftime("%Y-%m-%d %H:%M:%S"),) for r in DAY1_CLAIMS])
    from_csv = read_claims_csv(spark, path, DAY1)
    stored = Feeds(spark, write_feeds(spark)).claims
    # CSV has no NULL text: an empty field reads back as NULL.
    assert rows_of_spark(from_csv) == rows_of_spark(stored)


def test_members_csv_round_trip(spark, folder):
    path = os.path.join(folder, "members.csv")
    header = ["MemberID", "Name", "DOB", "Gender", "Region", "PlanType", "EffectiveDate", "Email", "IsActive",
              "LastUpdated"]
    _csv(path, header, [r[:10] for r in DAY1_MEMBERS])
    assert rows_of_spark(read_members_csv(spark, path, DAY1)) == rows_of_spark(
        Feeds(spark, write_feeds(spark)).members)


def test_csv_with_wrong_header_fails(spark, folder):
    path = os.path.join(folder, "bad_members.csv")
    _csv(path, ["Name", "MemberID"], [("x", "y")])
    with pytest.raises(Exception):
        read_members_csv(spark, path, DAY1).collect()


def test_providers_json_round_trip(spark, folder):
    path = os.path.join(folder, "providers.json")
    with open(path, "w") as fh:
        for p in DAY1_PROVIDERS:
            obj = {
                "ProviderID": p[0], "Name": p[1], "Specialties": p[2],
                "Locations": None if p[3] is None else [dict(zip(("Address", "City", "State"), loc)) for loc in p[3]],
                "IsActive": p[4], "TIN": p[5], "LastVerified": p[6],
            }
            fh.write(json.dumps(obj) + "\n")
        fh.write("{not json\n")  # a malformed line, made up for the test
    stored = rows_of_spark(Feeds(spark, write_feeds(spark)).providers)
    declared = rows_of_spark(read_providers_json(spark, path, DAY1))
    inferred = rows_of_spark(read_providers_json(spark, path, DAY1, infer_schema=True))
    # The malformed line is kept as an all-NULL row, never failing the load.
    assert sum(declared.values()) == sum(stored.values()) + 1
    assert stored <= declared
    assert sum(inferred.values()) == sum(declared.values())


def test_warehouse_tables(spark, folder):
    wh = Warehouse(spark, os.path.join(folder, "wh"))
    schema = "a string, b int"
    assert wh.create_if_missing("silver/t", spark.createDataFrame([], schema).schema)
    assert not wh.create_if_missing("silver/t", spark.createDataFrame([], schema).schema)
    wh.overwrite(spark.createDataFrame([("x", 1), ("y", 2)], schema), "silver/t")
    wh.overwrite(spark.createDataFrame([("z", 3)], schema), "silver/t")
    assert [tuple(r) for r in wh.read("silver/t").collect()] == [("z", 3)]


def test_a_failed_write_keeps_the_table(spark, folder):
    wh = Warehouse(spark, os.path.join(folder, "kept"))
    wh.overwrite(spark.createDataFrame([(1,)], "a int"), "silver/t")
    with pytest.raises(Exception, match="ambiguous"):
        wh.overwrite(spark.range(3).selectExpr("if(id = 2, raise_error('ambiguous'), id) AS a"), "silver/t")
    assert [x.a for x in wh.read("silver/t").collect()] == [1]
    wh.overwrite(wh.read("silver/t").selectExpr("a + 1 AS a"), "silver/t")  # a job may read what it replaces
    assert [x.a for x in wh.read("silver/t").collect()] == [2]


def test_text_with_a_final_line_feed_is_not_typed(spark):
    from claimwise.functions.parsing import parse_iso_date, parse_number

    row = spark.createDataFrame([("2024-01-01\n", "12.5\n")], "d string, n string")
    assert tuple(row.select(parse_iso_date("d"), parse_number("n")).first()) == (None, None)


def test_inferred_locations_may_lack_a_field(spark, folder):
    path = os.path.join(folder, "no_city.json")
    with open(path, "w") as out:  # made up for the test
        out.write('{"ProviderID": "P1", "Specialties": ["a"], "Locations": [{"Address": "1 Elm", "State": "OH"}]}\n')
    place = read_providers_json(spark, path, DAY1, infer_schema=True).first().Locations[0]
    assert (place.Address, place.City, place.State) == ("1 Elm", None, "OH")


def test_inferred_schema_of_lists_without_any_content(spark, tmp_path):
    """A delivery whose location lists are all empty or hold only NULLs still loads."""
    (tmp_path / "day.json").write_text('{"ProviderID": "P1", "Locations": []}\n{"ProviderID": "P2", "Locations": [null]}\n{"ProviderID": "P3"}\n')
    got = {x.ProviderID: x.Locations for x in read_providers_json(spark, str(tmp_path), DAY1, infer_schema=True).collect()}
    assert got == {"P1": [], "P2": [None], "P3": None}
