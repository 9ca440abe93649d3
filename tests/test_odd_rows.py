"""The odd copy of the tables: NULLs, repeated rows and repeated keys.

Its deliveries repeat some keys on later days, which makes an upsert
ambiguous; the loads must then fail instead of guessing, and everything that
does not read those loads must still match the expected SQL.
"""

from __future__ import annotations

import pytest
from oracle import diff, duck, rows_of_spark, rows_of_sql
from test_queries_vs_sql import query_function

from claimwise.plans import expected_sql

# Queries that read no upsert-loaded table.
INDEPENDENT = [
    "ingest_claim_feed", "ingest_member_feed", "ingest_provider_feed", "ingest_diagnosis_feed",
    "feed_parse_errors", "delivery_volume_monitor", "claim_code_tokens_clean", "claim_date_anomalies",
    "late_claim_deliveries", "load_diagnosis_dim", "load_provider_specialties", "load_provider_addresses",
    "load_claim_diagnosis_lines", "load_claim_procedure_lines", "validate_provider_addresses",
    "invalid_address_states", "shared_claim_ids", "claim_header_history", "member_history",
    "claim_status_transitions", "latest_claim_versions", "diagnosis_code_revisions",
    "claim_delivery_changes", "approx_top_diagnosis_codes",
]
# Queries that read an upsert fold the odd deliveries make ambiguous.
AMBIGUOUS = ["load_members", "load_providers", "load_claim_headers", "flagged_claims_report"]


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.mark.parametrize("name", INDEPENDENT)
def test_odd_rows_match_expected_sql(spark, odd, name):
    got = rows_of_spark(query_function(name)(spark, odd))
    want = rows_of_sql(duck(odd), expected_sql.QUERIES[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", AMBIGUOUS)
def test_ambiguous_upsert_fails(spark, odd, name):
    with pytest.raises(Exception, match="ambiguous upsert"):
        query_function(name)(spark, odd).collect()
