"""Sources and sinks: the delivered feeds and the warehouse tables."""

from claimwise.sources.feeds import (
    CLAIM_FEED,
    DIAGNOSIS_FEED,
    FEED_KEYS,
    FEED_TABLES,
    MEMBER_FEED,
    PROVIDER_FEED,
    STATE_CODES,
    Feeds,
    read_claims_csv,
    read_diagnosis_csv,
    read_members_csv,
    read_providers_json,
    read_table,
    type_claims,
    type_diagnosis,
    type_members,
    type_providers,
)
from claimwise.sources.tables import Warehouse

__all__ = [
    "CLAIM_FEED",
    "DIAGNOSIS_FEED",
    "FEED_KEYS",
    "FEED_TABLES",
    "MEMBER_FEED",
    "PROVIDER_FEED",
    "STATE_CODES",
    "Feeds",
    "Warehouse",
    "read_claims_csv",
    "read_diagnosis_csv",
    "read_members_csv",
    "read_providers_json",
    "read_table",
    "type_claims",
    "type_diagnosis",
    "type_members",
    "type_providers",
]
