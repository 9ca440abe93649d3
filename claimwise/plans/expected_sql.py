"""Expected results as SQL (DuckDB dialect): what the audit queries return.

Each constant is a complete query over the feed tables registered as views
under their own names (``claim_feed``, ``member_feed``, ``provider_feed``,
``diagnosis_feed``, ``state_codes``). The tests run them next to the Spark
jobs and compare the rows. They describe results, not plans: they fold the
deliveries and apply the validations the way a reader would state the rules.
"""

from __future__ import annotations

# --- typed feeds ------------------------------------------------------------

_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
_NUM = r"'-?[0-9]+(\.[0-9]+)?'"


def _date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_ISO}) THEN TRY_CAST({c} AS DATE) END"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_NUM}) THEN TRY_CAST({c} AS DOUBLE) END"


TYPED_CLAIMS = f"""
typed_claims AS (
  SELECT ClaimID, MemberID, ProviderID,
         {_date('ClaimDate')} AS ClaimDate,
         {_date('ServiceDate')} AS ServiceDate,
         {_num('Amount')} AS Amount,
         Status, ICD10Codes, CPTCodes, ClaimType, SubmissionChannel, Notes,
         CAST(IngestTimestamp AS TIMESTAMP) AS IngestTimestamp, DeliveryDate
  FROM claim_feed
)"""

TYPED_MEMBERS = f"""
typed_members AS (
  SELECT MemberID, Name, {_date('DOB')} AS DOB, Gender, Region, PlanType,
         {_date('EffectiveDate')} AS EffectiveDate, Email,
         {_num('IsActive')} AS IsActive, {_date('LastUpdated')} AS LastUpdated, DeliveryDate
  FROM member_feed
)"""

TYPED_PROVIDERS = f"""
typed_providers AS (
  SELECT ProviderID, Name, Specialties, Locations, IsActive, TIN,
         {_date('LastVerified')} AS LastVerified, DeliveryDate
  FROM provider_feed
)"""

_CLAIM_ATTRS = [
    "ProviderID", "ClaimDate", "ServiceDate", "Amount", "Status", "ICD10Codes", "CPTCodes",
    "ClaimType", "SubmissionChannel", "Notes", "IngestTimestamp",
]
_MEMBER_ATTRS = ["Name", "DOB", "Gender", "Region", "PlanType", "EffectiveDate", "Email", "IsActive", "LastUpdated"]


def _pick(attrs: list[str]) -> str:
    return ",\n         ".join(
        f"CASE WHEN k.last_d > k.first_d THEN l.{a} ELSE k.{a} END AS {a}" for a in attrs
    )


# --- silver loads -------------------------------------------------------------

# Headers: per (ClaimID, MemberID) the rows of the first delivery, carrying the
# values of the last delivery when the key came again later.
CLAIM_HEADERS = f"""
hdr_keyed AS (
  SELECT *, min(DeliveryDate) OVER (PARTITION BY ClaimID, MemberID) AS first_d,
            max(DeliveryDate) OVER (PARTITION BY ClaimID, MemberID) AS last_d
  FROM typed_claims WHERE ClaimID IS NOT NULL AND MemberID IS NOT NULL
),
hdr_latest AS (SELECT * FROM hdr_keyed WHERE DeliveryDate = last_d AND last_d > first_d),
claim_headers AS (
  SELECT k.ClaimID, k.MemberID,
         {_pick(_CLAIM_ATTRS)},
         CAST(NULL AS VARCHAR) AS AuditDtl, k.first_d AS insertdate, k.last_d AS updatedate
  FROM hdr_keyed k LEFT JOIN hdr_latest l USING (ClaimID, MemberID)
  WHERE k.DeliveryDate = k.first_d
  UNION ALL
  SELECT ClaimID, MemberID, {', '.join(_CLAIM_ATTRS)}, CAST(NULL AS VARCHAR), DeliveryDate, DeliveryDate
  FROM typed_claims WHERE ClaimID IS NULL OR MemberID IS NULL
)"""

DEDUPED_HEADERS = """
dup_claim_ids AS (
  SELECT DISTINCT ClaimID FROM claim_headers
  GROUP BY ClaimID, MemberID, ProviderID HAVING count(*) > 1
),
deduped_headers AS (
  SELECT * FROM claim_headers
  WHERE ClaimID IS NULL OR ClaimID NOT IN (SELECT ClaimID FROM dup_claim_ids WHERE ClaimID IS NOT NULL)
),
current_headers AS (
  SELECT * FROM deduped_headers
  WHERE ClaimID IS NOT NULL AND MemberID IS NOT NULL AND ProviderID IS NOT NULL
)"""

MEMBERS = f"""
mem_keyed AS (
  SELECT *, min(DeliveryDate) OVER (PARTITION BY MemberID) AS first_d,
            max(DeliveryDate) OVER (PARTITION BY MemberID) AS last_d
  FROM typed_members WHERE MemberID IS NOT NULL
),
mem_latest AS (SELECT * FROM mem_keyed WHERE DeliveryDate = last_d AND last_d > first_d),
members_lst AS (
  SELECT k.MemberID,
         {_pick(_MEMBER_ATTRS)},
         '' AS RecordFlag, k.first_d AS InsertDate, k.last_d AS UpdateDate
  FROM mem_keyed k LEFT JOIN mem_latest l USING (MemberID)
  WHERE k.DeliveryDate = k.first_d
  UNION ALL
  SELECT MemberID, {', '.join(_MEMBER_ATTRS)}, '', DeliveryDate, DeliveryDate
  FROM typed_members WHERE MemberID IS NULL
),
member_shared_names AS (
  SELECT Name FROM members_lst WHERE Name IS NOT NULL GROUP BY Name HAVING count(*) > 1
),
members_validated AS (
  SELECT MemberID, Name, DOB, Gender, Region, PlanType, EffectiveDate, Email, IsActive, LastUpdated,
         CASE WHEN Name IN (SELECT Name FROM member_shared_names) THEN 'DUPLICATE NAMES FOUND' ELSE 'OK' END AS RecordFlag,
         InsertDate, UpdateDate
  FROM members_lst
)"""

_SPEC_TEXT = (
    "CASE WHEN Specialties IS NULL THEN NULL ELSE "
    "'[' || array_to_string(list_transform(Specialties, lambda x: coalesce(x, 'null')), ', ') || ']' END"
)

PROVIDERS = f"""
prov_keyed AS (
  SELECT ProviderID, Name, {_SPEC_TEXT} AS Specialties, TIN, LastVerified, DeliveryDate,
         min(DeliveryDate) OVER (PARTITION BY ProviderID) AS first_d,
         max(DeliveryDate) OVER (PARTITION BY ProviderID) AS last_d
  FROM typed_providers WHERE ProviderID IS NOT NULL
),
prov_latest AS (SELECT * FROM prov_keyed WHERE DeliveryDate = last_d AND last_d > first_d),
providers_lst AS (
  SELECT k.ProviderID, {_pick(['Name', 'Specialties', 'TIN', 'LastVerified'])},
         CASE WHEN k.last_d > k.first_d THEN 'UPDATED' ELSE 'NEW' END AS RecordFlag,
         k.first_d AS InsertDate, k.last_d AS UpdateDate
  FROM prov_keyed k LEFT JOIN prov_latest l USING (ProviderID)
  WHERE k.DeliveryDate = k.first_d
  UNION ALL
  SELECT ProviderID, Name, {_SPEC_TEXT}, TIN, LastVerified, 'NEW', DeliveryDate, DeliveryDate
  FROM typed_providers WHERE ProviderID IS NULL
),
prov_last_delivery AS (
  SELECT * FROM typed_providers p
  WHERE ProviderID IS NULL
     OR DeliveryDate = (SELECT max(DeliveryDate) FROM typed_providers q WHERE q.ProviderID = p.ProviderID)
),
prov_locations AS (
  SELECT ProviderID, DeliveryDate, unnest(Locations) AS loc, generate_subscripts(Locations, 1) AS pos
  FROM prov_last_delivery
),
providers_addr AS (
  SELECT ProviderID,
         CAST(row_number() OVER (PARTITION BY ProviderID, DeliveryDate
              ORDER BY pos, loc.Address NULLS FIRST, loc.City NULLS FIRST, loc.State NULLS FIRST) AS INTEGER)
           AS address_line_id,
         loc.Address AS address, loc.City AS city, loc.State AS state,
         'NEW' AS RecordFlag, DeliveryDate AS InsertDate, DeliveryDate AS UpdateDate
  FROM prov_locations
),
prov_specialties AS (
  SELECT ProviderID, DeliveryDate, unnest(Specialties) AS Specialty, generate_subscripts(Specialties, 1) AS pos
  FROM prov_last_delivery
),
providers_spec_dtl AS (
  SELECT ProviderID,
         CAST(row_number() OVER (PARTITION BY ProviderID, DeliveryDate ORDER BY pos, Specialty NULLS FIRST) AS INTEGER)
           AS spec_line_id,
         Specialty, 'NEW' AS RecordFlag, DeliveryDate AS InsertDate, DeliveryDate AS UpdateDate
  FROM prov_specialties
),
addresses_validated AS (
  SELECT ProviderID, address_line_id, address, city, state,
         CASE WHEN state IS NOT NULL AND state NOT IN (SELECT StateCode FROM state_codes)
              THEN 'INVALID STATE' ELSE 'OK' END AS RecordFlag,
         InsertDate, UpdateDate
  FROM providers_addr
),
provider_shared_names AS (
  SELECT Name FROM providers_lst WHERE Name IS NOT NULL GROUP BY Name HAVING count(*) > 1
),
providers_bad_address AS (
  SELECT DISTINCT ProviderID FROM addresses_validated
  WHERE RecordFlag = 'INVALID STATE' AND ProviderID IS NOT NULL
),
providers_validated AS (
  SELECT ProviderID, Name, Specialties, TIN, LastVerified,
         coalesce(nullif(concat_ws(', ',
             CASE WHEN Name IN (SELECT Name FROM provider_shared_names) THEN 'DUPLICATE NAMES FOUND' END,
             CASE WHEN ProviderID IN (SELECT ProviderID FROM providers_bad_address) THEN 'INVALID ADDRESS' END
         ), ''), 'OK') AS RecordFlag,
         InsertDate, UpdateDate
  FROM providers_lst
)"""

DIAGNOSIS_DIM = """
diagnosis_dim AS (
  SELECT Code AS code, Description AS description, DeliveryDate AS insertdate, DeliveryDate AS updatedate
  FROM diagnosis_feed d
  WHERE Code IS NULL
     OR DeliveryDate = (SELECT max(DeliveryDate) FROM diagnosis_feed e WHERE e.Code = d.Code)
)"""


def _lines(list_col: str, code_col: str, name: str) -> str:
    return f"""
{name}_tokens AS (
  SELECT ClaimID, MemberID, ProviderID, IngestTimestamp, {list_col}, DeliveryDate,
         unnest(string_split({list_col}, ';')) AS {code_col},
         generate_subscripts(string_split({list_col}, ';'), 1) AS pos
  FROM typed_claims WHERE {list_col} IS NOT NULL
),
{name}_numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY ClaimID, DeliveryDate
            ORDER BY MemberID NULLS FIRST, ProviderID NULLS FIRST, IngestTimestamp NULLS FIRST,
                     {list_col} NULLS FIRST, pos) AS INTEGER) AS ClaimLineID
  FROM {name}_tokens
),
{name}_spans AS (
  SELECT *, min(DeliveryDate) OVER (PARTITION BY ClaimID, ClaimLineID, MemberID, ProviderID) AS first_d,
            max(DeliveryDate) OVER (PARTITION BY ClaimID, ClaimLineID, MemberID, ProviderID) AS last_d
  FROM {name}_numbered
),
{name} AS (
  SELECT ClaimID, MemberID, ProviderID, ClaimLineID, {code_col},
         CASE WHEN last_d > first_d THEN 'UPDATE' ELSE 'NEW' END AS auditflag,
         first_d AS insertdate, last_d AS updatedate
  FROM {name}_spans
  WHERE ClaimID IS NOT NULL AND MemberID IS NOT NULL AND ProviderID IS NOT NULL AND DeliveryDate = last_d
  UNION ALL
  SELECT ClaimID, MemberID, ProviderID, ClaimLineID, {code_col}, 'NEW', DeliveryDate, DeliveryDate
  FROM {name}_numbered
  WHERE ClaimID IS NULL OR MemberID IS NULL OR ProviderID IS NULL
)"""


DIAGNOSIS_LINES = _lines("ICD10Codes", "ICD10Code", "claims_icd10_dtl")
PROCEDURE_LINES = _lines("CPTCodes", "CPTCode", "claims_cpt_dtl")

AUDITED_LINES = """
audited_lines AS (
  SELECT ClaimID, MemberID, ProviderID, ClaimLineID, ICD10Code,
         CASE WHEN ICD10Code IS NOT NULL
                   AND ICD10Code NOT IN (SELECT code FROM diagnosis_dim WHERE code IS NOT NULL)
              THEN auditflag || ', Invalid Diagnosis' ELSE auditflag END AS auditflag,
         insertdate, updatedate
  FROM claims_icd10_dtl
)"""

AUDITED_HEADERS = """
ok_providers AS (SELECT DISTINCT ProviderID FROM providers_validated WHERE RecordFlag = 'OK' AND ProviderID IS NOT NULL),
ok_members AS (SELECT DISTINCT MemberID FROM members_validated WHERE RecordFlag = 'OK' AND MemberID IS NOT NULL),
bad_code_claims AS (
  SELECT DISTINCT ClaimID FROM audited_lines WHERE auditflag LIKE '%Invalid Diagnosis%' AND ClaimID IS NOT NULL
),
audited_headers AS (
  SELECT h.*,
         nullif(concat_ws(', ',
           CASE WHEN ProviderID NOT IN (SELECT ProviderID FROM ok_providers) THEN 'Invalid Provider' END,
           CASE WHEN ClaimID IN (SELECT ClaimID FROM bad_code_claims) THEN 'Invalid Diagnosis' END,
           CASE WHEN MemberID NOT IN (SELECT MemberID FROM ok_members) THEN 'Invalid Member' END
         ), '') AS findings
  FROM current_headers h
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


FULL_STATE = with_ctes(
    TYPED_CLAIMS, TYPED_MEMBERS, TYPED_PROVIDERS, CLAIM_HEADERS, DEDUPED_HEADERS, MEMBERS,
    PROVIDERS, DIAGNOSIS_DIM, DIAGNOSIS_LINES, PROCEDURE_LINES, AUDITED_LINES, AUDITED_HEADERS,
)

REPORT = """, report AS (
  SELECT ClaimID, MemberID, ProviderID, ClaimDate, ServiceDate, Amount, findings AS AuditDtl,
         (SELECT max(DeliveryDate) FROM claim_feed) AS insertdate
  FROM audited_headers WHERE findings ILIKE '%invalid%'
)"""

FLAGGED_CLAIMS_REPORT = FULL_STATE + REPORT + " SELECT * FROM report"


# --- landing --------------------------------------------------------------------

INGEST_CLAIM_FEED = with_ctes(TYPED_CLAIMS) + " SELECT * FROM typed_claims"
INGEST_MEMBER_FEED = with_ctes(TYPED_MEMBERS) + " SELECT * FROM typed_members"
INGEST_PROVIDER_FEED = with_ctes(TYPED_PROVIDERS) + " SELECT * FROM typed_providers"
INGEST_DIAGNOSIS_FEED = "SELECT Code, Description, DeliveryDate FROM diagnosis_feed"

INGEST_BRONZE_FEEDS = """
SELECT 'claims' AS table_name, count(*) AS rows FROM claim_feed
UNION ALL SELECT 'members', count(*) FROM member_feed
UNION ALL SELECT 'providers', count(*) FROM provider_feed
UNION ALL SELECT 'diagnosis', count(*) FROM diagnosis_feed
"""


def _bad(feed: str, col: str, typed: str) -> str:
    return (
        f"SELECT '{feed}' AS feed, '{col}' AS \"column\", "
        f"count(*) FILTER (WHERE {col} IS NOT NULL AND trim({col}) <> '' AND ({typed}) IS NULL) AS bad_values "
        f"FROM {feed}"
    )


FEED_PARSE_ERRORS = "\nUNION ALL ".join([
    _bad("claim_feed", "ClaimDate", _date("ClaimDate")),
    _bad("claim_feed", "ServiceDate", _date("ServiceDate")),
    _bad("claim_feed", "Amount", _num("Amount")),
    _bad("member_feed", "DOB", _date("DOB")),
    _bad("member_feed", "EffectiveDate", _date("EffectiveDate")),
    _bad("member_feed", "LastUpdated", _date("LastUpdated")),
    _bad("member_feed", "IsActive", _num("IsActive")),
    _bad("provider_feed", "LastVerified", _date("LastVerified")),
])


def _volume(feed: str, key: str) -> str:
    return f"""
SELECT '{feed}' AS feed, DeliveryDate, sum(n)::BIGINT AS rows, count(DISTINCT {key}) AS distinct_keys,
       coalesce(sum(n) FILTER (WHERE {key} IS NULL), 0)::BIGINT AS null_keys,
       (sum(n) - count(*))::BIGINT AS repeated_rows
FROM (SELECT *, count(*) AS n FROM {feed} GROUP BY ALL) GROUP BY DeliveryDate"""


DELIVERY_VOLUME_MONITOR = "\nUNION ALL ".join([
    _volume("claim_feed", "ClaimID"), _volume("member_feed", "MemberID"),
    _volume("provider_feed", "ProviderID"), _volume("diagnosis_feed", "Code"),
])


def _clean(col: str) -> str:
    return (
        f"coalesce(list_filter(list_transform(string_split({col}, ';'), "
        f"lambda t: regexp_replace(t, '^\\s+|\\s+$', '', 'g')), lambda t: t <> ''), [])"
    )


CODE_TOKENS = f"""
code_tokens AS (
  SELECT ClaimID, MemberID, DeliveryDate, 'ICD10' AS code_type,
         CAST(generate_subscripts({_clean('ICD10Codes')}, 1) AS INTEGER) AS position,
         unnest({_clean('ICD10Codes')}) AS code
  FROM typed_claims
  UNION ALL
  SELECT ClaimID, MemberID, DeliveryDate, 'CPT',
         CAST(generate_subscripts({_clean('CPTCodes')}, 1) AS INTEGER),
         unnest({_clean('CPTCodes')})
  FROM typed_claims
)"""

CLAIM_CODE_TOKENS_CLEAN = with_ctes(TYPED_CLAIMS, CODE_TOKENS) + " SELECT * FROM code_tokens"

CLAIM_DATE_ANOMALIES = with_ctes(TYPED_CLAIMS) + """
SELECT ClaimID, MemberID, ClaimDate, ServiceDate, DeliveryDate, 'service after claim' AS anomaly
FROM typed_claims WHERE ServiceDate > ClaimDate
UNION ALL
SELECT ClaimID, MemberID, ClaimDate, ServiceDate, DeliveryDate, 'claim after delivery'
FROM typed_claims WHERE ClaimDate > DeliveryDate
"""

LATE_CLAIM_DELIVERIES = with_ctes(TYPED_CLAIMS) + """
SELECT ClaimID, MemberID, ProviderID, ClaimDate, DeliveryDate,
       CAST(DeliveryDate - ClaimDate AS INTEGER) AS days_late
FROM typed_claims WHERE ClaimDate IS NOT NULL AND DeliveryDate - ClaimDate > 90
"""

# --- loads --------------------------------------------------------------------

SETUP_AUDIT_TABLES = "SELECT StateCode, StateName FROM state_codes"
LOAD_DIAGNOSIS_DIM = FULL_STATE + " SELECT * FROM diagnosis_dim"
LOAD_MEMBERS = FULL_STATE + " SELECT * FROM members_lst"
LOAD_PROVIDERS = FULL_STATE + " SELECT * FROM providers_lst"
LOAD_PROVIDER_SPECIALTIES = FULL_STATE + " SELECT * FROM providers_spec_dtl"
LOAD_PROVIDER_ADDRESSES = FULL_STATE + " SELECT * FROM providers_addr"
LOAD_CLAIM_HEADERS = FULL_STATE + " SELECT * FROM claim_headers"
LOAD_CLAIM_DIAGNOSIS_LINES = FULL_STATE + " SELECT * FROM claims_icd10_dtl"
LOAD_CLAIM_PROCEDURE_LINES = FULL_STATE + " SELECT * FROM claims_cpt_dtl"
LOAD_DIMENSIONS_TO_SILVER = FULL_STATE + """
SELECT 'diagnosis_dim' AS table_name, count(*) AS rows FROM diagnosis_dim
UNION ALL SELECT 'members_lst', count(*) FROM members_lst
UNION ALL SELECT 'providers_lst', count(*) FROM providers_lst
UNION ALL SELECT 'providers_spec_dtl', count(*) FROM providers_spec_dtl
UNION ALL SELECT 'providers_addr', count(*) FROM providers_addr
"""
LOAD_CLAIMS_TO_SILVER = FULL_STATE + """
SELECT 'claims_hdr' AS table_name, count(*) AS rows FROM claim_headers
UNION ALL SELECT 'claims_icd10_dtl', count(*) FROM claims_icd10_dtl
UNION ALL SELECT 'claims_cpt_dtl', count(*) FROM claims_cpt_dtl
"""

# Per delivery: a key's first delivery inserts its rows; a later one updates
# the rows inserted on the first; headers before a day are all earlier inserts.
CLAIM_DELIVERY_CHANGES = """
WITH k AS (
  SELECT ClaimID, MemberID, DeliveryDate, count(*) AS n FROM claim_feed
  WHERE ClaimID IS NOT NULL AND MemberID IS NOT NULL GROUP BY ALL
),
f AS (SELECT ClaimID, MemberID, min(DeliveryDate) AS first_d, arg_min(n, DeliveryDate) AS first_n FROM k GROUP BY ALL),
per_day AS (
  SELECT DeliveryDate, count(*) AS delivered_rows,
         count(*) FILTER (WHERE ClaimID IS NULL OR MemberID IS NULL) AS loose FROM claim_feed GROUP BY DeliveryDate
),
keyed AS (
  SELECT k.DeliveryDate,
         coalesce(sum(k.n) FILTER (WHERE k.DeliveryDate = f.first_d), 0) AS ins,
         coalesce(sum(f.first_n) FILTER (WHERE k.DeliveryDate > f.first_d), 0) AS upd
  FROM k JOIN f USING (ClaimID, MemberID) GROUP BY k.DeliveryDate
),
days AS (
  SELECT p.DeliveryDate, p.delivered_rows, p.loose + coalesce(k.ins, 0) AS inserted_rows,
         coalesce(k.upd, 0) AS updated_headers
  FROM per_day p LEFT JOIN keyed k USING (DeliveryDate)
)
SELECT DeliveryDate, delivered_rows::BIGINT, inserted_rows::BIGINT, updated_headers::BIGINT,
       (coalesce(sum(inserted_rows) OVER (ORDER BY DeliveryDate ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        - updated_headers)::BIGINT AS untouched_headers
FROM days
"""

# --- validations and checks ---------------------------------------------------

VALIDATE_MEMBERS = FULL_STATE + " SELECT * FROM members_validated"
VALIDATE_PROVIDER_ADDRESSES = FULL_STATE + " SELECT * FROM addresses_validated"
VALIDATE_PROVIDERS = FULL_STATE + " SELECT * FROM providers_validated"
DIMENSION_FLAG_SUMMARY = FULL_STATE + """
SELECT 'members_lst' AS table_name, RecordFlag, count(*) AS rowcount FROM members_validated GROUP BY RecordFlag
UNION ALL SELECT 'providers_addr', RecordFlag, count(*) FROM addresses_validated GROUP BY RecordFlag
UNION ALL SELECT 'providers_lst', RecordFlag, count(*) FROM providers_validated GROUP BY RecordFlag
"""
DEDUPE_CLAIM_HEADERS = FULL_STATE + " SELECT * FROM deduped_headers"
DROP_INCOMPLETE_CLAIMS = FULL_STATE + " SELECT * FROM current_headers"
AUDIT_CLAIM_PROVIDERS = FULL_STATE + """
SELECT ClaimID, MemberID, ProviderID,
       CASE WHEN ProviderID NOT IN (SELECT ProviderID FROM ok_providers) THEN 'Invalid Provider' END AS AuditDtl
FROM current_headers
"""
AUDIT_CLAIM_PROVIDERS_STRICT = FULL_STATE + """
SELECT ClaimID, MemberID, ProviderID,
       CASE WHEN ProviderID NOT IN (SELECT ProviderID FROM providers_validated WHERE RecordFlag = 'OK')
            THEN 'Invalid Provider' END AS AuditDtl
FROM current_headers
"""
AUDIT_DIAGNOSIS_LINES = FULL_STATE + " SELECT * FROM audited_lines"
AUDIT_CLAIM_DIAGNOSES = FULL_STATE + """
SELECT ClaimID, MemberID, ProviderID,
       CASE WHEN ClaimID IN (SELECT ClaimID FROM bad_code_claims) THEN 'Invalid Diagnosis' END AS AuditDtl
FROM current_headers
"""
AUDIT_CLAIM_MEMBERS = FULL_STATE + """
SELECT ClaimID, MemberID, ProviderID,
       CASE WHEN MemberID NOT IN (SELECT MemberID FROM ok_members) THEN 'Invalid Member' END AS AuditDtl
FROM current_headers
"""
VALIDATE_CLAIMS_TASK = FULL_STATE + """
SELECT 'claims_hdr' AS table_name, findings AS flag, count(*) AS rows FROM audited_headers GROUP BY findings
UNION ALL SELECT 'claims_icd10_dtl', auditflag, count(*) FROM audited_lines GROUP BY auditflag
"""
DUPLICATE_MEMBER_NAMES = FULL_STATE + """
SELECT Name, count(*) AS rows, count(DISTINCT MemberID) AS distinct_members
FROM members_lst WHERE Name IS NOT NULL GROUP BY Name HAVING count(*) > 1
"""
DUPLICATE_PROVIDER_NAMES = FULL_STATE + """
SELECT Name, count(*) AS rows, count(DISTINCT ProviderID) AS distinct_providers, count(DISTINCT TIN) AS distinct_tins
FROM providers_lst WHERE Name IS NOT NULL GROUP BY Name HAVING count(*) > 1
"""
DUPLICATE_CLAIM_KEYS = FULL_STATE + """
SELECT ClaimID, MemberID, ProviderID, count(*) AS rows FROM claim_headers GROUP BY ALL HAVING count(*) > 1
"""
PROVIDER_TIN_CONFLICTS = FULL_STATE + """
SELECT regexp_replace(TIN, '[^0-9]', '', 'g') AS tin, count(DISTINCT Name) AS distinct_names,
       count(DISTINCT ProviderID) AS providers
FROM providers_lst WHERE TIN IS NOT NULL AND length(regexp_replace(TIN, '[^0-9]', '', 'g')) = 9
GROUP BY 1 HAVING count(DISTINCT Name) > 1
"""
INVALID_ADDRESS_STATES = FULL_STATE + """
SELECT state, count(*) AS address_rows, count(DISTINCT ProviderID) AS providers
FROM addresses_validated WHERE RecordFlag = 'INVALID STATE' GROUP BY state
"""
UNKNOWN_CLAIM_REFERENCES = FULL_STATE + """
SELECT 'member' AS kind, count(*) AS headers, count(DISTINCT MemberID) AS distinct_ids FROM current_headers
WHERE MemberID NOT IN (SELECT MemberID FROM member_feed WHERE MemberID IS NOT NULL)
UNION ALL
SELECT 'provider', count(*), count(DISTINCT ProviderID) FROM current_headers
WHERE ProviderID NOT IN (SELECT ProviderID FROM provider_feed WHERE ProviderID IS NOT NULL)
"""
ORPHAN_CLAIM_LINES = FULL_STATE + """
SELECT l.ClaimID, l.MemberID, l.ProviderID, l.ClaimLineID, l.ICD10Code FROM claims_icd10_dtl l
WHERE NOT EXISTS (SELECT 1 FROM current_headers h
                  WHERE h.ClaimID = l.ClaimID AND h.MemberID = l.MemberID AND h.ProviderID = l.ProviderID)
"""
SHARED_CLAIM_IDS = """
SELECT ClaimID, count(DISTINCT MemberID) AS members, count(*) AS rows,
       min(DeliveryDate) AS first_delivery, max(DeliveryDate) AS last_delivery
FROM claim_feed WHERE ClaimID IS NOT NULL AND MemberID IS NOT NULL
GROUP BY ClaimID HAVING count(DISTINCT MemberID) > 1
"""

# --- report and summaries ---------------------------------------------------------

_FLAGGED = "findings ILIKE '%invalid%'"

FLAGGED_AMOUNT_BY_FINDING = FULL_STATE + REPORT + """
SELECT finding, count(*) AS claims, sum(Amount) AS total_amount, count(*) FILTER (WHERE Amount IS NULL) AS null_amounts
FROM (SELECT unnest(string_split(AuditDtl, ', ')) AS finding, Amount FROM report) GROUP BY finding
"""

FLAGGED_BY_PROVIDER = f"""
SELECT ProviderID, count(*) AS all_claims, count(*) FILTER (WHERE {_FLAGGED}) AS flagged_claims,
       (count(*) FILTER (WHERE {_FLAGGED}))::DOUBLE / count(*) AS flagged_share,
       coalesce(sum(Amount) FILTER (WHERE {_FLAGGED}), 0.0) AS flagged_amount
FROM audited_headers GROUP BY ProviderID"""

FLAGGED_AMOUNT_BY_PROVIDER = FULL_STATE + FLAGGED_BY_PROVIDER
TOP_RISK_PROVIDERS = FULL_STATE + f"""
SELECT CAST(row_number() OVER (ORDER BY flagged_claims DESC, ProviderID) AS INTEGER) AS rank,
       ProviderID, flagged_claims, flagged_amount
FROM ({FLAGGED_BY_PROVIDER}) WHERE flagged_claims >= 1
ORDER BY flagged_claims DESC, ProviderID LIMIT 20
"""
MONTHLY_FLAGGED_TREND = FULL_STATE + f"""
SELECT date_trunc('month', ClaimDate)::DATE AS month, count(*) AS claims, coalesce(sum(Amount), 0.0) AS amount,
       count(*) FILTER (WHERE {_FLAGGED}) AS flagged_claims,
       coalesce(sum(Amount) FILTER (WHERE {_FLAGGED}), 0.0) AS flagged_amount
FROM audited_headers GROUP BY 1
"""

FLAGGED_AMOUNT_BY_REGION = FULL_STATE + f""", latest_member AS (
  SELECT MemberID, arg_max(Region, (UpdateDate, Region, PlanType)) AS Region,
         arg_max(PlanType, (UpdateDate, Region, PlanType)) AS PlanType
  FROM members_lst WHERE MemberID IS NOT NULL GROUP BY MemberID
)
SELECT m.Region, m.PlanType, count(*) AS claims, coalesce(sum(h.Amount), 0.0) AS amount,
       count(*) FILTER (WHERE {_FLAGGED}) AS flagged_claims,
       coalesce(sum(h.Amount) FILTER (WHERE {_FLAGGED}), 0.0) AS flagged_amount
FROM audited_headers h LEFT JOIN latest_member m USING (MemberID)
GROUP BY m.Region, m.PlanType
"""

# --- analytics -----------------------------------------------------------------

MEMBER_CLAIM_SUMMARY = FULL_STATE + """
SELECT MemberID, count(*) AS claims, coalesce(sum(Amount), 0.0) AS total_amount,
       min(ClaimDate) AS first_claim_date, max(ClaimDate) AS last_claim_date,
       count(DISTINCT ProviderID) AS providers
FROM current_headers GROUP BY MemberID
"""
PROVIDER_MONTHLY_VOLUME = FULL_STATE + """
SELECT ProviderID, date_trunc('month', ClaimDate)::DATE AS month, count(*) AS claims,
       coalesce(sum(Amount), 0.0) AS amount, count(DISTINCT MemberID) AS members
FROM current_headers GROUP BY 1, 2
"""

_HEADER_TOKENS = """, header_tokens AS (
  SELECT ClaimID, MemberID, ProviderID, unnest({clean}) AS code FROM current_headers
)"""

DIAGNOSIS_CODE_FREQUENCY = FULL_STATE + _HEADER_TOKENS.format(clean=_clean("ICD10Codes")) + """
SELECT code, count(*) AS lines, count(DISTINCT (ClaimID, MemberID, ProviderID)) AS claims,
       code IN (SELECT code FROM diagnosis_dim WHERE code IS NOT NULL) AS known
FROM header_tokens GROUP BY code
"""
PROCEDURE_CODE_FREQUENCY = FULL_STATE + _HEADER_TOKENS.format(clean=_clean("CPTCodes")) + """
SELECT code, count(*) AS lines, count(DISTINCT (ClaimID, MemberID, ProviderID)) AS claims,
       count(DISTINCT MemberID) AS members
FROM header_tokens GROUP BY code
"""
TOP_DIAGNOSIS_PAIRS = FULL_STATE + f""", header_sets AS (
  SELECT ClaimID, MemberID, ProviderID, list_distinct({_clean('ICD10Codes')}) AS codes FROM current_headers
), one AS (
  SELECT ClaimID, MemberID, ProviderID, unnest(codes) AS code FROM header_sets
), pairs AS (
  SELECT a.code AS code_a, b.code AS code_b, count(*) AS claims FROM one a JOIN one b
    ON a.ClaimID = b.ClaimID AND a.MemberID = b.MemberID AND a.ProviderID = b.ProviderID AND a.code < b.code
  GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY claims DESC, code_a, code_b) AS INTEGER) AS rank, code_a, code_b, claims
FROM pairs ORDER BY claims DESC, code_a, code_b LIMIT 100
"""
TOP_MEMBER_PROVIDER_PAIRS = FULL_STATE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, MemberID, ProviderID) AS INTEGER) AS rank,
       MemberID, ProviderID, count(*) AS claims, coalesce(sum(Amount), 0.0) AS amount
FROM current_headers GROUP BY MemberID, ProviderID
ORDER BY claims DESC, MemberID, ProviderID LIMIT 100
"""
AMOUNT_ROLLUP_BY_TYPE_CHANNEL_STATUS = FULL_STATE + """
SELECT ClaimType, SubmissionChannel, Status,
       CAST(3 - bit_count(grouping(ClaimType, SubmissionChannel, Status)) AS INTEGER) AS level,
       count(*) AS claims, sum(Amount) AS total_amount
FROM current_headers GROUP BY ROLLUP (ClaimType, SubmissionChannel, Status)
"""
AMOUNT_OUTLIERS_BY_PROCEDURE = FULL_STATE + f""", proc AS (
  SELECT ClaimID, MemberID, ProviderID, Amount, {_clean('CPTCodes')}[1] AS procedure
  FROM current_headers
), usable AS (SELECT * FROM proc WHERE Amount > 0 AND procedure IS NOT NULL),
med AS (SELECT procedure, quantile_cont(Amount, 0.5) AS median_amount FROM usable GROUP BY procedure HAVING count(*) >= 20)
SELECT ClaimID, MemberID, ProviderID, procedure, Amount, median_amount, Amount / median_amount AS ratio
FROM usable JOIN med USING (procedure) WHERE Amount > 10 * median_amount
"""
ACTIVE_MEMBERS_BY_REGION_PLAN = FULL_STATE + """
SELECT Region, PlanType, count(DISTINCT MemberID) AS members FROM members_lst
WHERE IsActive = 1.0 AND MemberID IS NOT NULL GROUP BY Region, PlanType
"""
PROVIDER_SPECIALTY_COUNTS = FULL_STATE + """
SELECT Specialty, count(*) AS rows, count(DISTINCT ProviderID) AS providers FROM providers_spec_dtl GROUP BY Specialty
"""
MEMBERS_WITHOUT_CLAIMS = FULL_STATE + """
SELECT DISTINCT MemberID FROM members_lst
WHERE MemberID IS NOT NULL AND MemberID NOT IN (SELECT MemberID FROM current_headers)
"""
PROVIDERS_WITHOUT_CLAIMS = FULL_STATE + """
SELECT DISTINCT ProviderID FROM providers_lst
WHERE ProviderID IS NOT NULL AND ProviderID NOT IN (SELECT ProviderID FROM current_headers)
"""

# --- history ------------------------------------------------------------------

CLAIM_HEADER_HISTORY = with_ctes(TYPED_CLAIMS) + """, v AS (
  SELECT DISTINCT * FROM typed_claims WHERE ClaimID IS NOT NULL AND MemberID IS NOT NULL
), d AS (SELECT DISTINCT ClaimID, MemberID, DeliveryDate FROM v)
SELECT *, valid_to IS NULL AS is_current FROM (
  SELECT ClaimID, MemberID, ProviderID, Amount, Status, ClaimDate, DeliveryDate AS valid_from,
         (SELECT min(d.DeliveryDate) FROM d WHERE d.ClaimID = v.ClaimID AND d.MemberID = v.MemberID
            AND d.DeliveryDate > v.DeliveryDate) AS valid_to
  FROM v
)
"""
MEMBER_HISTORY = with_ctes(TYPED_MEMBERS) + """, v AS (
  SELECT DISTINCT * FROM typed_members WHERE MemberID IS NOT NULL
), d AS (SELECT DISTINCT MemberID, DeliveryDate FROM v)
SELECT *, valid_to IS NULL AS is_current FROM (
  SELECT MemberID, Name, Email, PlanType, Region, IsActive, DeliveryDate AS valid_from,
         (SELECT min(d.DeliveryDate) FROM d WHERE d.MemberID = v.MemberID AND d.DeliveryDate > v.DeliveryDate)
           AS valid_to
  FROM v
)
"""
CLAIM_STATUS_TRANSITIONS = with_ctes(TYPED_CLAIMS) + """, v AS (
  SELECT DISTINCT * FROM typed_claims WHERE ClaimID IS NOT NULL AND MemberID IS NOT NULL
), s AS (
  SELECT lag(Status) OVER w AS from_status, Status AS to_status, row_number() OVER w AS n FROM v
  WINDOW w AS (PARTITION BY ClaimID, MemberID
               ORDER BY DeliveryDate, IngestTimestamp NULLS FIRST, Status NULLS FIRST)
)
SELECT from_status, to_status, count(*) AS transitions FROM s
WHERE n > 1 AND from_status IS DISTINCT FROM to_status GROUP BY ALL
"""
LATEST_CLAIM_VERSIONS = with_ctes(TYPED_CLAIMS) + """, r AS (
  SELECT *, row_number() OVER (PARTITION BY ClaimID, MemberID, ProviderID ORDER BY
    IngestTimestamp DESC NULLS LAST, DeliveryDate DESC, ClaimDate DESC NULLS LAST, ServiceDate DESC NULLS LAST,
    Amount DESC NULLS LAST, Status DESC NULLS LAST, ICD10Codes DESC NULLS LAST, CPTCodes DESC NULLS LAST,
    ClaimType DESC NULLS LAST, SubmissionChannel DESC NULLS LAST, Notes DESC NULLS LAST) AS rn
  FROM typed_claims
)
SELECT ClaimID, MemberID, ProviderID, ClaimDate, ServiceDate, Amount, Status, ICD10Codes, CPTCodes, ClaimType,
       SubmissionChannel, Notes, IngestTimestamp, DeliveryDate
FROM r WHERE rn = 1
"""
DIAGNOSIS_CODE_REVISIONS = """
WITH c AS (SELECT * FROM diagnosis_feed WHERE Code IS NOT NULL),
agg AS (
  SELECT Code, count(DISTINCT Description) + max(CASE WHEN Description IS NULL THEN 1 ELSE 0 END) AS descriptions,
         count(DISTINCT DeliveryDate) AS deliveries, min(DeliveryDate) AS first_delivery,
         max(DeliveryDate) AS last_delivery
  FROM c GROUP BY Code
)
SELECT a.Code, a.descriptions::BIGINT AS descriptions, a.deliveries, a.first_delivery, a.last_delivery,
       (SELECT max(Description) FROM c WHERE c.Code = a.Code AND c.DeliveryDate = a.last_delivery)
         AS current_description
FROM agg a WHERE a.descriptions > 1
"""

APPROX_TOP_DIAGNOSIS_CODES = with_ctes(TYPED_CLAIMS, CODE_TOKENS) + """
SELECT code, count(*)::DOUBLE AS est_count FROM code_tokens WHERE code_type = 'ICD10'
GROUP BY code ORDER BY count(*) DESC, code LIMIT 50
"""


# --- profiles of the bronze tables --------------------------------------------------

_BRONZE_COLUMNS = {
    "claims": ("typed_claims", ["ClaimID", "MemberID", *_CLAIM_ATTRS, "DeliveryDate"]),
    "members": ("typed_members", ["MemberID", *_MEMBER_ATTRS, "DeliveryDate"]),
    "providers": ("typed_providers", ["ProviderID", "Name", "Specialties", "Locations", "IsActive", "TIN", "LastVerified", "DeliveryDate"]),
    "diagnosis": ("diagnosis_feed", ["Code", "Description", "DeliveryDate"]),
}
# Files hold whole seconds.
LANDED_COLUMN_PROFILES = with_ctes(TYPED_CLAIMS, TYPED_MEMBERS, TYPED_PROVIDERS) + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*), count({c}), count(DISTINCT "
    + (f"date_trunc('second', {c})" if c == "IngestTimestamp" else c) + f") FROM {source}"
    for name, (source, columns) in _BRONZE_COLUMNS.items() for c in columns
)


# --- use of care, reserving and accounting ----------------------------------------

_SERVED = ", served AS (SELECT * FROM current_headers WHERE ServiceDate IS NOT NULL)"

MEMBER_CARE_EPISODES = FULL_STATE + _SERVED + """, gaps AS (
  SELECT *, lag(ServiceDate) OVER w AS before FROM served WINDOW w AS (PARTITION BY MemberID ORDER BY ServiceDate)
), numbered AS (
  SELECT *, CAST(sum(CASE WHEN ServiceDate - before <= 30 THEN 0 ELSE 1 END)
                 OVER (PARTITION BY MemberID ORDER BY ServiceDate RANGE UNBOUNDED PRECEDING) AS INTEGER) AS raw_episode
  FROM gaps
)
SELECT MemberID, raw_episode AS episode, min(ServiceDate), max(ServiceDate), count(*), count(DISTINCT ProviderID), sum(Amount)
FROM numbered GROUP BY ALL
"""

PROVIDER_REFERRAL_FLOWS = FULL_STATE + _SERVED + """, steps AS (
  SELECT MemberID, Amount, ProviderID AS to_provider, lag(ProviderID) OVER w AS from_provider,
         ServiceDate - lag(ServiceDate) OVER w AS days
  FROM served WINDOW w AS (PARTITION BY MemberID ORDER BY ServiceDate, ClaimID, ProviderID)
)
SELECT from_provider, to_provider, count(*), count(DISTINCT MemberID), sum(Amount)
FROM steps WHERE from_provider <> to_provider AND days <= 30 GROUP BY ALL
"""

DOUBLE_BILLED_SERVICES = FULL_STATE + _SERVED + """, services AS (
  SELECT DISTINCT ClaimID, MemberID, ProviderID, ServiceDate, Amount, trim(unnest(string_split(CPTCodes, ';'))) AS procedure
  FROM served WHERE Amount > 0
)
SELECT MemberID, ServiceDate, procedure, count(DISTINCT ClaimID), list_sort(list(DISTINCT ClaimID)),
       count(DISTINCT ProviderID), sum(Amount)
FROM services WHERE procedure <> '' GROUP BY ALL HAVING count(DISTINCT ClaimID) > 1
"""

CLAIMS_OUTSIDE_COVERAGE = FULL_STATE + _SERVED + """
SELECT ClaimID, MemberID, ProviderID, ServiceDate, Amount, 'before coverage' AS reason FROM served s
WHERE ServiceDate < (SELECT min(EffectiveDate) FROM typed_members m WHERE m.MemberID = s.MemberID)
UNION ALL
SELECT ClaimID, MemberID, ProviderID, ServiceDate, Amount, 'inactive member' FROM served s
WHERE (SELECT bool_and(coalesce(IsActive = 0, false)) FROM typed_members m
       WHERE m.MemberID = s.MemberID AND m.DeliveryDate =
             (SELECT max(DeliveryDate) FROM typed_members n WHERE n.MemberID = s.MemberID AND n.DeliveryDate <= s.ServiceDate))
"""

# The claim headers as they stood after each delivery month: every delivery is read once for each later month.
CLAIM_RUNOFF_TRIANGLE = with_ctes(TYPED_CLAIMS) + """, seen AS (
  SELECT v.month AS valuation_month, c.* FROM typed_claims c
  JOIN (SELECT DISTINCT CAST(date_trunc('month', DeliveryDate) AS DATE) AS month FROM typed_claims) v
    ON c.DeliveryDate < v.month + INTERVAL 1 MONTH
), keyed AS (
  SELECT *, min(DeliveryDate) OVER k AS first_d, max(DeliveryDate) OVER k AS last_d
  FROM seen WHERE MemberID IS NOT NULL WINDOW k AS (PARTITION BY valuation_month, ClaimID, MemberID)
), headers AS (
  SELECT k.valuation_month, k.ClaimID, k.MemberID, l.ProviderID, l.ServiceDate, l.Amount
  FROM keyed k JOIN keyed l USING (valuation_month, ClaimID, MemberID)
  WHERE k.DeliveryDate = k.first_d AND l.DeliveryDate = l.last_d AND l.last_d > l.first_d
  UNION ALL
  SELECT valuation_month, ClaimID, MemberID, ProviderID, ServiceDate, Amount FROM keyed WHERE first_d = last_d
  UNION ALL
  SELECT valuation_month, ClaimID, MemberID, ProviderID, ServiceDate, Amount FROM seen WHERE MemberID IS NULL
), purged AS (
  SELECT DISTINCT valuation_month, ClaimID FROM headers WHERE ClaimID IS NOT NULL
  GROUP BY valuation_month, ClaimID, MemberID, ProviderID HAVING count(*) > 1
)
SELECT valuation_month, CAST(date_trunc('month', ServiceDate) AS DATE) AS service_month,
       CAST((year(valuation_month) - year(ServiceDate)) * 12 + month(valuation_month) - month(ServiceDate) AS INTEGER),
       count(*), sum(Amount)
FROM headers h ANTI JOIN purged USING (valuation_month, ClaimID)
WHERE ServiceDate IS NOT NULL AND ClaimID IS NOT NULL AND MemberID IS NOT NULL AND ProviderID IS NOT NULL
GROUP BY ALL
"""

CLAIM_ROW_DISPOSITIONS = FULL_STATE + REPORT + """, traced AS (
  SELECT DeliveryDate, Amount, CASE
    WHEN ClaimID IS NOT NULL AND MemberID IS NOT NULL
         AND DeliveryDate < max(DeliveryDate) OVER (PARTITION BY ClaimID, MemberID) THEN 'superseded'
    WHEN ClaimID IN (SELECT ClaimID FROM dup_claim_ids WHERE ClaimID IS NOT NULL) THEN 'purged duplicate'
    WHEN ClaimID IS NULL OR MemberID IS NULL OR ProviderID IS NULL THEN 'incomplete'
    WHEN (ClaimID, MemberID, ProviderID) IN (SELECT (ClaimID, MemberID, ProviderID) FROM report) THEN 'flagged'
    ELSE 'clean' END AS disposition
  FROM typed_claims
)
SELECT DeliveryDate, disposition, count(*), sum(Amount) FROM traced GROUP BY ALL
"""

PROVIDER_ADDRESS_HISTORY = with_ctes(TYPED_PROVIDERS) + """, deliveries AS (
  SELECT ProviderID, DeliveryDate, lead(DeliveryDate) OVER w AS next_d, row_number() OVER w AS n
  FROM (SELECT DISTINCT ProviderID, DeliveryDate FROM typed_providers WHERE ProviderID IS NOT NULL)
  WINDOW w AS (PARTITION BY ProviderID ORDER BY DeliveryDate)
), sites AS (
  SELECT DISTINCT ProviderID, DeliveryDate, loc.Address AS address, loc.City AS city, loc.State AS state
  FROM (SELECT ProviderID, DeliveryDate, unnest(Locations) AS loc FROM typed_providers WHERE ProviderID IS NOT NULL)
), begins AS (
  SELECT s.*, d.next_d, d.n, lag(d.n) OVER (PARTITION BY s.ProviderID, address, city, state ORDER BY d.n) AS before
  FROM sites s JOIN deliveries d USING (ProviderID, DeliveryDate)
), runs AS (
  SELECT *, sum(CASE WHEN before = n - 1 THEN 0 ELSE 1 END) OVER (PARTITION BY ProviderID, address, city, state ORDER BY n) AS run
  FROM begins
)
SELECT ProviderID, address, city, state, min(DeliveryDate), arg_max_null(next_d, n), arg_max_null(next_d, n) IS NULL
FROM runs GROUP BY ProviderID, address, city, state, run
"""


# Query name -> expected SQL, for the queries whose result SQL states exactly.
QUERIES = {
    "ingest_claim_feed": INGEST_CLAIM_FEED,
    "ingest_member_feed": INGEST_MEMBER_FEED,
    "ingest_provider_feed": INGEST_PROVIDER_FEED,
    "ingest_diagnosis_feed": INGEST_DIAGNOSIS_FEED,
    "ingest_bronze_feeds": INGEST_BRONZE_FEEDS,
    "feed_parse_errors": FEED_PARSE_ERRORS,
    "delivery_volume_monitor": DELIVERY_VOLUME_MONITOR,
    "claim_code_tokens_clean": CLAIM_CODE_TOKENS_CLEAN,
    "claim_date_anomalies": CLAIM_DATE_ANOMALIES,
    "late_claim_deliveries": LATE_CLAIM_DELIVERIES,
    "setup_audit_tables": SETUP_AUDIT_TABLES,
    "load_diagnosis_dim": LOAD_DIAGNOSIS_DIM,
    "load_members": LOAD_MEMBERS,
    "load_providers": LOAD_PROVIDERS,
    "load_provider_specialties": LOAD_PROVIDER_SPECIALTIES,
    "load_provider_addresses": LOAD_PROVIDER_ADDRESSES,
    "load_claim_headers": LOAD_CLAIM_HEADERS,
    "load_claim_diagnosis_lines": LOAD_CLAIM_DIAGNOSIS_LINES,
    "load_claim_procedure_lines": LOAD_CLAIM_PROCEDURE_LINES,
    "load_dimensions_to_silver": LOAD_DIMENSIONS_TO_SILVER,
    "load_claims_to_silver": LOAD_CLAIMS_TO_SILVER,
    "claim_delivery_changes": CLAIM_DELIVERY_CHANGES,
    "validate_members": VALIDATE_MEMBERS,
    "validate_provider_addresses": VALIDATE_PROVIDER_ADDRESSES,
    "validate_providers": VALIDATE_PROVIDERS,
    "dimension_flag_summary": DIMENSION_FLAG_SUMMARY,
    "dedupe_claim_headers": DEDUPE_CLAIM_HEADERS,
    "drop_incomplete_claims": DROP_INCOMPLETE_CLAIMS,
    "audit_claim_providers": AUDIT_CLAIM_PROVIDERS,
    "audit_claim_providers_strict": AUDIT_CLAIM_PROVIDERS_STRICT,
    "audit_diagnosis_lines": AUDIT_DIAGNOSIS_LINES,
    "audit_claim_diagnoses": AUDIT_CLAIM_DIAGNOSES,
    "audit_claim_members": AUDIT_CLAIM_MEMBERS,
    "validate_claims_task": VALIDATE_CLAIMS_TASK,
    "duplicate_member_names": DUPLICATE_MEMBER_NAMES,
    "duplicate_provider_names": DUPLICATE_PROVIDER_NAMES,
    "duplicate_claim_keys": DUPLICATE_CLAIM_KEYS,
    "provider_tin_conflicts": PROVIDER_TIN_CONFLICTS,
    "invalid_address_states": INVALID_ADDRESS_STATES,
    "unknown_claim_references": UNKNOWN_CLAIM_REFERENCES,
    "orphan_claim_lines": ORPHAN_CLAIM_LINES,
    "shared_claim_ids": SHARED_CLAIM_IDS,
    "flagged_claims_report": FLAGGED_CLAIMS_REPORT,
    "flagged_amount_by_finding": FLAGGED_AMOUNT_BY_FINDING,
    "flagged_amount_by_provider": FLAGGED_AMOUNT_BY_PROVIDER,
    "top_risk_providers": TOP_RISK_PROVIDERS,
    "monthly_flagged_trend": MONTHLY_FLAGGED_TREND,
    "flagged_amount_by_region": FLAGGED_AMOUNT_BY_REGION,
    "member_claim_summary": MEMBER_CLAIM_SUMMARY,
    "provider_monthly_volume": PROVIDER_MONTHLY_VOLUME,
    "diagnosis_code_frequency": DIAGNOSIS_CODE_FREQUENCY,
    "procedure_code_frequency": PROCEDURE_CODE_FREQUENCY,
    "top_diagnosis_pairs": TOP_DIAGNOSIS_PAIRS,
    "top_member_provider_pairs": TOP_MEMBER_PROVIDER_PAIRS,
    "amount_rollup_by_type_channel_status": AMOUNT_ROLLUP_BY_TYPE_CHANNEL_STATUS,
    "amount_outliers_by_procedure": AMOUNT_OUTLIERS_BY_PROCEDURE,
    "active_members_by_region_plan": ACTIVE_MEMBERS_BY_REGION_PLAN,
    "provider_specialty_counts": PROVIDER_SPECIALTY_COUNTS,
    "members_without_claims": MEMBERS_WITHOUT_CLAIMS,
    "providers_without_claims": PROVIDERS_WITHOUT_CLAIMS,
    "claim_header_history": CLAIM_HEADER_HISTORY,
    "member_history": MEMBER_HISTORY,
    "claim_status_transitions": CLAIM_STATUS_TRANSITIONS,
    "latest_claim_versions": LATEST_CLAIM_VERSIONS,
    "diagnosis_code_revisions": DIAGNOSIS_CODE_REVISIONS,
    "approx_top_diagnosis_codes": APPROX_TOP_DIAGNOSIS_CODES,
    "member_care_episodes": MEMBER_CARE_EPISODES,
    "provider_referral_flows": PROVIDER_REFERRAL_FLOWS,
    "double_billed_services": DOUBLE_BILLED_SERVICES,
    "claims_outside_coverage": CLAIMS_OUTSIDE_COVERAGE,
    "claim_runoff_triangle": CLAIM_RUNOFF_TRIANGLE,
    "claim_row_dispositions": CLAIM_ROW_DISPOSITIONS,
    "provider_address_history": PROVIDER_ADDRESS_HISTORY,
}
