"""Table layouts and the flag texts the audit writes.

The flag texts are part of the published tables and reports, so they are kept
verbatim here in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Record flags written on member, provider and address rows.
FLAG_EMPTY = ""
FLAG_NEW = "NEW"
FLAG_UPDATED = "UPDATED"
FLAG_OK = "OK"
FLAG_DUPLICATE_NAMES = "DUPLICATE NAMES FOUND"
FLAG_INVALID_ADDRESS = "INVALID ADDRESS"
FLAG_INVALID_STATE = "INVALID STATE"

# Load status on claim detail lines.
LINE_NEW = "NEW"
LINE_UPDATE = "UPDATE"

# Findings on claims, in the order they are listed in a claim's AuditDtl.
INVALID_PROVIDER = "Invalid Provider"
INVALID_DIAGNOSIS = "Invalid Diagnosis"
INVALID_MEMBER = "Invalid Member"

FINDING_SEPARATOR = ", "
CODE_SEPARATOR = ";"

# Raw feed columns, as delivered.
CLAIM_FEED_COLUMNS = [
    "ClaimID", "MemberID", "ProviderID", "ClaimDate", "ServiceDate", "Amount", "Status",
    "ICD10Codes", "CPTCodes", "ClaimType", "SubmissionChannel", "Notes", "IngestTimestamp",
    "DeliveryDate",
]
MEMBER_FEED_COLUMNS = [
    "MemberID", "Name", "DOB", "Gender", "Region", "PlanType", "EffectiveDate", "Email",
    "IsActive", "LastUpdated", "DeliveryDate",
]

# The eleven claim attributes an upsert overwrites, in table order.
CLAIM_ATTRIBUTES = [
    "ProviderID", "ClaimDate", "ServiceDate", "Amount", "Status", "ICD10Codes", "CPTCodes",
    "ClaimType", "SubmissionChannel", "Notes", "IngestTimestamp",
]
# The nine member attributes an upsert overwrites, in table order.
MEMBER_ATTRIBUTES = [
    "Name", "DOB", "Gender", "Region", "PlanType", "EffectiveDate", "Email", "IsActive",
    "LastUpdated",
]
PROVIDER_ATTRIBUTES = ["Name", "Specialties", "TIN", "LastVerified"]

LOCATION_TYPE = T.StructType([
    T.StructField("Address", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("State", T.StringType()),
])

# Typed bronze layouts.
BRONZE_CLAIMS = T.StructType([
    T.StructField("ClaimID", T.StringType()),
    T.StructField("MemberID", T.StringType()),
    T.StructField("ProviderID", T.StringType()),
    T.StructField("ClaimDate", T.DateType()),
    T.StructField("ServiceDate", T.DateType()),
    T.StructField("Amount", T.DoubleType()),
    T.StructField("Status", T.StringType()),
    T.StructField("ICD10Codes", T.StringType()),
    T.StructField("CPTCodes", T.StringType()),
    T.StructField("ClaimType", T.StringType()),
    T.StructField("SubmissionChannel", T.StringType()),
    T.StructField("Notes", T.StringType()),
    T.StructField("IngestTimestamp", T.TimestampType()),
    T.StructField("DeliveryDate", T.DateType()),
])
BRONZE_MEMBERS = T.StructType([
    T.StructField("MemberID", T.StringType()),
    T.StructField("Name", T.StringType()),
    T.StructField("DOB", T.DateType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("Region", T.StringType()),
    T.StructField("PlanType", T.StringType()),
    T.StructField("EffectiveDate", T.DateType()),
    T.StructField("Email", T.StringType()),
    T.StructField("IsActive", T.DoubleType()),
    T.StructField("LastUpdated", T.DateType()),
    T.StructField("DeliveryDate", T.DateType()),
])
BRONZE_PROVIDERS = T.StructType([
    T.StructField("ProviderID", T.StringType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Specialties", T.ArrayType(T.StringType())),
    T.StructField("Locations", T.ArrayType(LOCATION_TYPE)),
    T.StructField("IsActive", T.BooleanType()),
    T.StructField("TIN", T.StringType()),
    T.StructField("LastVerified", T.DateType()),
    T.StructField("DeliveryDate", T.DateType()),
])
BRONZE_DIAGNOSIS = T.StructType([
    T.StructField("Code", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("DeliveryDate", T.DateType()),
])

# Silver and gold layouts.
SILVER_MEMBERS = T.StructType(
    [f for f in BRONZE_MEMBERS.fields if f.name != "DeliveryDate"]
    + [
        T.StructField("RecordFlag", T.StringType()),
        T.StructField("InsertDate", T.DateType()),
        T.StructField("UpdateDate", T.DateType()),
    ]
)
SILVER_DIAGNOSIS = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("insertdate", T.DateType()),
    T.StructField("updatedate", T.DateType()),
])
SILVER_PROVIDERS = T.StructType([
    T.StructField("ProviderID", T.StringType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Specialties", T.StringType()),
    T.StructField("TIN", T.StringType()),
    T.StructField("LastVerified", T.DateType()),
    T.StructField("RecordFlag", T.StringType()),
    T.StructField("InsertDate", T.DateType()),
    T.StructField("UpdateDate", T.DateType()),
])
SILVER_ADDRESSES = T.StructType([
    T.StructField("ProviderID", T.StringType()),
    T.StructField("address_line_id", T.IntegerType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("RecordFlag", T.StringType()),
    T.StructField("InsertDate", T.DateType()),
    T.StructField("UpdateDate", T.DateType()),
])
SILVER_SPECIALTIES = T.StructType([
    T.StructField("ProviderID", T.StringType()),
    T.StructField("spec_line_id", T.IntegerType()),
    T.StructField("Specialty", T.StringType()),
    T.StructField("RecordFlag", T.StringType()),
    T.StructField("InsertDate", T.DateType()),
    T.StructField("UpdateDate", T.DateType()),
])
SILVER_CLAIMS = T.StructType(
    [f for f in BRONZE_CLAIMS.fields if f.name != "DeliveryDate"]
    + [
        T.StructField("AuditDtl", T.StringType()),
        T.StructField("insertdate", T.DateType()),
        T.StructField("updatedate", T.DateType()),
    ]
)


def _lines_schema(code_column: str) -> T.StructType:
    return T.StructType([
        T.StructField("ClaimID", T.StringType()),
        T.StructField("MemberID", T.StringType()),
        T.StructField("ProviderID", T.StringType()),
        T.StructField("ClaimLineID", T.IntegerType()),
        T.StructField(code_column, T.StringType()),
        T.StructField("auditflag", T.StringType()),
        T.StructField("insertdate", T.DateType()),
        T.StructField("updatedate", T.DateType()),
    ])


SILVER_DIAGNOSIS_LINES = _lines_schema("ICD10Code")
SILVER_PROCEDURE_LINES = _lines_schema("CPTCode")
STATE_LOOKUP = T.StructType([
    T.StructField("StateCode", T.StringType()),
    T.StructField("StateName", T.StringType()),
])
GOLD_REPORT = T.StructType([
    T.StructField("ClaimID", T.StringType()),
    T.StructField("MemberID", T.StringType()),
    T.StructField("ProviderID", T.StringType()),
    T.StructField("ClaimDate", T.DateType()),
    T.StructField("ServiceDate", T.DateType()),
    T.StructField("Amount", T.DoubleType()),
    T.StructField("AuditDtl", T.StringType()),
    T.StructField("insertdate", T.DateType()),
])

# Layer/table name -> layout, for creating the audit tables.
AUDIT_TABLES = {
    "silver/members_lst": SILVER_MEMBERS,
    "silver/diagnosis_dim": SILVER_DIAGNOSIS,
    "silver/providers_lst": SILVER_PROVIDERS,
    "silver/providers_addr": SILVER_ADDRESSES,
    "silver/providers_spec_dtl": SILVER_SPECIALTIES,
    "silver/claims_hdr": SILVER_CLAIMS,
    "silver/claims_icd10_dtl": SILVER_DIAGNOSIS_LINES,
    "silver/claims_cpt_dtl": SILVER_PROCEDURE_LINES,
    "gold/fraudulent_claims": GOLD_REPORT,
}
