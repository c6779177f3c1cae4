"""Declared schemas of the five campaign feeds, and of the offer test and the contact history beside them.

Money is DECIMAL(18,2) so limit checks compare exactly to the cent; dates are calendar days and
timestamps carry no time zone. Every column is nullable and no key is assumed unique: the audit
counts raw repeats and NULLs, so nothing is cleaned on the way in.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

BASE = T.StructType(
    [
        T.StructField("acct_num", T.LongType()),
        T.StructField("credit_limit", MONEY),
        T.StructField("offer_amount", MONEY),
        T.StructField("segment", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("open_date", T.DateType()),
    ]
)

CALL_RECORD = T.StructType(
    [
        T.StructField("acct_num", T.LongType()),
        T.StructField("call_date", T.DateType()),
        T.StructField("call_ts", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

DECISION = T.StructType(
    [
        T.StructField("acct_decision_id", T.LongType()),
        T.StructField("decision_status", T.StringType()),
        T.StructField("decision_date", T.DateType()),
        T.StructField("reason_code", T.StringType()),
    ]
)

CHANGE_RECORD = T.StructType(
    [
        T.StructField("account_number", T.LongType()),
        T.StructField("credit_limit_after", MONEY),
        T.StructField("change_ts", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
    ]
)

LETTER = T.StructType(
    [
        T.StructField("account_number", T.LongType()),
        T.StructField("letter_code", T.StringType()),
        T.StructField("letter_trigger_date", T.DateType()),
        T.StructField("language", T.StringType()),
        T.StructField("batch_id", T.StringType()),
    ]
)

OFFER_ASSIGNMENT = T.StructType(
    [
        T.StructField("acct_num", T.LongType()),
        T.StructField("offer_step", T.IntegerType()),
        T.StructField("assigned_date", T.DateType()),
    ]
)

CAMPAIGN_CONTACT = T.StructType(
    [
        T.StructField("acct_num", T.LongType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("contact_date", T.DateType()),
        T.StructField("medium", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "base": BASE,
    "call_record": CALL_RECORD,
    "decision": DECISION,
    "change_record": CHANGE_RECORD,
    "letter": LETTER,
    "offer_assignment": OFFER_ASSIGNMENT,
    "campaign_contact": CAMPAIGN_CONTACT,
}

# The five feeds that the audit questions read.
TABLE_NAMES: tuple[str, ...] = ("base", "call_record", "decision", "change_record", "letter")

# The account key of each feed; `decision` calls it acct_decision_id.
KEY_COLUMNS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}
