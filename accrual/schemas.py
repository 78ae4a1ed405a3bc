"""Declared schemas of the stored tables and the domain's enumerations."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
# Sums of money keep two places with ten more digits of headroom.
MONEY_SUM = T.DecimalType(28, 2)

# The twelve transaction types a payload may carry (case matters).
TRANSACTION_TYPES = [
    "Registration", "Renewal", "Auto Renewal", "Restoration Fee", "Transfer Fee",
    "Refund", "Adjustment", "Bank Payment", "CC Payment", "Access Fee", "CC Fees",
    "Registrant Change Fee",
]

# Types whose revenue is deferred and recognized month by month.
DEFERRED_TYPES = ["Registration", "Renewal", "Auto Renewal", "Transfer Fee"]

# Posting states of a stored transaction.
SYNC_STATUSES = ["pending", "processing", "posted", "failed", "dead"]

# Posting attempts before a transaction is dead; the first attempt counts.
MAX_ATTEMPTS = 3

# Column length limits of the transactions table, in characters.
TEXT_LIMITS = {
    "source_ref": 100, "registrar_id": 100, "registrar_name": 255,
    "transaction_type": 50, "domain_name": 255, "description": 500,
    "payment_method": 50, "package_name": 255,
}

# The thirteen payload fields, in payload order.
PAYLOAD_FIELDS = [
    "source_ref", "registrar_id", "registrar_name", "transaction_type", "domain_name",
    "description", "amount", "vat_amount", "amount_excl_vat", "payment_method",
    "top_up_date", "package_name", "registration_years",
]


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "boolean": T.BooleanType(), "date": T.DateType(), "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(), "decimal(18,2)": MONEY,
}


def _struct(spec: str) -> T.StructType:
    """A flat schema from ``"name type, name type"`` (no session needed)."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.split(" ")
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


TABLES: dict[str, T.StructType] = {
    "topup_requests": _struct(
        "request_seq bigint, received_at timestamp_ntz, client_ip string, is_batch boolean, "
        "body string"),
    "billing_txns": _struct(
        "id bigint, source_ref string, registrar_id string, registrar_name string, "
        "transaction_type string, description string, amount decimal(18,2), "
        "vat_amount decimal(18,2), amount_excl_vat decimal(18,2), payment_method string, "
        "top_up_date timestamp_ntz, domain_name string, package_name string, "
        "registration_years int, raw_payload string, sync_status string, retry_count int, "
        "ledger_ref string, posted_at timestamp_ntz, last_error string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"),
    "registrar_mappings": _struct(
        "id bigint, registrar_id string, registrar_name string, account_id int, "
        "account_name string, is_active boolean, created_at timestamp_ntz, "
        "updated_at timestamp_ntz"),
    "ledger_accounts": _struct("account_id int, account_name string, account_code string"),
    "revenue_schedules": _struct(
        "transaction_id bigint, registrar_id string, domain_name string, package_name string, "
        "transaction_type string, total_amount decimal(18,2), monthly_amount decimal(18,2), "
        "total_months int, recognition_month date, is_recognized boolean, "
        "recognized_at timestamp_ntz, created_at timestamp_ntz"),
    "audit_logs": _struct(
        "id bigint, event_type string, entity_type string, entity_id string, "
        "description string, metadata string, performed_by string, ip_address string, "
        "created_at timestamp_ntz"),
    "app_users": _struct(
        "id bigint, email string, full_name string, role string, is_active boolean, "
        "last_login timestamp_ntz, created_at timestamp_ntz"),
    "login_attempts": _struct(
        "attempt_id bigint, ts timestamp_ntz, email string, password_ok boolean, "
        "ip_address string"),
    "mapping_edits": _struct(
        "seq bigint, id bigint, registrar_id string, registrar_name string, account_id int, "
        "account_name string, is_active boolean, actor string, ip_address string, "
        "submitted_at timestamp_ntz"),
    "ledger_errors": _struct("id bigint, error string"),
    "ledger_documents": _struct(
        "document_id bigint, reference string, doc_date timestamp_ntz, total_incl decimal(18,2), "
        "total_tax decimal(18,2), total_excl decimal(18,2), created_at timestamp_ntz"),
    "recognition_runs": _struct("run_id bigint, run_at timestamp_ntz, trigger string"),
    "retry_requests": _struct("id bigint, requested_by string, requested_at timestamp_ntz"),
    "access_log": _struct(
        "ts timestamp, client string, route string, method string, status_code int"),
}

# Columns of a transaction as the feeds show it: every column but raw_payload.
TXN_COLUMNS = [f.name for f in TABLES["billing_txns"].fields]
FEED_COLUMNS = [c for c in TXN_COLUMNS if c != "raw_payload"]
SCHEDULE_COLUMNS = [f.name for f in TABLES["revenue_schedules"].fields]
AUDIT_COLUMNS = [f.name for f in TABLES["audit_logs"].fields]
MAPPING_COLUMNS = [f.name for f in TABLES["registrar_mappings"].fields]
