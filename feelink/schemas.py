"""Declared schemas of the input tables and of the tables the jobs store."""

from __future__ import annotations

from pyspark.sql import types as T


_SIMPLE = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
    "BINARY": T.BinaryType(),
    "DATE": T.DateType(),
    "DOUBLE": T.DoubleType(),
}


def _split_top(text: str, sep: str) -> list[str]:
    parts, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == sep and depth == 0:
            parts.append(text[start:i].strip())
            start = i + 1
    parts.append(text[start:].strip())
    return [p for p in parts if p]


def _type(text: str) -> T.DataType:
    text = text.strip()
    upper = text.upper()
    if upper.startswith("ARRAY<"):
        return T.ArrayType(_type(text[6:-1]))
    if upper.startswith("STRUCT<"):
        fields = []
        for part in _split_top(text[7:-1], ","):
            name, kind = part.split(":", 1)
            fields.append(T.StructField(name.strip(), _type(kind)))
        return T.StructType(fields)
    return _SIMPLE[upper]


def ddl(spec: str) -> T.StructType:
    """Parse ``name TYPE, ...`` into a StructType without a running session."""
    fields = []
    for part in _split_top(spec, ","):
        name, kind = part.split(None, 1)
        fields.append(T.StructField(name, _type(kind)))
    return T.StructType(fields)


CELL_COLUMNS = [
    "payee_code",
    "payee_name",
    "site_code",
    "site_name",
    "dept",
    "title",
    "category",
    "amount",
    "reported_count",
]

FEE_ROWS = ddl(
    "source_file STRING, sheet_name STRING, sheet_row BIGINT, payee_code STRING, payee_name STRING, "
    "site_code STRING, site_name STRING, dept STRING, title STRING, category STRING, amount STRING, "
    "reported_count STRING, extra_cells ARRAY<STRING>, file_modified TIMESTAMP"
)

DOCTORS = ddl("contact_id STRING, payee_code STRING, name STRING, name_kana STRING, deleted_ymd INT")

FACILITIES = ddl(
    "account_id BIGINT, code_hi STRING, code_lo STRING, name STRING, name_alt STRING, "
    "name_kana STRING, deleted_ymd INT"
)

FACILITY_POSITIONS = ddl("yearmon STRING, site_code STRING, area_code STRING, position_code STRING")

POSITION_STAFF = ddl(
    "yearmon STRING, area_code STRING, position_code STRING, rep_name STRING, area_name STRING, "
    "branch_name STRING, district_name STRING"
)

FACILITY_UPDATES = ddl(
    "update_id BIGINT, account_id BIGINT, action STRING, code_hi STRING, code_lo STRING, name STRING, "
    "name_alt STRING, name_kana STRING, deleted_ymd INT, sent_at TIMESTAMP, received_at TIMESTAMP"
)

WORKBOOKS = ddl("path STRING, modified TIMESTAMP, content BINARY")

MESSAGE_TEMPLATES = ddl("template_id STRING, kind STRING, text STRING")

INPUT_TABLES: dict[str, T.StructType] = {
    "fee_rows": FEE_ROWS,
    "doctors": DOCTORS,
    "facilities": FACILITIES,
    "facility_positions": FACILITY_POSITIONS,
    "position_staff": POSITION_STAFF,
    "facility_updates": FACILITY_UPDATES,
    "workbooks": WORKBOOKS,
    "message_templates": MESSAGE_TEMPLATES,
}

# Raw sheet cells: position and text of the first nine columns of a sheet.
RAW_SHEET = ddl(
    "source_file STRING, sheet_row BIGINT, payee_code STRING, payee_name STRING, site_code STRING, "
    "site_name STRING, dept STRING, title STRING, category STRING, amount STRING, reported_count STRING"
)

PAYMENTS = ddl(
    "source_file STRING, sheet_row BIGINT, row_id BIGINT, payee_code STRING, payee_name STRING, "
    "site_code STRING, site_name STRING, dept STRING, title STRING, category STRING, amount BIGINT, "
    "reported_count INT"
)

MASTER_FIELDS = ddl(
    "m_contact_id STRING, m_payee_code STRING, m_payee_name STRING, m_payee_kana STRING, "
    "m_account_id BIGINT, m_site_code STRING, m_site_name STRING, m_site_name_alt STRING, "
    "m_site_kana STRING"
)

PAYMENT_FIELDS = [
    "source_file",
    "row_id",
    "payee_code",
    "payee_name",
    "site_code",
    "site_name",
    "dept",
    "title",
    "category",
    "amount",
    "reported_count",
]
PAYEE_FIELDS = ["m_contact_id", "m_payee_code", "m_payee_name", "m_payee_kana"]
SITE_FIELDS = ["m_account_id", "m_site_code", "m_site_name", "m_site_name_alt", "m_site_kana"]
LINKED_COLUMNS = PAYMENT_FIELDS + PAYEE_FIELDS + SITE_FIELDS

SUMMARY_COLUMNS = [
    "payee_code",
    "payee_name",
    "payee_kana",
    "site_code",
    "site_name",
    "site_kana",
    "dept",
    "category",
    "payment_count",
    "total_amount",
    "site_count",
]

# The eight columns a recipient's workbook shows, in sheet order.
REPORT_COLUMNS = [
    "payee_name",
    "payee_kana",
    "site_name",
    "site_kana",
    "dept",
    "category",
    "payment_count",
    "total_amount",
]
ROUTING_COLUMNS = ["area_code", "position_code", "rep_name", "area_name", "branch_name", "district_name"]

FACILITY_COLUMNS = [f.name for f in FACILITIES.fields]
