"""A small hand-built case covering every linking and routing rule.

All names, codes and amounts are made up for the tests.
"""

from __future__ import annotations

from feelink.schemas import DOCTORS, FACILITIES, FACILITY_POSITIONS, FEE_ROWS, POSITION_STAFF

SHEET = "支払明細"
IDEO = "　"  # ideographic space U+3000

DOCTOR_ROWS = [
    ("C1", "000001", "山田 太郎", "ヤマダ タロウ", 0),
    ("C2", "000002", "佐藤 花子", "サトウ ハナコ", None),
    ("C3", "000003", "鈴木 一郎", "スズキ イチロウ", 0),
    ("C4", "000004", "鈴木 一郎", "スズキ イチロウ", 0),
    ("C5", "000005", "高橋 次郎", "タカハシ ジロウ", 20120331),
]

FACILITY_ROWS = [
    (101, "13", "00001", "North General Hospital", None, "ノース", 0),
    (102, "13", "00002", "South General Hospital", None, "サウス", None),
    (103, "27", "00003", "Harbor Clinic", None, "ハーバー", 0),
    (104, "27", "00004", "Old Harbor Clinic", None, "オールド", 20110101),
]

POSITION_ROWS = [
    ("201305", "1300001", "A1", "P1"),
    ("201305", "1300002", "A1", "P2"),
    ("201305", "2700003", "A1", "P3"),
    ("201306", "1300001", "A1", "P9"),
]

STAFF_ROWS = [
    ("201305", "A1", "P1", "Rep One", "Area One", "East", "D1"),
    ("201305", "A1", "P2", "Rep Two", "Area One", "East", "D1"),
    ("201305", "A1", "P3", "Rep Three", "Area One", "West", "D2"),
    ("201307", "A1", "P1", "Rep Four", "Area One", "East", "D1"),
]

# sheet_row, payee_code, payee_name, site_code, site_name, dept, category, amount
PAYMENT_CELLS = [
    (2, "1", "山田 太郎", "1300001", "North", "Cardiology", "Lecture", "10000"),
    (3, "1", "山田 太郎", "", "South General", "Surgery", "Lecture", "20000"),
    (4, "", "佐藤" + IDEO + "花子", "2700003", "Harbor", "Pediatrics", "Lecture", "5000"),
    (5, "0", "佐藤花子", "1300001", "General", "Pediatrics", "Writing", "7000"),
    (6, "3", "鈴木 一郎", "1300001", "North", "Oncology", "Lecture", "1000"),
    (7, "4", "鈴木 一郎", "1300001", "North", "Urology", "Lecture", "1500.5"),
    (8, "", "鈴木一郎", "1300002", "South", "ENT", "Lecture", "300"),
    (9, "5", "高橋 次郎", "", "Nowhere", "ENT", "Lecture", "400"),
    (10, "2", "佐藤 花子", "2700003", "Harbor", "Radiology", "", "900"),
    (11, "1", "", "1300001", "North", "ENT", "Lecture", "1"),
    (12, "1", "山田 太郎", "1300001", "North", "ENT", "Lecture", "99999"),
]

AS_OF = "201307"


def fee_rows(spark, source_file: str = "hand.xlsx"):
    rows = [
        (source_file, SHEET, r, code, name, scode, sname, dept, "Title", cat, amount, "1", [], None)
        for (r, code, name, scode, sname, dept, cat, amount) in PAYMENT_CELLS
    ]
    return spark.createDataFrame(rows, FEE_ROWS)


def tables(spark):
    return {
        "fee_rows": fee_rows(spark),
        "doctors": spark.createDataFrame(DOCTOR_ROWS, DOCTORS),
        "facilities": spark.createDataFrame(FACILITY_ROWS, FACILITIES),
        "facility_positions": spark.createDataFrame(POSITION_ROWS, FACILITY_POSITIONS),
        "position_staff": spark.createDataFrame(STAFF_ROWS, POSITION_STAFF),
    }
