"""From raw sheet rows to typed payment rows.

A payment sheet is read from row 2.  Reading stops at the first row whose
doctor name is empty, or at the first row number missing from the sheet; that
row and every later one are dropped, per file.  Cells are kept untrimmed with
empty text as NULL; codes are padded and amounts parsed leniently.

The cutoff is found from short stretches of each file, of which only a bit mask
of the row numbers present is kept, rather than with a window over each file.
The rows themselves meet the cutoffs by file and block of rows, so a file
holding a large share of all rows never lands in a single task.  Only rows of
files uploaded more than once have copies to drop; the others stay where they
are read while the cutoffs are few enough to be sent to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feelink.functions.text import INTEGER_TEXT, blank_to_null, lenient_integer, pad_code, whole_total
from feelink.schemas import CELL_COLUMNS
from feelink.session import materialize

PAYMENT_SHEET = "支払明細"
START_ROW = 2
STRETCH_ROWS = 60  # row numbers that one mask of 64 bits holds without touching its sign
BLOCK_ROWS = 1024


def sheet_rows(fee_rows: DataFrame, sheet: str = PAYMENT_SHEET, start_row: int = START_ROW) -> DataFrame:
    """Distinct raw rows of the named sheet from ``start_row`` on.

    Files uploaded twice repeat their rows exactly (rows equal in file, sheet
    and row number are copies), so a hash ``distinct`` over the projected
    cells leaves one row per ``(source_file, sheet_row)``.  The sheet filter
    and the projection reach the Parquet scan.
    """
    # The report reads these rows twice; store them once.
    return materialize(_cells(fee_rows, sheet, start_row).distinct())


def _cells(fee_rows: DataFrame, sheet: str, start_row: int) -> DataFrame:
    """Raw rows of the named sheet from ``start_row`` on, copies included."""
    rows = fee_rows.filter((F.col("sheet_name") == F.lit(sheet)) & (F.col("sheet_row") >= F.lit(start_row)))
    return rows.select("source_file", "sheet_row", *CELL_COLUMNS)


def _is_blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def sheet_cutoffs(rows: DataFrame, start_row: int = START_ROW) -> DataFrame:
    """Per file, where reading stops and why.

    ``rows`` are sheet rows, copies included or not.  Returns ``source_file``,
    ``cutoff_row`` (NULL when every row is read), ``cause`` ('blank_name' or
    'missing_row'), ``blank_row``, ``missing_row``, ``last_row`` and
    ``repeated`` (whether any row number occurs more than once).
    """
    offset = F.col("sheet_row") - F.lit(start_row)
    # One row per stretch of a file, read three ways below; bit k of ``seen`` tells that its k-th row number is present.
    stretches = materialize(
        rows.select(
            "source_file",
            "sheet_row",
            F.call_function("div", offset, F.lit(STRETCH_ROWS)).alias("stretch"),
            F.call_function("shiftleft", F.lit(1).cast("bigint"), (offset % STRETCH_ROWS).cast("int")).alias("bit"),
            F.when(_is_blank("payee_name"), F.col("sheet_row")).alias("blank"),
        )
        .groupBy("source_file", "stretch")
        .agg(
            F.bit_or("bit").alias("seen"),
            F.count(F.lit(1)).alias("rows"),
            F.min("blank").alias("blank_row"),
            F.max("sheet_row").alias("last_row"),
        )
    )
    per_file = stretches.groupBy("source_file").agg(
        F.min("blank_row").alias("blank_row"),
        F.max("last_row").alias("last_row"),
        F.bool_or(F.col("rows") > F.bit_count("seen")).alias("repeated"),
    )
    # How many row numbers are present before the first missing one.
    leading = F.bit_count(F.col("seen").bitwiseAND(F.bitwise_not(F.col("seen") + 1)))
    # A stretch ends at a gap unless it is full and another one follows; the first one has to be there too.
    ends = stretches.select(
        "source_file",
        F.when(leading == STRETCH_ROWS, F.col("stretch") + 1).alias("stretch"),
        (F.col("stretch") * STRETCH_ROWS + leading + F.lit(start_row)).cast("bigint").alias("gap"),
    )
    at_start = per_file.select(
        "source_file", F.lit(0).cast("bigint").alias("stretch"), F.lit(start_row).cast("bigint").alias("gap")
    )
    gaps = (
        ends.unionByName(at_start)
        .join(stretches.select("source_file", "stretch"), ["source_file", "stretch"], "left_anti")
        .groupBy("source_file")
        .agg(F.min("gap").alias("first_gap"))
    )
    cut = per_file.join(gaps, "source_file", "left").select(
        "source_file",
        "blank_row",
        "last_row",
        "repeated",
        F.when(F.col("first_gap") <= F.col("last_row"), F.col("first_gap")).alias("missing_row"),
    )
    cutoff = F.least(F.col("blank_row"), F.col("missing_row"))
    return cut.select(
        "source_file",
        cutoff.alias("cutoff_row"),
        F.when(cutoff.isNull(), F.lit(None).cast("string"))
        .when(cutoff == F.col("blank_row"), F.lit("blank_name"))
        .otherwise(F.lit("missing_row"))
        .alias("cause"),
        "blank_row",
        "missing_row",
        "last_row",
        "repeated",
    )


def kept_rows(fee_rows: DataFrame, sheet: str = PAYMENT_SHEET, start_row: int = START_ROW) -> DataFrame:
    """Distinct raw sheet rows before each file's cutoff, cells still as text.

    Every row number before the cutoff is present, so the blocks to keep follow
    from the cutoffs alone.  They are stored, so that their size is known when
    the join with the rows is planned.
    """
    rows = _cells(fee_rows, sheet, start_row)

    def block(row):
        return F.call_function("div", row - F.lit(start_row), F.lit(BLOCK_ROWS))

    end = F.coalesce(F.col("cutoff_row"), F.col("last_row") + 1)
    blocks = materialize(
        sheet_cutoffs(rows, start_row)
        .select("source_file", "repeated", end.alias("end_row"))
        .filter(F.col("end_row") > start_row)
        .select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), block(F.col("end_row") - 1))).alias("block"))
    )
    kept = (
        rows.withColumn("block", block(F.col("sheet_row")))
        .join(blocks, ["source_file", "block"])
        .filter(F.col("sheet_row") < F.col("end_row"))
        .drop("end_row")
    )
    if not blocks.filter("repeated").isEmpty():
        kept = kept.filter("NOT repeated").unionByName(kept.filter("repeated").distinct())
    return kept.drop("block", "repeated")


def type_cells(raw: DataFrame, start_row: int = START_ROW) -> DataFrame:
    """Typed payment columns from raw cell text."""
    return raw.select(
        "source_file",
        F.col("sheet_row").cast("bigint").alias("sheet_row"),
        (F.col("sheet_row") - F.lit(start_row)).cast("bigint").alias("row_id"),
        pad_code("payee_code").alias("payee_code"),
        blank_to_null("payee_name").alias("payee_name"),
        blank_to_null("site_code").alias("site_code"),
        blank_to_null("site_name").alias("site_name"),
        blank_to_null("dept").alias("dept"),
        blank_to_null("title").alias("title"),
        blank_to_null("category").alias("category"),
        lenient_integer("amount", "bigint").alias("amount"),
        lenient_integer("reported_count", "int").alias("reported_count"),
    )


def clean_payments(fee_rows: DataFrame, sheet: str = PAYMENT_SHEET, start_row: int = START_ROW) -> DataFrame:
    """Typed payment rows: one per ``(source_file, sheet_row)`` before the cutoff."""
    return type_cells(kept_rows(fee_rows, sheet, start_row), start_row)


def dedupe_uploads(fee_rows: DataFrame) -> DataFrame:
    """One copy of each distinct raw row, comparing every column.

    NULL equals NULL, the empty string differs from NULL, and the extra cells
    compare as whole ordered lists.
    """
    return fee_rows.distinct()


def sheet_cutoff_report(fee_rows: DataFrame, sheet: str = PAYMENT_SHEET, start_row: int = START_ROW) -> DataFrame:
    """Per file: where reading stops, why, and how many rows are kept and dropped."""
    rows = sheet_rows(fee_rows, sheet, start_row)
    cut = sheet_cutoffs(rows, start_row)
    kept_flag = F.col("cutoff_row").isNull() | (F.col("sheet_row") < F.col("cutoff_row"))
    counts = (
        rows.select("source_file", "sheet_row")
        .join(cut.select("source_file", "cutoff_row"), "source_file")
        .groupBy("source_file")
        .agg(
            F.count_if(kept_flag).alias("rows_kept"),
            F.count_if(~kept_flag).alias("rows_dropped"),
        )
    )
    return cut.join(counts, "source_file").select(
        "source_file",
        "cutoff_row",
        "cause",
        F.col("rows_kept").cast("bigint").alias("rows_kept"),
        F.col("rows_dropped").cast("bigint").alias("rows_dropped"),
    )


def amount_parse_failures(fee_rows: DataFrame, sheet: str = PAYMENT_SHEET, start_row: int = START_ROW) -> DataFrame:
    """Kept rows whose non-blank amount or count text the lenient parse made 0."""
    kept = kept_rows(fee_rows, sheet, start_row)
    fields = F.array(
        F.struct(F.lit("amount").alias("field"), F.col("amount").alias("raw_text"), F.lit("bigint").alias("t")),
        F.struct(F.lit("reported_count").alias("field"), F.col("reported_count").alias("raw_text"), F.lit("int").alias("t")),
    )
    cells = kept.select("source_file", "sheet_row", F.inline(fields))
    digits = F.regexp_extract("raw_text", INTEGER_TEXT, 1)
    fits = F.when(
        F.col("field") == "amount", F.when(digits != "", digits).try_cast("bigint").isNotNull()
    ).otherwise(F.when(digits != "", digits).try_cast("int").isNotNull())
    failed = cells.filter(F.col("raw_text").isNotNull() & (F.col("raw_text") != "") & ~fits)
    return failed.select(
        "source_file",
        "sheet_row",
        "field",
        "raw_text",
        F.when(digits != "", F.lit("overflow")).otherwise(F.lit("not_integer")).alias("reason"),
    )


def payments_by_category(payments: DataFrame) -> DataFrame:
    """Rows, amount total and zero-amount rows per exact category text."""
    return payments.groupBy("category").agg(
        F.count(F.lit(1)).alias("payments"),
        whole_total("amount").alias("total_amount"),
        F.count_if(F.col("amount") == 0).cast("bigint").alias("zero_amount"),
    )


# Check SQL (DuckDB) for the clean payment rows.  It finds the cutoff by
# brute force: the first blank name, or the first row number in 2..last that
# the file lacks.
CLEAN_PAYMENTS_CTES = r"""
sheet AS (
  SELECT DISTINCT source_file, sheet_row, payee_code, payee_name, site_code, site_name, dept, title,
         category, amount, reported_count
  FROM fee_rows WHERE sheet_name = '支払明細' AND sheet_row >= 2
),
sheet_files AS (
  SELECT source_file, max(sheet_row) AS last_row,
         min(CASE WHEN payee_name IS NULL OR payee_name = '' THEN sheet_row END) AS blank_row
  FROM sheet GROUP BY source_file
),
sheet_gaps AS (
  SELECT f.source_file, min(r.n) AS missing_row
  FROM sheet_files f, range(2, f.last_row + 1) r(n)
  WHERE NOT EXISTS (SELECT 1 FROM sheet s WHERE s.source_file = f.source_file AND s.sheet_row = r.n)
  GROUP BY f.source_file
),
sheet_cut AS (
  SELECT f.source_file, f.blank_row, g.missing_row,
         CASE WHEN f.blank_row IS NULL THEN g.missing_row
              WHEN g.missing_row IS NULL THEN f.blank_row
              ELSE least(f.blank_row, g.missing_row) END AS cutoff_row
  FROM sheet_files f LEFT JOIN sheet_gaps g USING (source_file)
),
kept AS (
  SELECT s.* FROM sheet s JOIN sheet_cut c USING (source_file)
  WHERE c.cutoff_row IS NULL OR s.sheet_row < c.cutoff_row
),
payments AS (
  SELECT source_file, sheet_row, sheet_row - 2 AS row_id,
         nullif(CASE WHEN length(nullif(payee_code, '')) < 6 THEN lpad(payee_code, 6, '0')
                     ELSE nullif(payee_code, '') END, '000000') AS payee_code,
         nullif(payee_name, '') AS payee_name, nullif(site_code, '') AS site_code,
         nullif(site_name, '') AS site_name, nullif(dept, '') AS dept, nullif(title, '') AS title,
         nullif(category, '') AS category,
         coalesce(TRY_CAST(nullif(regexp_extract(amount, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT), 0) AS amount,
         coalesce(TRY_CAST(nullif(regexp_extract(reported_count, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER), 0)
           AS reported_count
  FROM kept
)"""

CLEAN_PAYMENTS_SQL = "WITH" + CLEAN_PAYMENTS_CTES + "\nSELECT * FROM payments"

SHEET_CUTOFF_REPORT_SQL = (
    "WITH"
    + CLEAN_PAYMENTS_CTES
    + r"""
SELECT c.source_file, c.cutoff_row,
       CASE WHEN c.cutoff_row IS NULL THEN NULL WHEN c.cutoff_row = c.blank_row THEN 'blank_name'
            ELSE 'missing_row' END AS cause,
       count(*) FILTER (WHERE c.cutoff_row IS NULL OR s.sheet_row < c.cutoff_row) AS rows_kept,
       count(*) FILTER (WHERE s.sheet_row >= c.cutoff_row) AS rows_dropped
FROM sheet_cut c JOIN sheet s USING (source_file)
GROUP BY ALL"""
)

AMOUNT_PARSE_FAILURES_SQL = (
    "WITH"
    + CLEAN_PAYMENTS_CTES
    + r""",
cells AS (
  SELECT source_file, sheet_row, 'amount' AS field, amount AS raw_text,
         regexp_extract(amount, '^\s*([+-]?[0-9]+)\s*$', 1) AS digits,
         TRY_CAST(nullif(regexp_extract(amount, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NOT NULL AS fits
  FROM kept
  UNION ALL
  SELECT source_file, sheet_row, 'reported_count', reported_count,
         regexp_extract(reported_count, '^\s*([+-]?[0-9]+)\s*$', 1),
         TRY_CAST(nullif(regexp_extract(reported_count, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) IS NOT NULL
  FROM kept
)
SELECT source_file, sheet_row, field, raw_text,
       CASE WHEN digits <> '' THEN 'overflow' ELSE 'not_integer' END AS reason
FROM cells WHERE raw_text IS NOT NULL AND raw_text <> '' AND NOT fits"""
)

PAYMENTS_BY_CATEGORY_SQL = (
    "WITH"
    + CLEAN_PAYMENTS_CTES
    + """
SELECT category, count(*) AS payments, CAST(sum(amount) AS BIGINT) AS total_amount,
       count(*) FILTER (WHERE amount = 0) AS zero_amount
FROM payments GROUP BY category"""
)

DEDUPE_UPLOADS_SQL = "SELECT DISTINCT * FROM fee_rows"
