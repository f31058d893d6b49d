"""Payment summaries per category and doctor, and views of them.

Counts and totals are grouped per category and doctor *display name* (the
master's name, else the sheet's), so namesakes share one total and every
facility row repeats it.
``payment_summary_by_code`` adds the doctor code to the group.

Totals are grouped aggregates joined back to the distinct report rows rather
than window functions, so a doctor with a large share of all payments is
pre-aggregated on every map task instead of sorted in one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feelink.functions.text import whole_total
from feelink.operators import cleaning, linking
from feelink.operators.paging import rows_between
from feelink.schemas import SUMMARY_COLUMNS
from feelink.session import materialize


# What tells summary rows apart, before any totals.
GROUP_COLUMNS = [
    "m_payee_code", "display_name", "m_payee_kana", "m_site_code", "m_site_name", "m_site_kana", "category"
]
PARTIAL_TOTALS = T.StructType(
    [T.StructField(name, T.StringType()) for name in GROUP_COLUMNS]
    + [
        T.StructField("payments", T.LongType()),
        T.StructField("amount", T.DecimalType(38, 0)),
        T.StructField("dept", T.StringType()),
    ]
)


def partial_totals(linked: DataFrame) -> DataFrame:
    """Payments, amount and greatest department per doctor, facility and category, for rows with a master facility code.

    Partial totals of different payments merge into those of all of them, see ``merged_totals``.  Linked rows may each stand
    for several ``payments``, see ``linking.payment_groups``.
    """
    reported = linked.filter(F.col("m_site_code").isNotNull()).withColumn(
        "display_name", F.coalesce("m_payee_name", "payee_name")
    )
    payments = F.sum("payments") if "payments" in linked.columns else F.count(F.lit(1))
    return reported.groupBy(*GROUP_COLUMNS).agg(
        payments.alias("payments"), F.sum(F.col("amount").cast("decimal(38,0)")).alias("amount"), F.max("dept").alias("dept")
    )


def merged_totals(*parts: DataFrame) -> DataFrame:
    """One set of partial totals from several."""
    return reduce(DataFrame.unionByName, parts).groupBy(*GROUP_COLUMNS).agg(
        F.sum("payments").alias("payments"), F.sum("amount").cast("decimal(38,0)").alias("amount"), F.max("dept").alias("dept")
    )


def summary_of_totals(partial: DataFrame, by_code: bool = False) -> DataFrame:
    """The payment summary that partial totals add up to; ``partial`` is read three times."""
    group = ["category", "display_name"] + (["m_payee_code"] if by_code else [])
    totals = partial.groupBy(*group).agg(
        F.sum("payments").alias("payment_count"),
        whole_total("amount").alias("total_amount"),
        F.count_distinct("m_site_code").alias("site_count"),
    )
    depts = (
        partial.filter(F.col("m_payee_code").isNotNull()).groupBy("m_payee_code", "m_site_code").agg(F.max("dept").alias("dept"))
    )
    rows = partial.select(*GROUP_COLUMNS)
    on_group = [rows[c].eqNullSafe(totals[c]) for c in group]
    with_totals = rows.join(totals, on_group).select(rows["*"], "payment_count", "total_amount", "site_count")
    out = with_totals.join(depts, ["m_payee_code", "m_site_code"], "left")
    return out.select(
        F.col("m_payee_code").alias("payee_code"),
        F.col("display_name").alias("payee_name"),
        F.col("m_payee_kana").alias("payee_kana"),
        F.col("m_site_code").alias("site_code"),
        F.col("m_site_name").alias("site_name"),
        F.col("m_site_kana").alias("site_kana"),
        "dept",
        "category",
        F.col("payment_count").cast("bigint"),
        F.col("total_amount").cast("bigint"),
        F.when(F.col("category").isNotNull(), F.col("site_count")).cast("bigint").alias("site_count"),
    )


def payment_summary(linked: DataFrame, by_code: bool = False) -> DataFrame:
    """One row per distinct doctor, facility and category with its figures.

    Rows without a master facility code are not reported.  ``payment_count``
    counts linked rows (repeats from linking count each time), ``total_amount``
    sums amounts, ``site_count`` counts distinct facilities and is NULL for
    a NULL category.  ``dept`` is the greatest department among linked rows of
    the same doctor code and facility code, any category.  The linked rows are
    read once; only their partial totals are stored.
    """
    return summary_of_totals(materialize(partial_totals(linked)), by_code)


# Report order of summary rows: category, doctor code, then every other
# column in column order; ascending, binary, NULL last.  It is a total order.
SUMMARY_ORDER = ["category", "payee_code"] + [c for c in SUMMARY_COLUMNS if c not in ("category", "payee_code")]


def paginate(summary: DataFrame, page: int = 3, items_per_page: int = 50) -> DataFrame:
    """One 1-based page of the summary in report order, with page totals."""
    if page < 1 or items_per_page < 1:
        raise ValueError("page and items_per_page start at 1")
    # The item count is one number; it is taken to the driver and inlined.
    total_items = summary.count()
    rows = rows_between(summary, SUMMARY_ORDER, (page - 1) * items_per_page + 1, page * items_per_page, total_items)
    return rows.select(
        "pos",
        *SUMMARY_COLUMNS,
        F.lit(total_items).cast("bigint").alias("total_items"),
        F.lit(-(-total_items // items_per_page)).cast("bigint").alias("total_pages"),
    )


def nested_join(doctors: DataFrame, linked: DataFrame) -> DataFrame:
    """One row per active doctor with their linked payments as an ordered list.

    A payment repeated by linking appears once.  Doctors without payments
    have an empty list.
    """
    active = doctors.filter(F.col("deleted_ymd").isNull() | (F.col("deleted_ymd") == 0))
    payments = (
        linked.filter(F.col("m_contact_id").isNotNull())
        .select(F.col("m_contact_id").alias("contact_id"), "source_file", "row_id", "category", "amount")
        .distinct()
        .groupBy("contact_id")
        .agg(F.sort_array(F.collect_list(F.struct("source_file", "row_id", "category", "amount"))).alias("payments"))
    )
    empty = F.array().cast("array<struct<source_file:string,row_id:bigint,category:string,amount:bigint>>")
    return active.join(payments, "contact_id", "left").select(
        "contact_id", "payee_code", "name", F.coalesce(F.col("payments"), empty).alias("payments")
    )


def _summary_sql(by_code: bool) -> str:
    group = "category, n, m_payee_code" if by_code else "category, n"
    code_join = " AND t.m_payee_code IS NOT DISTINCT FROM r.m_payee_code" if by_code else ""
    return (
        "WITH"
        + cleaning.CLEAN_PAYMENTS_CTES
        + linking.LINKED_CTES
        + f""",
reported AS (SELECT *, coalesce(m_payee_name, payee_name) AS n FROM linked WHERE m_site_code IS NOT NULL),
totals AS (
  SELECT {group}, count(*) AS payment_count, CAST(sum(amount) AS BIGINT) AS total_amount,
         count(DISTINCT m_site_code) AS site_count
  FROM reported GROUP BY {group}
),
depts AS (
  SELECT m_payee_code, m_site_code, max(dept) AS dept FROM linked
  WHERE m_payee_code IS NOT NULL AND m_site_code IS NOT NULL GROUP BY m_payee_code, m_site_code
),
summary AS (
  SELECT DISTINCT r.m_payee_code AS payee_code, r.n AS payee_name, r.m_payee_kana AS payee_kana,
         r.m_site_code AS site_code, r.m_site_name AS site_name, r.m_site_kana AS site_kana, d.dept, r.category,
         t.payment_count, t.total_amount, CASE WHEN r.category IS NULL THEN NULL ELSE t.site_count END AS site_count
  FROM reported r
  JOIN totals t ON t.category IS NOT DISTINCT FROM r.category AND t.n = r.n{code_join}
  LEFT JOIN depts d ON d.m_payee_code = r.m_payee_code AND d.m_site_code = r.m_site_code
)"""
    )


# Check SQL (DuckDB): the summary keyed by category and display name, and
# by code as well.  ``SUMMARY_CTES`` ends with the ``summary`` view.
SUMMARY_CTES = _summary_sql(False)
PAYMENT_SUMMARY_SQL = SUMMARY_CTES + "\nSELECT * FROM summary"
PAYMENT_SUMMARY_BY_CODE_SQL = _summary_sql(True) + "\nSELECT * FROM summary"

PAGINATE_SQL = (
    SUMMARY_CTES
    + """,
ordered AS (
  SELECT row_number() OVER (ORDER BY category ASC NULLS LAST, payee_code ASC NULLS LAST, payee_name ASC NULLS LAST,
         payee_kana ASC NULLS LAST, site_code ASC NULLS LAST, site_name ASC NULLS LAST, site_kana ASC NULLS LAST,
         dept ASC NULLS LAST, payment_count ASC NULLS LAST, total_amount ASC NULLS LAST, site_count ASC NULLS LAST)
         AS pos, *
  FROM summary
)
SELECT pos, payee_code, payee_name, payee_kana, site_code, site_name, site_kana, dept, category, payment_count,
       total_amount, site_count, (SELECT count(*) FROM summary) AS total_items,
       CAST(ceil((SELECT count(*) FROM summary) / 50.0) AS BIGINT) AS total_pages
FROM ordered WHERE pos BETWEEN 101 AND 150"""
)

NESTED_JOIN_SQL = (
    "WITH"
    + cleaning.CLEAN_PAYMENTS_CTES
    + linking.LINKED_CTES
    + """,
per_doctor AS (
  SELECT m_contact_id AS contact_id,
         list({'source_file': source_file, 'row_id': row_id, 'category': category, 'amount': amount}
              ORDER BY source_file, row_id) AS payments
  FROM (SELECT DISTINCT m_contact_id, source_file, row_id, category, amount FROM linked WHERE m_contact_id IS NOT NULL)
  GROUP BY m_contact_id
)
SELECT d.contact_id, d.payee_code, d.name, coalesce(p.payments, []) AS payments
FROM doctors d LEFT JOIN per_doctor p USING (contact_id)
WHERE d.deleted_ymd IS NULL OR d.deleted_ymd = 0"""
)
