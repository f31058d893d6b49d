"""Routing summary rows to their recipients through monthly snapshots.

Doctors paid at one facility go to the district of every position covering
that facility; doctors paid at several go to every sales representative
covering each facility.  Both snapshots (facility to position, position to
staff) are read for one month: the newest month, not after ``as_of``, that
both hold.  The month is a single value, so it is brought to the driver and
used as a literal filter, which prunes snapshot partitions at the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feelink.functions.text import bundle_file_name, previous_month
from feelink.operators.linking import coded_facilities
from feelink.operators.ordering import asc_last, ordered_positions
from feelink.operators.summary import SUMMARY_CTES
from feelink.schemas import REPORT_COLUMNS, ROUTING_COLUMNS

DEFAULT_AS_OF = "202412"
MAX_SHEET_ROWS = 1_048_576
MONTH_TEXT = "^[0-9]{4}(0[1-9]|1[0-2])$"

REPORT_OUTPUT = ["report_pos", "payee_code", "site_code"] + REPORT_COLUMNS + ROUTING_COLUMNS
# Report order: doctor code, facility code, area, position, category, then
# the remaining columns; ascending, binary, NULL last.
REPORT_ORDER = ["payee_code", "site_code", "area_code", "position_code", "category"] + [
    c for c in REPORT_COLUMNS + ROUTING_COLUMNS if c not in ("category", "area_code", "position_code")
]


class NoSharedMonth(RuntimeError):
    """No month up to ``as_of`` is held by both snapshots."""


def latest_common_snapshot(positions: DataFrame, staff: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row: the newest month <= ``as_of`` held by both snapshots.

    Evaluating the result fails when no month qualifies.
    """
    shared = (
        positions.select("yearmon")
        .filter(F.col("yearmon") <= F.lit(as_of))
        .distinct()
        .join(staff.select("yearmon").filter(F.col("yearmon") <= F.lit(as_of)).distinct(), "yearmon", "left_semi")
    )
    latest = shared.agg(F.max("yearmon").alias("yearmon"))
    message = F.lit(f"no snapshot month up to {as_of} is held by both snapshots")
    return latest.select(
        F.when(F.col("yearmon").isNull(), F.raise_error(message)).otherwise(F.col("yearmon")).cast("string").alias("yearmon")
    )


def chosen_month(positions: DataFrame, staff: DataFrame, as_of: str = DEFAULT_AS_OF) -> str:
    """The routing month as a value; raises ``NoSharedMonth`` when there is none."""
    try:
        row = latest_common_snapshot(positions, staff, as_of).first()
    except Exception as exc:  # the raise_error above surfaces as a Spark error
        if "no snapshot month" in str(exc):
            raise NoSharedMonth(f"no snapshot month up to {as_of} is held by both snapshots") from exc
        raise
    return row["yearmon"]


def month_snapshots(positions: DataFrame, staff: DataFrame, month: str) -> tuple[DataFrame, DataFrame]:
    """The month's facility territories (distinct) and staff rows (as they are)."""
    territory = (
        positions.filter(F.col("yearmon") == F.lit(month))
        .select("site_code", "area_code", "position_code")
        .distinct()
    )
    people = staff.filter(F.col("yearmon") == F.lit(month)).select(*ROUTING_COLUMNS)
    return territory, people


def route_report(summary: DataFrame, positions: DataFrame, staff: DataFrame, month: str, route: str) -> DataFrame:
    """Summary rows of one route joined to their recipients, in report order.

    ``route`` is 'district' (one facility) or 'rep' (several).  Each row meets
    every distinct territory row of its facility and then every staff row of
    that position, without deduplication.  Unrouted rows vanish.
    """
    if route == "district":
        rows = summary.filter(F.col("site_count") == 1)
    elif route == "rep":
        rows = summary.filter(F.col("site_count") > 1)
    else:
        raise ValueError(f"unknown route {route!r}")
    territory, people = month_snapshots(positions, staff, month)
    routed = rows.join(territory, "site_code").join(people, ["area_code", "position_code"])
    positioned = ordered_positions(routed, asc_last(*REPORT_ORDER), "report_pos")
    return positioned.select(*REPORT_OUTPUT)


def district_report(summary: DataFrame, positions: DataFrame, staff: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return route_report(summary, positions, staff, chosen_month(positions, staff, as_of), "district")


def rep_report(summary: DataFrame, positions: DataFrame, staff: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return route_report(summary, positions, staff, chosen_month(positions, staff, as_of), "rep")


BUNDLE_KEYS = {
    "district": ["area_code", "branch_name", "district_name"],
    "rep": ["area_code", "position_code"],
}
FILE_NAME_PARTS = {
    "district": ["area_name", "branch_name", "district_name"],
    "rep": ["area_name", "branch_name", "district_name", "rep_name"],
}


def bundles(report: DataFrame, route: str) -> DataFrame:
    """One row per recipient bundle: its rows in report order and its file name.

    A bundle becomes one worksheet, so its size is bounded by the sheet's row
    limit; the workbook sink enforces that bound before writing.
    """
    keys = BUNDLE_KEYS[route]
    parts = FILE_NAME_PARTS[route]
    row = F.struct("report_pos", *REPORT_COLUMNS)
    grouped = report.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sort_array(F.collect_list(row)).alias("_rows"),
        F.min_by(F.struct(*parts), F.col("report_pos")).alias("_first"),
    )
    return grouped.select(
        *keys,
        bundle_file_name(*[F.col("_first." + p) for p in parts]).alias("file_name"),
        F.col("row_count").cast("bigint"),
        F.transform("_rows", lambda r: F.struct(*[r[c].alias(c) for c in REPORT_COLUMNS])).alias("rows"),
    )


def bundle_heads(report: DataFrame, route: str) -> DataFrame:
    """Bundle keys, file names and row counts, without the rows themselves."""
    keys = BUNDLE_KEYS[route]
    parts = FILE_NAME_PARTS[route]
    grouped = report.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min_by(F.struct(*parts), F.col("report_pos")).alias("_first"),
    )
    return grouped.select(
        *keys,
        bundle_file_name(*[F.col("_first." + p) for p in parts]).alias("file_name"),
        F.col("row_count").cast("bigint"),
    )


def bundle_name_collisions(district_heads: DataFrame, rep_heads: DataFrame) -> DataFrame:
    """File names that two or more bundles would write."""
    names = district_heads.select("file_name", F.lit("district").alias("route")).unionByName(
        rep_heads.select("file_name", F.lit("rep").alias("route"))
    )
    return (
        names.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("bundles"), F.sort_array(F.collect_set("route")).alias("routes"))
        .filter(F.col("bundles") >= 2)
        .select("file_name", F.col("bundles").cast("bigint"), "routes")
    )


SUMMARY_KEY = ["payee_code", "payee_name", "payee_kana", "site_code", "site_name", "site_kana", "category"]


def summary_route_flags(summary: DataFrame, positions: DataFrame, staff: DataFrame, month: str) -> DataFrame:
    """For each summary row: its route and whether the month's snapshots cover it."""
    territory, people = month_snapshots(positions, staff, month)
    covered = territory.select("site_code").distinct().withColumn("has_territory", F.lit(True))
    staffed = (
        territory.join(people.select("area_code", "position_code").distinct(), ["area_code", "position_code"], "left_semi")
        .select("site_code")
        .distinct()
        .withColumn("has_staff", F.lit(True))
    )
    route = (
        F.when(F.col("site_count") == 1, F.lit("district"))
        .when(F.col("site_count") > 1, F.lit("rep"))
        .otherwise(F.lit(None).cast("string"))
    )
    flagged = summary.join(covered, "site_code", "left").join(staffed, "site_code", "left")
    has_staff = F.coalesce(F.col("has_staff"), F.lit(False))
    return flagged.select(
        *SUMMARY_KEY,
        route.alias("route"),
        F.coalesce(F.col("has_territory"), F.lit(False)).alias("has_territory"),
        has_staff.alias("has_staff"),
        (route.isNotNull() & has_staff).alias("routed"),
    )


def territory_handovers(positions: DataFrame, staff: DataFrame) -> DataFrame:
    """Facilities and areas whose set of sales representatives differs from the previous month's.

    Months that either snapshot lacks are not compared, nor are values of ``yearmon`` that are no ``yyyyMM`` month.
    """
    month = F.col("yearmon").rlike(MONTH_TEXT)
    shared = positions.select("yearmon").where(month).distinct().join(staff, "yearmon", "left_semi")
    compared = shared.select("yearmon", previous_month("yearmon").alias("previous_yearmon")).join(
        shared.select(F.col("yearmon").alias("previous_yearmon")), "previous_yearmon"
    )
    # Each snapshot month counts as the later one of a comparison, the earlier one of another, or both.
    side_of = F.create_map("yearmon", F.lit("after"), "previous_yearmon", F.lit("before"))
    sides = compared.select("*", F.explode(side_of).alias("snapshot", "side"))
    people = staff.select("yearmon", "area_code", "position_code", "rep_name").distinct()
    reps = (
        positions.select("yearmon", "site_code", "area_code", "position_code")
        .distinct()
        .join(people, ["yearmon", "area_code", "position_code"], "left")
        .withColumnRenamed("yearmon", "snapshot")
        .join(sides, "snapshot")
    )

    def on_side(side: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("rep_name")))).alias(f"reps_{side}")

    return (
        reps.groupBy("yearmon", "site_code", "area_code", "previous_yearmon")
        .agg(on_side("before"), on_side("after"))
        .where("reps_before != reps_after")
    )


def territory_coverage(facilities: DataFrame, positions: DataFrame, staff: DataFrame) -> DataFrame:
    """Per snapshot month and area: facilities covered, unknown facilities,
    positions, and positions without a staff row that month."""
    known = coded_facilities(facilities).select("site_code").distinct().withColumn("known", F.lit(True))
    staff_keys = staff.select("yearmon", "area_code", "position_code").distinct().withColumn("staffed", F.lit(True))
    rows = (
        positions.select("yearmon", "area_code", "site_code", "position_code")
        .join(known, "site_code", "left")
        .join(staff_keys, ["yearmon", "area_code", "position_code"], "left")
    )
    return rows.groupBy("yearmon", "area_code").agg(
        F.count_distinct("site_code").cast("bigint").alias("sites"),
        F.count_distinct(F.when(F.col("known").isNull(), F.col("site_code"))).cast("bigint").alias("unknown_sites"),
        F.count_distinct("position_code").cast("bigint").alias("positions"),
        F.count_distinct(F.when(F.col("staffed").isNull(), F.col("position_code"))).cast("bigint").alias("unstaffed"),
    )


# Check SQL (DuckDB) for routing, continuing the summary CTEs, with
# as_of = '202412'.
MONTH_CTE = """,
month AS (
  SELECT max(yearmon) AS yearmon FROM (SELECT DISTINCT yearmon FROM facility_positions) p
  WHERE yearmon <= '202412' AND yearmon IN (SELECT yearmon FROM position_staff)
)"""

LATEST_COMMON_SNAPSHOT_SQL = "WITH" + MONTH_CTE.lstrip(",") + "\nSELECT yearmon FROM month"


def _report_sql(condition: str) -> str:
    return (
        SUMMARY_CTES
        + MONTH_CTE
        + f""",
terr AS (
  SELECT DISTINCT site_code, area_code, position_code FROM facility_positions
  WHERE yearmon = (SELECT yearmon FROM month)
),
routed AS (
  SELECT s.payee_code, s.site_code, s.payee_name, s.payee_kana, s.site_name, s.site_kana, s.dept, s.category,
         s.payment_count, s.total_amount, t.area_code, t.position_code, p.rep_name, p.area_name, p.branch_name,
         p.district_name
  FROM summary s
  JOIN terr t ON t.site_code = s.site_code
  JOIN position_staff p ON p.yearmon = (SELECT yearmon FROM month) AND p.area_code = t.area_code
       AND p.position_code = t.position_code
  WHERE s.site_count {condition}
),
report AS (
  SELECT row_number() OVER (ORDER BY payee_code ASC NULLS LAST, site_code ASC NULLS LAST, area_code ASC NULLS LAST,
         position_code ASC NULLS LAST, category ASC NULLS LAST, payee_name ASC NULLS LAST, payee_kana ASC NULLS LAST,
         site_name ASC NULLS LAST, site_kana ASC NULLS LAST, dept ASC NULLS LAST, payment_count ASC NULLS LAST,
         total_amount ASC NULLS LAST, rep_name ASC NULLS LAST, area_name ASC NULLS LAST, branch_name ASC NULLS LAST,
         district_name ASC NULLS LAST) AS report_pos, *
  FROM routed
)"""
    )


DISTRICT_REPORT_CTES = _report_sql("= 1")
REP_REPORT_CTES = _report_sql("> 1")
DISTRICT_REPORT_SQL = DISTRICT_REPORT_CTES + "\nSELECT * FROM report"
REP_REPORT_SQL = REP_REPORT_CTES + "\nSELECT * FROM report"

_ROWS_LIST = """list({'payee_name': payee_name, 'payee_kana': payee_kana, 'site_name': site_name, 'site_kana': site_kana,
              'dept': dept, 'category': category, 'payment_count': payment_count, 'total_amount': total_amount}
              ORDER BY report_pos)"""


def _file_name_sql(parts: list[str]) -> str:
    joined = " || '-' || ".join(f"coalesce({p}, '')" for p in parts)
    return f"replace(replace(replace({joined}, ' ', '_'), '/', ''), '\\', '') || '.xlsx'"


DISTRICT_BUNDLES_SQL = (
    DISTRICT_REPORT_CTES
    + f"""
SELECT area_code, branch_name, district_name,
       arg_min({_file_name_sql(["area_name", "branch_name", "district_name"])}, report_pos) AS file_name,
       count(*) AS row_count, {_ROWS_LIST} AS rows
FROM report GROUP BY area_code, branch_name, district_name"""
)

REP_BUNDLES_SQL = (
    REP_REPORT_CTES
    + f"""
SELECT area_code, position_code,
       arg_min({_file_name_sql(["area_name", "branch_name", "district_name", "rep_name"])}, report_pos) AS file_name,
       count(*) AS row_count, {_ROWS_LIST} AS rows
FROM report GROUP BY area_code, position_code"""
)

SUMMARY_ROUTE_FLAGS_SQL = (
    SUMMARY_CTES
    + MONTH_CTE
    + """,
terr AS (SELECT DISTINCT site_code, area_code, position_code FROM facility_positions
         WHERE yearmon = (SELECT yearmon FROM month)),
staffed AS (SELECT DISTINCT t.site_code FROM terr t JOIN position_staff p ON p.yearmon = (SELECT yearmon FROM month)
            AND p.area_code = t.area_code AND p.position_code = t.position_code)
SELECT s.payee_code, s.payee_name, s.payee_kana, s.site_code, s.site_name, s.site_kana, s.category,
       CASE WHEN s.site_count = 1 THEN 'district' WHEN s.site_count > 1 THEN 'rep' END AS route,
       s.site_code IN (SELECT site_code FROM terr) AS has_territory,
       s.site_code IN (SELECT site_code FROM staffed) AS has_staff,
       s.site_count IS NOT NULL AND s.site_code IN (SELECT site_code FROM staffed) AS routed
FROM summary s"""
)

TERRITORY_COVERAGE_SQL = """
WITH known AS (
  SELECT DISTINCT code_hi || code_lo AS site_code FROM facilities
  WHERE (deleted_ymd IS NULL OR deleted_ymd = 0) AND code_hi IS NOT NULL AND code_lo IS NOT NULL
)
SELECT p.yearmon, p.area_code, count(DISTINCT p.site_code) AS sites,
       count(DISTINCT p.site_code) FILTER (WHERE p.site_code NOT IN (SELECT site_code FROM known)) AS unknown_sites,
       count(DISTINCT p.position_code) AS positions,
       count(DISTINCT p.position_code) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM position_staff s WHERE s.yearmon = p.yearmon AND s.area_code = p.area_code
           AND s.position_code = p.position_code)) AS unstaffed
FROM facility_positions p GROUP BY p.yearmon, p.area_code"""

def _bundle_names_ctes() -> str:
    return (
        SUMMARY_CTES
        + MONTH_CTE
        + """,
terr AS (SELECT DISTINCT site_code, area_code, position_code FROM facility_positions
         WHERE yearmon = (SELECT yearmon FROM month)),
routed AS (
  SELECT s.site_count, s.payee_code, s.site_code, s.category, s.payee_name, s.payee_kana, s.site_name, s.site_kana,
         s.dept, s.payment_count, s.total_amount, t.area_code, t.position_code, p.rep_name, p.area_name,
         p.branch_name, p.district_name
  FROM summary s JOIN terr t ON t.site_code = s.site_code
  JOIN position_staff p ON p.yearmon = (SELECT yearmon FROM month) AND p.area_code = t.area_code
       AND p.position_code = t.position_code
),
ordered AS (
  SELECT row_number() OVER (ORDER BY payee_code ASC NULLS LAST, site_code ASC NULLS LAST, area_code ASC NULLS LAST,
         position_code ASC NULLS LAST, category ASC NULLS LAST, payee_name ASC NULLS LAST, payee_kana ASC NULLS LAST,
         site_name ASC NULLS LAST, site_kana ASC NULLS LAST, dept ASC NULLS LAST, payment_count ASC NULLS LAST,
         total_amount ASC NULLS LAST, rep_name ASC NULLS LAST, area_name ASC NULLS LAST, branch_name ASC NULLS LAST,
         district_name ASC NULLS LAST) AS report_pos, *
  FROM routed
),
names AS (
  SELECT 'district' AS route, area_code, branch_name, district_name, CAST(NULL AS VARCHAR) AS position_code,
         arg_min("""
        + _file_name_sql(["area_name", "branch_name", "district_name"])
        + """, report_pos) AS file_name, count(*) AS row_count
  FROM ordered WHERE site_count = 1 GROUP BY area_code, branch_name, district_name
  UNION ALL
  SELECT 'rep', area_code, NULL, NULL, position_code, arg_min("""
        + _file_name_sql(["area_name", "branch_name", "district_name", "rep_name"])
        + """, report_pos), count(*)
  FROM ordered WHERE site_count > 1 GROUP BY area_code, position_code
)"""
    )


BUNDLE_NAME_COLLISIONS_SQL = (
    _bundle_names_ctes()
    + """
SELECT file_name, count(*) AS bundles, list(DISTINCT route ORDER BY route) AS routes
FROM names GROUP BY file_name HAVING count(*) >= 2"""
)

# The manifest of written workbooks: a name shared by several bundles keeps
# its plain form for the first bundle in (route, key) order and gets a
# " (n)" suffix for the n-th.
GROUPED_WORKBOOK_SINK_SQL = (
    _bundle_names_ctes()
    + r"""
SELECT route, area_code, branch_name, district_name, position_code, file_name,
       CASE WHEN n = 1 THEN file_name ELSE regexp_replace(file_name, '\.xlsx$', '') || ' (' || n || ').xlsx' END
         AS stored_name,
       row_count
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY route, area_code ASC NULLS LAST,
             branch_name ASC NULLS LAST, district_name ASC NULLS LAST, position_code ASC NULLS LAST) AS n
      FROM names)"""
)


RUN_SUMMARY_SQL = (
    SUMMARY_CTES
    + MONTH_CTE
    + """,
terr AS (SELECT DISTINCT site_code, area_code, position_code FROM facility_positions
         WHERE yearmon = (SELECT yearmon FROM month)),
routed AS (
  SELECT s.site_count, t.area_code, t.position_code, p.branch_name, p.district_name
  FROM summary s JOIN terr t ON t.site_code = s.site_code
  JOIN position_staff p ON p.yearmon = (SELECT yearmon FROM month) AND p.area_code = t.area_code
       AND p.position_code = t.position_code
),
staffed AS (SELECT DISTINCT t.site_code FROM terr t JOIN position_staff p ON p.yearmon = (SELECT yearmon FROM month)
            AND p.area_code = t.area_code AND p.position_code = t.position_code)
SELECT
  (SELECT count(*) FROM payments) AS loaded,
  (SELECT count(DISTINCT (source_file, row_id)) FROM step1 WHERE m_contact_id IS NOT NULL) AS payee_by_code,
  (SELECT count(DISTINCT (source_file, row_id)) FROM step1 WHERE m_site_code IS NOT NULL) AS site_by_code,
  (SELECT count(*) FROM doc_match WHERE status = 'matched') AS payee_by_name_matched,
  (SELECT count(*) FROM doc_match WHERE status = 'not_found') AS payee_by_name_not_found,
  (SELECT count(*) FROM doc_match WHERE status = 'ambiguous') AS payee_by_name_ambiguous,
  (SELECT count(*) FROM site_match WHERE status = 'matched') AS site_by_name_matched,
  (SELECT count(*) FROM site_match WHERE status = 'not_found') AS site_by_name_not_found,
  (SELECT count(*) FROM site_match WHERE status = 'ambiguous') AS site_by_name_ambiguous,
  (SELECT count(*) FROM summary) AS summary_rows,
  (SELECT count(*) FROM routed WHERE site_count = 1) AS district_rows,
  (SELECT count(*) FROM routed WHERE site_count > 1) AS rep_rows,
  (SELECT count(*) FROM (SELECT DISTINCT area_code, branch_name, district_name FROM routed WHERE site_count = 1))
    AS district_bundles,
  (SELECT count(*) FROM (SELECT DISTINCT area_code, position_code FROM routed WHERE site_count > 1)) AS rep_bundles,
  (SELECT count(*) FROM summary WHERE site_count IS NULL OR site_code NOT IN (SELECT site_code FROM staffed))
    AS unrouted"""
)

ROUTE_AND_EXPORT_SQL = (
    _bundle_names_ctes()
    + """
SELECT (SELECT yearmon FROM month) AS yearmon,
       (SELECT count(*) FROM ordered WHERE site_count = 1) AS district_rows,
       (SELECT count(*) FROM ordered WHERE site_count > 1) AS rep_rows,
       (SELECT count(*) FROM names WHERE route = 'district') AS district_files,
       (SELECT count(*) FROM names WHERE route = 'rep') AS rep_files"""
)

# Check SQL (DuckDB): representatives of every compared month, side by side.
TERRITORY_HANDOVERS_SQL = """
WITH months AS (
  SELECT yearmon FROM facility_positions WHERE regexp_full_match(yearmon, '[0-9]{4}(0[1-9]|1[0-2])')
  INTERSECT SELECT yearmon FROM position_staff
),
compared AS (
  SELECT a.yearmon, b.yearmon AS previous_yearmon FROM months a
  JOIN months b ON strptime(b.yearmon || '01', '%Y%m%d') = strptime(a.yearmon || '01', '%Y%m%d') - INTERVAL 1 MONTH
),
reps AS (
  SELECT p.yearmon, p.site_code, p.area_code,
         coalesce(list(DISTINCT s.rep_name ORDER BY s.rep_name) FILTER (s.rep_name IS NOT NULL), []) AS reps
  FROM facility_positions p LEFT JOIN position_staff s USING (yearmon, area_code, position_code)
  GROUP BY p.yearmon, p.site_code, p.area_code
),
keys AS (
  SELECT c.yearmon, c.previous_yearmon, r.site_code, r.area_code
  FROM compared c JOIN reps r ON r.yearmon = c.yearmon
  UNION
  SELECT c.yearmon, c.previous_yearmon, r.site_code, r.area_code
  FROM compared c JOIN reps r ON r.yearmon = c.previous_yearmon
)
SELECT k.yearmon, k.site_code, k.area_code, k.previous_yearmon, coalesce(b.reps, []) AS reps_before,
       coalesce(a.reps, []) AS reps_after
FROM keys k
LEFT JOIN reps b ON b.yearmon = k.previous_yearmon AND b.site_code = k.site_code AND b.area_code = k.area_code
LEFT JOIN reps a ON a.yearmon = k.yearmon AND a.site_code = k.site_code AND a.area_code = k.area_code
WHERE coalesce(b.reps, []) <> coalesce(a.reps, [])"""
