"""Directory of the field organisation as nested records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feelink.operators.linking import is_active


def _listed(values: Column) -> Column:
    """Distinct values in ascending order, without NULLs."""
    return F.array_sort(F.collect_set(values))


def territory_directory(facilities: DataFrame, positions: DataFrame, staff: DataFrame) -> DataFrame:
    """Per month and district its positions, each with its representatives and the facilities it covers.

    Repeated rows count once, and a list without entries is empty.  A position with staff in two districts stands in both.
    """
    district = ["yearmon", "area_code", "branch_name", "district_name"]
    position = ["yearmon", "area_code", "position_code"]
    names = (
        facilities.filter(is_active())
        .select(F.concat("code_hi", "code_lo").alias("site_code"), "name")
        .dropna()
        .groupBy("site_code")
        .agg(_listed(F.col("name")).alias("names"))
    )
    no_names = F.array().cast("array<string>")
    sites = (
        positions.select(*position, "site_code")
        .distinct()
        .join(names, "site_code", "left")
        .groupBy(position)
        .agg(F.array_sort(F.collect_list(F.struct("site_code", F.coalesce("names", no_names).alias("names")))).alias("sites"))
    )
    no_sites = F.array().cast("array<struct<site_code:string,names:array<string>>>")
    staffed = staff.groupBy(*district, "position_code").agg(_listed(F.col("rep_name")).alias("reps"))
    entry = F.struct("position_code", "reps", F.coalesce("sites", no_sites).alias("sites"))
    return staffed.join(sites, position, "left").groupBy(district).agg(F.array_sort(F.collect_list(entry)).alias("positions"))


# Check SQL (DuckDB): the lists of each position are looked up on their own.
TERRITORY_DIRECTORY_SQL = """
WITH names AS (
  SELECT code_hi || code_lo AS site_code, list_sort(list(DISTINCT name)) AS names
  FROM facilities WHERE coalesce(deleted_ymd, 0) = 0 AND name IS NOT NULL GROUP BY 1
), sites AS (
  SELECT yearmon, area_code, position_code, list({'site_code': site_code, 'names': coalesce(names, [])} ORDER BY site_code) AS sites
  FROM (SELECT DISTINCT yearmon, area_code, position_code, site_code FROM facility_positions) LEFT JOIN names USING (site_code)
  GROUP BY ALL
), staffed AS (
  SELECT yearmon, area_code, branch_name, district_name, position_code,
         coalesce(list_sort(list(DISTINCT rep_name) FILTER (rep_name IS NOT NULL)), []) AS reps
  FROM position_staff GROUP BY ALL
)
SELECT yearmon, area_code, branch_name, district_name,
       list({'position_code': position_code, 'reps': reps, 'sites': coalesce(sites, [])} ORDER BY position_code) AS positions
FROM staffed LEFT JOIN sites USING (yearmon, area_code, position_code) GROUP BY ALL"""
