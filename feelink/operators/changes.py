"""Changes to the facility master from its change feed, as new tables.

Stored Parquet tables are immutable, so every change returns the table after
the change (and, where asked, a count of affected rows); the caller writes it
to a new location.  Messages in the feed may be resent (same ``update_id``,
all values equal) and arrive late, so every operator first takes distinct
messages and orders them by send time, never by arrival.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feelink.operators import table_changes
from feelink.operators.ordering import ordered_positions
from feelink.operators.table_changes import AFFECTED
from feelink.schemas import FACILITY_COLUMNS

VALUE_COLUMNS = [c for c in FACILITY_COLUMNS if c != "account_id"]


def message_order():
    """Messages apply in send order, ties broken by message id."""
    return F.struct("sent_at", "update_id")


def distinct_messages(updates: DataFrame) -> DataFrame:
    """Each message once, with its action lower-cased."""
    return updates.dropDuplicates(["update_id"]).withColumn("action", F.lower("action"))


def names_facility(c: str = "account_id") -> Column:
    """The message names an existing facility id (not NULL, not 0)."""
    return F.col(c).isNotNull() & (F.col(c) != 0)


def facility_changes_latest(updates: DataFrame) -> DataFrame:
    """Per facility id: its latest message by (sent_at, update_id), and how many."""
    messages = distinct_messages(updates).filter(names_facility())
    latest = messages.groupBy("account_id").agg(
        F.max_by(F.struct("update_id", "action", "sent_at"), message_order()).alias("m"),
        F.count(F.lit(1)).alias("messages"),
    )
    return latest.select(
        "account_id", "m.update_id", "m.action", "m.sent_at", F.col("messages").cast("bigint")
    )


def latest_saves(updates: DataFrame) -> DataFrame:
    """Per named facility id: the values of its latest save message."""
    saves = distinct_messages(updates).filter((F.col("action") == "save") & names_facility())
    return saves.groupBy("account_id").agg(F.max_by(F.struct(*VALUE_COLUMNS), message_order()).alias("new"))


def update_by_key(facilities: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite every non-key column of rows with a save message, NULLs included; marks the rewritten rows."""
    saves = latest_saves(updates).select("account_id", "new.*")
    return table_changes.update_by_key(facilities, saves, ["account_id"], VALUE_COLUMNS).select(*FACILITY_COLUMNS, AFFECTED)


def update_where(facilities: DataFrame, on_date: int = 20250131) -> DataFrame:
    """Soft-delete active facilities without a name; marks the rewritten rows."""
    nameless = F.col("name").isNull() & (F.col("deleted_ymd").isNull() | (F.col("deleted_ymd") == 0))
    return table_changes.update_where(facilities, nameless, {"deleted_ymd": F.lit(on_date)})


def delete_rows(facilities: DataFrame, updates: DataFrame, deleted_before: int = 20200101) -> DataFrame:
    """Mark the rows to remove: those named by delete messages or deleted before a date.

    A row whose condition is NULL (no deletion date) stays.
    """
    named = distinct_messages(updates).filter((F.col("action") == "delete") & names_facility())
    old = (F.col("deleted_ymd") > 0) & (F.col("deleted_ymd") < deleted_before)
    marked = table_changes.delete_by_key(facilities, named, ["account_id"])
    return marked.withColumn(AFFECTED, F.col(AFFECTED) | F.coalesce(old, F.lit(False)))


def new_facilities(facilities: DataFrame, updates: DataFrame) -> DataFrame:
    """Save messages without an id, as rows with generated ids.

    Ids continue after the master's greatest id, in (sent_at, update_id)
    order.  The greatest id is one value, read once on the driver.
    """
    inserts = distinct_messages(updates).filter((F.col("action") == "save") & ~names_facility())
    top = facilities.agg(F.max("account_id")).first()[0] or 0
    numbered = ordered_positions(inserts, [F.col("sent_at").asc(), F.col("update_id").asc()], "k")
    return numbered.select((F.lit(top) + F.col("k")).cast("bigint").alias("account_id"), *VALUE_COLUMNS)


def table_append_keys(facilities: DataFrame, updates: DataFrame) -> DataFrame:
    """The master plus one row per id-less save message."""
    return facilities.select(*FACILITY_COLUMNS).unionByName(new_facilities(facilities, updates))


def save_rows(facilities: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply save messages: update known ids, insert id-less ones, ignore the rest.

    Adds ``change``: 'updated', 'inserted' or NULL.
    """
    updated = update_by_key(facilities, updates).select(
        *FACILITY_COLUMNS, F.when(F.col(AFFECTED), F.lit("updated")).alias("change")
    )
    inserted = new_facilities(facilities, updates).withColumn("change", F.lit("inserted"))
    return updated.unionByName(inserted)


def _is_numeric(t: T.DataType) -> bool:
    return isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType))


def enum_value(name: Column, values: Mapping[str, int]) -> Column:
    """The number of an enumeration name, ignoring case.  NULL stays NULL; an unknown name fails the job."""
    known = F.create_map(*[F.lit(part) for key, number in values.items() for part in (key.lower(), number)])
    unknown = F.raise_error(F.concat(F.lit("unknown enumeration name: "), name)).cast("int")
    return F.when(name.isNotNull(), F.coalesce(F.try_element_at(known, F.lower(name)), unknown))


def conform_schema(
    df: DataFrame,
    target: T.StructType,
    sources: Mapping[str, str] | None = None,
    ignored: Collection[str] = (),
    enums: Mapping[str, Mapping[str, int]] | None = None,
) -> DataFrame:
    """Project rows onto a declared schema.

    Input columns bind to target columns whose names equal them ignoring
    case, or to those that ``sources`` (target name to input name) gives;
    other input columns are dropped.  Values are cast to the target type; a
    NULL or missing number becomes 0, a missing string stays NULL.  Target
    columns in ``ignored`` are left out, and those in ``enums`` hold the
    numbers of the names found in the input.
    """
    by_name = {c.lower(): c for c in df.columns}
    sources, enums = sources or {}, enums or {}
    out = []
    for field in target.fields:
        if field.name in ignored:
            continue
        source = by_name.get(sources.get(field.name, field.name).lower())
        value = F.col(source) if source else F.lit(None)
        if source and field.name in enums:
            value = enum_value(value, enums[field.name])
        value = value.cast(field.dataType)
        if _is_numeric(field.dataType):
            value = F.coalesce(value, F.lit(0).cast(field.dataType))
        out.append(value.alias(field.name))
    return df.select(out)


def convert_columns(
    df: DataFrame,
    converters: Mapping[str, tuple[str, Callable[[Column], Column]]],
    row_hook: Callable[[DataFrame], DataFrame] | None = None,
    keep: Mapping[str, bool] | None = None,
) -> DataFrame:
    """Apply per-column conversions on read, then an after-load row hook.

    ``converters`` maps a source column to ``(new name, function)``; the
    converted column takes the source's place.  ``keep[source]`` keeps the
    source column too.  The hook sees every column, source columns included,
    and the sources that were not kept are dropped after it.
    """
    keep = keep or {}
    staged = df
    columns = []
    for c in df.columns:
        if c in converters:
            name, fn = converters[c]
            staged = staged.withColumn("_conv_" + name, fn(F.col(c)))
            if keep.get(c):
                columns.append(c)
            columns.append(name)
        else:
            columns.append(c)
    staged = staged.withColumnsRenamed({"_conv_" + name: name for name, _ in converters.values()})
    hooked = row_hook(staged) if row_hook else staged
    extra = [c for c in hooked.columns if c not in staged.columns]
    return hooked.select(*columns, *extra)


def yyyymmdd_date(c: Column) -> Column:
    """A yyyyMMdd number as a date; 0, NULL or an impossible date give NULL."""
    return F.try_to_date(F.nullif(c, F.lit(0)).cast("string"), "yyyyMMdd")


# Check SQL (DuckDB) for the facility master changes.
_MESSAGES = """
msgs AS (SELECT DISTINCT update_id, account_id, lower(action) AS action, code_hi, code_lo, name, name_alt, name_kana,
                deleted_ymd, sent_at FROM facility_updates)"""

FACILITY_CHANGES_LATEST_SQL = (
    "WITH"
    + _MESSAGES
    + """
SELECT account_id, arg_max(update_id, (sent_at, update_id)) AS update_id, arg_max(action, (sent_at, update_id)) AS action,
       arg_max(sent_at, (sent_at, update_id)) AS sent_at, count(*) AS messages
FROM msgs WHERE account_id IS NOT NULL AND account_id <> 0 GROUP BY account_id"""
)

UPDATE_BY_KEY_SQL = (
    "WITH"
    + _MESSAGES
    + """,
latest AS (
  SELECT account_id, arg_max({'code_hi': code_hi, 'code_lo': code_lo, 'name': name, 'name_alt': name_alt,
         'name_kana': name_kana, 'deleted_ymd': deleted_ymd}, (sent_at, update_id)) AS v
  FROM msgs WHERE action = 'save' AND account_id IS NOT NULL AND account_id <> 0 GROUP BY account_id
)
SELECT f.account_id,
       CASE WHEN l.v IS NULL THEN f.code_hi ELSE l.v.code_hi END AS code_hi,
       CASE WHEN l.v IS NULL THEN f.code_lo ELSE l.v.code_lo END AS code_lo,
       CASE WHEN l.v IS NULL THEN f.name ELSE l.v.name END AS name,
       CASE WHEN l.v IS NULL THEN f.name_alt ELSE l.v.name_alt END AS name_alt,
       CASE WHEN l.v IS NULL THEN f.name_kana ELSE l.v.name_kana END AS name_kana,
       CASE WHEN l.v IS NULL THEN f.deleted_ymd ELSE l.v.deleted_ymd END AS deleted_ymd
FROM facilities f LEFT JOIN latest l USING (account_id)"""
)

UPDATE_WHERE_SQL = """
SELECT account_id, code_hi, code_lo, name, name_alt, name_kana,
       CASE WHEN name IS NULL AND (deleted_ymd IS NULL OR deleted_ymd = 0) THEN 20250131 ELSE deleted_ymd END AS deleted_ymd
FROM facilities"""

DELETE_ROWS_SQL = """
SELECT * FROM facilities f
WHERE f.account_id NOT IN (SELECT account_id FROM facility_updates WHERE lower(action) = 'delete'
                           AND account_id IS NOT NULL)
  AND NOT coalesce(f.deleted_ymd > 0 AND f.deleted_ymd < 20200101, false)"""

_INSERTS = """,
inserts AS (
  SELECT (SELECT max(account_id) FROM facilities) + row_number() OVER (ORDER BY sent_at, update_id) AS account_id,
         code_hi, code_lo, name, name_alt, name_kana, deleted_ymd
  FROM msgs WHERE action = 'save' AND (account_id IS NULL OR account_id = 0)
)"""

TABLE_APPEND_KEYS_SQL = (
    "WITH" + _MESSAGES + _INSERTS + "\nSELECT * FROM facilities UNION ALL SELECT * FROM inserts"
)

SAVE_ROWS_SQL = (
    UPDATE_BY_KEY_SQL.replace("\nSELECT f.account_id,", _INSERTS + ",\nupdated AS (SELECT f.account_id,", 1)
    + ")\nSELECT * FROM updated UNION ALL SELECT * FROM inserts"
)

CONFORM_SCHEMA_SQL = """
SELECT coalesce(CAST(account_id AS BIGINT), 0) AS ACCOUNT_ID, code_hi AS Code_Hi, code_lo, name AS NAME, name_alt,
       name_kana, coalesce(CAST(deleted_ymd AS INTEGER), 0) AS deleted_ymd, CAST(NULL AS VARCHAR) AS region
FROM facility_updates"""

CONFORM_MAPPED_SCHEMA_SQL = """
SELECT coalesce(account_id, 0) AS facility_id, CASE lower(action) WHEN 'save' THEN 1 WHEN 'delete' THEN 2 END AS change,
       name AS facility_name, name_kana, coalesce(deleted_ymd, 0) AS deleted_ymd, sent_at AS changed_at
FROM facility_updates"""

COLUMN_CONVERTERS_SQL = """
SELECT contact_id, payee_code, name, nullif(replace(replace(name, ' ', ''), '　', ''), '') AS name_key, name_kana,
       CAST(try_strptime(CAST(nullif(deleted_ymd, 0) AS VARCHAR), '%Y%m%d') AS DATE) AS deleted_on,
       deleted_ymd IS NULL OR deleted_ymd = 0 AS is_active
FROM doctors"""
