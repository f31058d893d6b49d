"""Record linkage of payments to the doctor and facility masters.

Linking runs in three passes, in this order:

1. **By code.**  Each payment joins every active doctor with its padded code
   and every active facility whose two code parts, concatenated, equal its
   facility code.  A payment becomes max(d, 1) x max(f, 1) linked rows.
2. **Doctors by name.**  Payments with no doctor after pass 1 are compared by
   name key (the name without ASCII and ideographic spaces).  A payment with
   exactly one linked row and exactly one candidate is ``matched``; it takes
   the doctor and, because the match rewrites the whole row, loses its
   facility link (``keep_site_match=True`` keeps it instead).
3. **Facilities by name.**  Rows still without a master facility name are
   searched by substring of facility names (see ``substring``).  The same
   one-row, one-candidate rule applies, and a candidate without a code is
   ``not_found``.

Design: linking looks at four cells of a payment, so every decision is taken on
*cases*, the distinct combinations of these cells, with the number of payments
that each stands for.  A case plan is built from per-code, per-name-key and
per-term aggregates of the masters, so the passes never group the multiplied
rows; the multiplication happens once, at the end, in two left joins.  Whole
payments take part in one join only, the last one, which gives each the outcome
of its case.  Master-side tables are small aggregates that adaptive execution
broadcasts when their measured size allows and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feelink.functions.text import concat_code, name_key
from feelink.operators import cleaning
from feelink.operators.ordering import asc_last, top_k_per_group
from feelink.operators.substring import candidate_pairs
from feelink.schemas import LINKED_COLUMNS, PAYMENT_FIELDS
from feelink.session import materialize

KEY = ["source_file", "row_id"]
LINK_CELLS = ["payee_code", "payee_name", "site_code", "site_name"]
MAX_LISTED = 10


def is_active(deleted: str = "deleted_ymd") -> Column:
    """A master row is active while its deletion marker is 0 or NULL."""
    return F.col(deleted).isNull() | (F.col(deleted) == 0)


def active_doctors(doctors: DataFrame) -> DataFrame:
    """Active doctors with a code, and their name key."""
    return doctors.filter(is_active() & F.col("payee_code").isNotNull()).select(
        "contact_id", "payee_code", "name", "name_kana", name_key("name").alias("name_key")
    )


def active_facilities(facilities: DataFrame) -> DataFrame:
    """Active facilities with their full code (NULL parts as empty text)."""
    return facilities.filter(is_active()).select(
        "account_id",
        "code_hi",
        "code_lo",
        concat_code("code_hi", "code_lo").alias("site_code"),
        "name",
        "name_alt",
        "name_kana",
    )


def coded_facilities(facilities: DataFrame) -> DataFrame:
    """Active facilities with both code parts, joinable by full code."""
    return active_facilities(facilities).filter(F.col("code_hi").isNotNull() & F.col("code_lo").isNotNull())


def _doctor_struct(prefix: str = "") -> Column:
    return F.struct(
        F.col(prefix + "contact_id").alias("contact_id"),
        F.col(prefix + "payee_code").alias("payee_code"),
        F.col(prefix + "name").alias("name"),
        F.col(prefix + "name_kana").alias("name_kana"),
    )


def _facility_struct() -> Column:
    return F.struct("account_id", "site_code", "name", "name_alt", "name_kana")


def doctor_name_stats(doctors: DataFrame) -> DataFrame:
    """Per name key: how many active doctors share it, and the smallest one."""
    return (
        active_doctors(doctors)
        .filter(F.col("name_key").isNotNull())
        .groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("doc_cands"), F.min(_doctor_struct()).alias("doc_pick"))
    )


def facility_pairs(with_rows: DataFrame, facilities: DataFrame, literal: bool = False) -> DataFrame:
    """Every non-NULL name searched for in the facility pass with each active facility that it matches.

    ``with_rows`` is the result of ``facility_pass_input``.
    """
    terms = with_rows.filter("site_in_pass").select(F.col("site_name").alias("term")).distinct()
    return candidate_pairs(terms, active_facilities(facilities), literal)


def facility_term_stats(pairs: DataFrame, facilities: DataFrame) -> DataFrame:
    """Per search term (NULL included): candidate count and the smallest candidate.

    The NULL term matches every named active facility, so its figures come
    from one aggregate over the master instead of a pairing.
    """
    figures = [F.count(F.lit(1)).alias("site_cands"), F.min(_facility_struct()).alias("site_pick")]
    everything = active_facilities(facilities).filter(F.col("name").isNotNull()).agg(*figures)
    # The NULL term's row is always present; joins to it are NULL-safe.
    return pairs.groupBy("term").agg(*figures).unionByName(everything.withColumn("term", F.lit(None).cast("string")))


def link_cases(payments: DataFrame) -> DataFrame:
    """The distinct combinations of the cells that linking looks at, each with its number of ``payments``."""
    return payments.groupBy(*LINK_CELLS).agg(F.count(F.lit(1)).alias("payments"))


def payment_groups(payments: DataFrame) -> DataFrame:
    """Payments alike in category and the cells that linking looks at, as one row: what a summary needs of them.

    Each row has their number as ``payments``, their total ``amount`` and greatest ``dept``.
    """
    return payments.groupBy(*LINK_CELLS, "category").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(F.col("amount").cast("decimal(38,0)")).alias("amount"), F.max("dept").alias("dept")
    )


def _with_case(rows: DataFrame, cases: DataFrame) -> DataFrame:
    found = cases.withColumnsRenamed({name: f"_{name}" for name in LINK_CELLS})
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in LINK_CELLS]
    return rows.join(found, same).drop(*(f"_{name}" for name in LINK_CELLS))


def of_payments(payments: DataFrame, cases: DataFrame) -> DataFrame:
    """Payments with the other columns of their case, once for each of its rows; those without a case are left out."""
    return _with_case(payments.select(*PAYMENT_FIELDS), cases.drop("payments"))


def doctor_plan(payments: DataFrame, doctors: DataFrame, facilities: DataFrame) -> DataFrame:
    """One row per payment with the outcome of the first two passes, see ``doctor_case_plan``; reads ``payments`` twice."""
    return of_payments(payments, doctor_case_plan(link_cases(payments), doctors, facilities))


def doctor_case_plan(cases: DataFrame, doctors: DataFrame, facilities: DataFrame) -> DataFrame:
    """One row per case with the outcome of the code pass and the doctor name pass.

    Columns: those of ``cases``; ``n_doc``/``n_fac`` (active masters sharing
    its codes) and ``n_fac_unnamed``; ``doc_in_pass``, ``doc_rows``,
    ``doc_cands``, ``doc_joined``, ``doc_status``, ``doc_match``.
    """
    doc_codes = active_doctors(doctors).groupBy("payee_code").agg(F.count(F.lit(1)).alias("n_doc"))
    fac_codes = (
        coded_facilities(facilities)
        .groupBy("site_code")
        .agg(F.count(F.lit(1)).alias("n_fac"), F.count_if(F.col("name").isNull()).alias("n_fac_unnamed"))
    )
    base = (
        cases.join(doc_codes, "payee_code", "left")
        .join(fac_codes, "site_code", "left")
        .fillna(0, ["n_doc", "n_fac", "n_fac_unnamed"])
        .withColumn("name_key", name_key("payee_name"))
    )

    # Pass 2: doctors by name key, for payments no doctor code matched.
    doc_in_pass = F.col("n_doc") == 0
    doc_rows = F.greatest(F.col("n_fac"), F.lit(1))
    return (
        base.join(doctor_name_stats(doctors), "name_key", "left")
        .withColumn("doc_in_pass", doc_in_pass)
        .withColumn("doc_rows", F.when(doc_in_pass, doc_rows))
        .withColumn("doc_cands", F.when(doc_in_pass, F.coalesce(F.col("doc_cands"), F.lit(0))))
        .withColumn("doc_joined", (F.col("doc_rows") * F.greatest(F.col("doc_cands"), F.lit(1))).cast("bigint"))
        .withColumn(
            "doc_status",
            F.when(~F.col("doc_in_pass"), F.lit(None).cast("string"))
            .when((F.col("doc_joined") == 1) & (F.col("doc_cands") == 1), F.lit("matched"))
            .when(F.col("doc_joined") == 1, F.lit("not_found"))
            .otherwise(F.lit("ambiguous")),
        )
        .withColumn("doc_match", F.when(F.col("doc_status") == "matched", F.col("doc_pick")))
        .drop("doc_pick")
    )


def facility_pass_input(
    cases: DataFrame, doctors: DataFrame, facilities: DataFrame, keep_site_match: bool = False
) -> DataFrame:
    """The stored doctor plan of the cases with ``site_in_pass`` and ``site_rows``: which rows facility names are searched for."""
    with_doc = doctor_case_plan(cases, doctors, facilities)

    # Pass 3: which rows still lack a master facility name after pass 2.
    doc_matched = F.coalesce(F.col("doc_status") == "matched", F.lit(False))
    multiplier = F.greatest(F.col("n_doc"), F.lit(1))
    unnamed_rows = F.when(F.col("n_fac") == 0, multiplier).otherwise(multiplier * F.col("n_fac_unnamed"))
    if keep_site_match:
        # The matched doctor's single row keeps its pass-1 facility.
        site_rows = F.when(doc_matched, F.when(F.col("n_fac") == 0, 1).otherwise(F.col("n_fac_unnamed"))).otherwise(
            unnamed_rows
        )
    else:
        site_rows = F.when(doc_matched, F.lit(1)).otherwise(unnamed_rows)
    # The facility pass reads these rows twice (its search terms, and the
    # join of the verdicts back), so they are stored once.
    return materialize(
        with_doc.withColumn("site_rows", site_rows.cast("bigint")).withColumn("site_in_pass", F.col("site_rows") > 0)
    )


def facility_pass(
    with_rows: DataFrame, facilities: DataFrame, literal: bool = False, pairs: DataFrame | None = None
) -> DataFrame:
    """Adds the outcome of the facility name search to the result of ``facility_pass_input``.

    ``pairs`` are the stored ``facility_pairs``, for callers that list candidates too.
    """
    stats = facility_term_stats(facility_pairs(with_rows, facilities, literal) if pairs is None else pairs, facilities)
    # Only rows in the pass meet the candidates; the others need not move.
    in_pass = with_rows.filter("site_in_pass")
    searched = in_pass.join(stats, in_pass["site_name"].eqNullSafe(stats["term"]), "left").drop("term")
    return (
        searched.unionByName(with_rows.filter("NOT site_in_pass"), allowMissingColumns=True)
        .withColumn("site_cands", F.when(F.col("site_in_pass"), F.coalesce(F.col("site_cands"), F.lit(0))))
        .withColumn("site_rows", F.when(F.col("site_in_pass"), F.col("site_rows")))
        .withColumn("site_joined", (F.col("site_rows") * F.greatest(F.col("site_cands"), F.lit(1))).cast("bigint"))
        .withColumn(
            "site_status",
            F.when(~F.col("site_in_pass"), F.lit(None).cast("string"))
            .when(
                (F.col("site_joined") == 1) & (F.col("site_cands") == 1) & F.col("site_pick.site_code").isNotNull(),
                F.lit("matched"),
            )
            .when(F.col("site_joined") == 1, F.lit("not_found"))
            .otherwise(F.lit("ambiguous")),
        )
        .withColumn("site_match", F.when(F.col("site_status") == "matched", F.col("site_pick")))
        .drop("site_pick")
    )


def case_plan(
    cases: DataFrame,
    doctors: DataFrame,
    facilities: DataFrame,
    literal: bool = False,
    keep_site_match: bool = False,
) -> DataFrame:
    """One row per case with the outcome of every linking pass.

    Adds to the columns of ``doctor_case_plan`` those of the facility pass:
    ``site_in_pass``, ``site_rows``, ``site_cands``, ``site_joined``,
    ``site_status``, ``site_match``.
    """
    return facility_pass(facility_pass_input(cases, doctors, facilities, keep_site_match), facilities, literal)


def link_plan(
    payments: DataFrame,
    doctors: DataFrame,
    facilities: DataFrame,
    literal: bool = False,
    keep_site_match: bool = False,
) -> DataFrame:
    """One row per payment with the outcome of every linking pass, see ``case_plan``; reads ``payments`` twice."""
    return of_payments(payments, case_plan(link_cases(payments), doctors, facilities, literal, keep_site_match))


def linked_rows(plan: DataFrame, doctors: DataFrame, facilities: DataFrame, keep_site_match: bool = False) -> DataFrame:
    """The linked table: payment fields plus master fields, one row per
    combination of masters a payment links to.  A case plan gives the same
    for cases, with the cells of the case and its number of ``payments`` as
    the only payment fields."""
    doc_matched = F.coalesce(F.col("doc_status") == "matched", F.lit(False))
    site_matched = F.coalesce(F.col("site_status") == "matched", F.lit(False))
    docs = active_doctors(doctors).select(
        F.col("payee_code").alias("_d_code"),
        F.col("contact_id").alias("_d_contact_id"),
        F.col("payee_code").alias("_d_payee_code"),
        F.col("name").alias("_d_name"),
        F.col("name_kana").alias("_d_name_kana"),
    )
    facs = coded_facilities(facilities).select(
        F.col("site_code").alias("_f_code"),
        F.col("account_id").alias("_f_account_id"),
        F.col("site_code").alias("_f_site_code"),
        F.col("name").alias("_f_name"),
        F.col("name_alt").alias("_f_name_alt"),
        F.col("name_kana").alias("_f_name_kana"),
    )
    keeps_code_site = F.lit(True) if keep_site_match else ~doc_matched
    rows = (
        plan.withColumn("_doc_key", F.when(~doc_matched, F.col("payee_code")))
        .withColumn("_fac_key", F.when(keeps_code_site, F.col("site_code")))
        .join(docs, F.col("_doc_key") == F.col("_d_code"), "left")
        .join(facs, F.col("_fac_key") == F.col("_f_code"), "left")
    )

    def payee(field: str, matched_field: str) -> Column:
        return F.when(doc_matched, F.col("doc_match." + matched_field)).otherwise(F.col("_d_" + field))

    def site(field: str, matched_field: str) -> Column:
        from_code = F.col("_f_" + field)
        if field == "account_id" and not keep_site_match:
            # A doctor matched by name rewrites the whole row, and its site
            # fields come back empty: the account id as 0, the rest NULL.
            from_code = F.when(doc_matched, F.lit(0).cast("bigint")).otherwise(from_code)
        return F.when(site_matched, F.col("site_match." + matched_field)).otherwise(from_code)

    return rows.select(
        *(name for name in [*PAYMENT_FIELDS, "payments"] if name in plan.columns),
        payee("contact_id", "contact_id").alias("m_contact_id"),
        payee("payee_code", "payee_code").alias("m_payee_code"),
        payee("name", "name").alias("m_payee_name"),
        payee("name_kana", "name_kana").alias("m_payee_kana"),
        site("account_id", "account_id").alias("m_account_id"),
        site("site_code", "site_code").alias("m_site_code"),
        site("name", "name").alias("m_site_name"),
        site("name_alt", "name_alt").alias("m_site_name_alt"),
        site("name_kana", "name_kana").alias("m_site_kana"),
    )


def code_linked_rows(payments: DataFrame, doctors: DataFrame, facilities: DataFrame) -> DataFrame:
    """Pass 1 alone: payments joined to active masters by code."""
    docs = active_doctors(doctors).select(
        "payee_code",
        F.col("contact_id").alias("m_contact_id"),
        F.col("payee_code").alias("m_payee_code"),
        F.col("name").alias("m_payee_name"),
        F.col("name_kana").alias("m_payee_kana"),
    )
    facs = coded_facilities(facilities).select(
        "site_code",
        F.col("account_id").alias("m_account_id"),
        F.col("site_code").alias("m_site_code"),
        F.col("name").alias("m_site_name"),
        F.col("name_alt").alias("m_site_name_alt"),
        F.col("name_kana").alias("m_site_kana"),
    )
    return payments.select(*PAYMENT_FIELDS).join(docs, "payee_code", "left").join(facs, "site_code", "left").select(
        *LINKED_COLUMNS
    )


def link_masters(
    payments: DataFrame,
    doctors: DataFrame,
    facilities: DataFrame,
    literal: bool = False,
    keep_site_match: bool = False,
) -> DataFrame:
    """All three passes: the linked table.  Reads ``payments`` twice.

    ``payment_groups`` are linked as they are, each row for all its payments.
    """
    if "payments" in payments.columns:
        return linked_rows(case_plan(payments, doctors, facilities, literal, keep_site_match), doctors, facilities, keep_site_match)
    plan = case_plan(link_cases(payments), doctors, facilities, literal, keep_site_match)
    return of_payments(payments, linked_rows(plan, doctors, facilities, keep_site_match))


def doctor_name_match(plan: DataFrame) -> DataFrame:
    """The doctor name pass verdict per payment in the pass."""
    return plan.filter("doc_in_pass").select(
        *KEY,
        F.col("doc_status").alias("status"),
        F.col("doc_joined").alias("joined"),
        F.col("doc_match.contact_id").alias("contact_id"),
    )


def facility_name_match(plan: DataFrame) -> DataFrame:
    """The facility name pass verdict per payment in the pass."""
    return plan.filter("site_in_pass").select(
        *KEY,
        F.col("site_status").alias("status"),
        F.col("site_joined").alias("joined"),
        F.col("site_match.account_id").alias("account_id"),
    )


def doctor_name_candidates(plan: DataFrame, doctors: DataFrame) -> DataFrame:
    """Every (payment, candidate doctor) pair the name join proposes."""
    docs = active_doctors(doctors).filter(F.col("name_key").isNotNull())
    return (
        plan.filter("doc_in_pass")
        .select(*KEY, "name_key")
        .join(docs.select("name_key", "contact_id", "payee_code", "name"), "name_key")
        .select(*KEY, "name_key", "contact_id", "payee_code", "name")
        .distinct()
    )


def facility_substring_candidates(with_rows: DataFrame, facilities: DataFrame, literal: bool = False) -> DataFrame:
    """Every distinct non-NULL search term paired with each facility it matches."""
    return facility_pairs(with_rows, facilities, literal).select("term", "account_id", "site_code", "name")


def substring_candidate_counts(with_rows: DataFrame, facilities: DataFrame, literal: bool = False) -> DataFrame:
    """Per search term: candidates, payments searching it, the sole candidate."""
    in_pass = with_rows.filter("site_in_pass").withColumnRenamed("site_name", "term")
    payments = in_pass.groupBy("term").agg(F.sum("payments").alias("payments"))
    stats = facility_term_stats(facility_pairs(with_rows, facilities, literal), facilities)
    return payments.join(stats, payments["term"].eqNullSafe(stats["term"]), "left").select(
        payments["term"],
        F.coalesce(F.col("site_cands"), F.lit(0)).cast("bigint").alias("candidates"),
        F.col("payments").cast("bigint"),
        F.when(F.col("site_cands") == 1, F.col("site_pick.account_id")).alias("sole_account_id"),
    )


def match_diagnostics_doctor(plan: DataFrame, doctors: DataFrame, max_listed: int = MAX_LISTED) -> DataFrame:
    """Unresolved doctor-pass payments with their first candidates by contact id."""
    docs = active_doctors(doctors).filter(F.col("name_key").isNotNull()).select(
        "name_key", "contact_id", "payee_code", "name"
    ).distinct()
    first = top_k_per_group(docs, ["name_key"], asc_last("contact_id"), max_listed, salt_on=["contact_id"])
    lists = first.groupBy("name_key").agg(
        F.sort_array(F.collect_list(F.struct("contact_id", "payee_code", "name"))).alias("candidates")
    )
    counts = docs.groupBy("name_key").agg(F.count_distinct("contact_id").alias("candidate_count"))
    unresolved = plan.filter(F.col("doc_status").isin("not_found", "ambiguous"))
    empty = F.array().cast("array<struct<contact_id:string,payee_code:string,name:string>>")
    return (
        unresolved.join(lists, "name_key", "left")
        .join(counts, "name_key", "left")
        .select(
            *KEY,
            (F.col("row_id") + 2).alias("sheet_row"),
            "payee_name",
            F.col("doc_status").alias("status"),
            F.col("doc_joined").alias("joined"),
            F.coalesce(F.col("candidate_count"), F.lit(0)).cast("bigint").alias("candidate_count"),
            F.coalesce(F.col("candidates"), empty).alias("candidates"),
        )
    )


def _listing(df: DataFrame, term: Column, listed: bool) -> DataFrame:
    """Rows feeding the candidate lists: listed entries or counted ids."""
    entry = F.struct(
        F.col("site_code").isNull().alias("k0"),
        F.col("site_code").alias("k1"),
        F.col("account_id").alias("k2"),
        F.struct("account_id", "site_code", "name").alias("v"),
    )
    null_entry = F.lit(None).cast(
        "struct<k0:boolean,k1:string,k2:bigint,v:struct<account_id:bigint,site_code:string,name:string>>"
    )
    return df.select(
        term.cast("string").alias("term"),
        (entry if listed else null_entry).alias("e"),
        (F.lit(None).cast("bigint") if listed else F.col("account_id")).alias("counted"),
    )


def match_diagnostics_facility(
    payments: DataFrame, with_rows: DataFrame, facilities: DataFrame, literal: bool = False, max_listed: int = MAX_LISTED
) -> DataFrame:
    """Unresolved facility-pass payments with their first candidates by code.

    Lists are ordered by site code with NULL last, then account id, and hold
    at most ``max_listed`` entries; ``candidate_count`` counts them all.  One
    search of the names gives verdicts, counts and lists.
    """
    searched = materialize(facility_pairs(with_rows, facilities, literal))
    plan = facility_pass(with_rows, facilities, pairs=searched)
    unresolved = materialize(plan.filter(F.col("site_status").isin("not_found", "ambiguous")))
    active = active_facilities(facilities)
    order = [F.col("site_code").asc_nulls_last(), F.col("account_id").asc()]
    terms = unresolved.select(F.col("site_name").alias("term")).filter(F.col("term").isNotNull()).distinct()
    pairs = searched.join(terms, "term", "left_semi").select("term", "account_id", "site_code", "name")
    first = top_k_per_group(pairs, ["term"], order, max_listed, salt_on=["account_id"])
    # The NULL term matches every named facility: its list is a distributed
    # top-k of the whole master.
    named = active.filter(F.col("name").isNotNull()).select("account_id", "site_code", "name")
    first_named = named.orderBy(*order).limit(max_listed)
    entries = (
        _listing(first, F.col("term"), True)
        .unionByName(_listing(pairs, F.col("term"), False))
        .unionByName(_listing(first_named, F.lit(None), True))
        .unionByName(_listing(named, F.lit(None), False))
    )
    lists = entries.groupBy("term").agg(
        F.sort_array(F.collect_list("e")).alias("es"), F.count_distinct("counted").alias("candidate_count")
    ).select("term", F.transform("es", lambda e: e["v"]).alias("candidates"), "candidate_count")
    empty = F.array().cast("array<struct<account_id:bigint,site_code:string,name:string>>")
    joined = unresolved.join(lists, unresolved["site_name"].eqNullSafe(lists["term"]), "left")
    figures = joined.select(*LINK_CELLS, "site_status", "site_joined", "candidate_count", "candidates")
    return of_payments(payments, figures).select(
        *KEY,
        (F.col("row_id") + 2).alias("sheet_row"),
        "site_name",
        F.col("site_status").alias("status"),
        F.col("site_joined").alias("joined"),
        F.coalesce(F.col("candidate_count"), F.lit(0)).cast("bigint").alias("candidate_count"),
        F.coalesce(F.col("candidates"), empty).alias("candidates"),
    )


def match_diagnostics_literal(payments: DataFrame, with_rows: DataFrame, facilities: DataFrame) -> DataFrame:
    """Payments that a literal facility search leaves unresolved, with their outcome when wildcards count.

    ``with_rows`` is the result of ``facility_pass_input``.
    """
    unresolved = facility_pass(with_rows, facilities, literal=True).filter(
        F.col("site_status").isin("not_found", "ambiguous")
    )
    wildcard = facility_pass(with_rows, facilities).select(*LINK_CELLS, F.col("site_status").alias("wildcard_status"))
    figures = unresolved.select(*LINK_CELLS, "site_status", "site_joined", "site_cands")
    return of_payments(payments, _with_case(figures, wildcard)).select(
        *KEY,
        (F.col("row_id") + 2).alias("sheet_row"),
        "site_name",
        F.col("site_status").alias("status"),
        F.col("site_joined").alias("joined"),
        F.col("site_cands").cast("bigint").alias("candidate_count"),
        "wildcard_status",
    )


def literal_candidates(unresolved: DataFrame, facilities: DataFrame) -> DataFrame:
    """Every facility that holds an unresolved ``site_name`` literally; a blank name is held by all that have a name."""
    active = active_facilities(facilities)
    terms = unresolved.select(F.col("site_name").alias("term")).distinct()
    pairs = candidate_pairs(terms, active, literal=True).select("term", "account_id", "site_code", "name")
    if not terms.filter(F.col("term").isNull()).isEmpty():
        named = active.filter(F.col("name").isNotNull())
        pairs = pairs.unionByName(
            named.select(F.lit(None).cast("string").alias("term"), "account_id", "site_code", "name")
        )
    return pairs.withColumnRenamed("term", "site_name")


def _payments(plan: DataFrame, condition: Column | None = None) -> Column:
    """Number of payments that meet a condition, from a plan with a row per payment or per case."""
    each = F.col("payments") if "payments" in plan.columns else F.lit(1)
    return F.coalesce(F.sum(each if condition is None else F.when(condition, each)), F.lit(0)).cast("bigint")


def quality_gate(plan: DataFrame, ignore_warn: bool = True) -> DataFrame:
    """One verdict row: may the linked payments be reported?

    ``plan`` covers every clean payment.  The run fails on no payments or
    on any facility warning; doctor warnings never fail it.  ``ignore_warn``
    lets a run with payments proceed anyway.
    """
    counts = plan.agg(
        _payments(plan).alias("payments"),
        _payments(plan, F.col("doc_in_pass") & (F.col("doc_status") != "matched")).alias("payee_warnings"),
        _payments(plan, F.col("site_in_pass") & (F.col("site_status") != "matched")).alias("site_warnings"),
    )
    passed = (F.col("payments") > 0) & (F.col("site_warnings") == 0)
    return counts.select(
        "payments",
        "payee_warnings",
        "site_warnings",
        passed.alias("passed"),
        (passed | (F.lit(ignore_warn) & (F.col("payments") > 0))).alias("proceed"),
    )


def link_counts(plan: DataFrame) -> DataFrame:
    """Payments per pass and outcome, in one aggregate over a plan of payments or cases."""
    outcomes = ("matched", "not_found", "ambiguous")
    return plan.agg(
        _payments(plan).alias("loaded"),
        _payments(plan, F.col("n_doc") > 0).alias("payee_by_code"),
        _payments(plan, F.col("n_fac") > 0).alias("site_by_code"),
        *[_payments(plan, F.col("doc_status") == s).alias(f"payee_by_name_{s}") for s in outcomes],
        *[_payments(plan, F.col("site_status") == s).alias(f"site_by_name_{s}") for s in outcomes],
    )


# Check SQL (DuckDB) for linking, continuing the clean-payment CTEs.  It
# follows the passes literally: it joins rows to candidates and counts the
# joined rows per payment, and it compares every facility name with LIKE.
LINKED_CTES = r""",
doc_active AS (
  SELECT contact_id, payee_code, name, name_kana,
         nullif(replace(replace(name, ' ', ''), '　', ''), '') AS name_key
  FROM doctors WHERE (deleted_ymd IS NULL OR deleted_ymd = 0) AND payee_code IS NOT NULL
),
fac_active AS (
  SELECT account_id, code_hi, code_lo, nullif(coalesce(code_hi, '') || coalesce(code_lo, ''), '') AS site_code,
         name, name_alt, name_kana
  FROM facilities WHERE deleted_ymd IS NULL OR deleted_ymd = 0
),
step1 AS (
  SELECT p.source_file, p.row_id, p.payee_code, p.payee_name, p.site_code, p.site_name, p.dept, p.title,
         p.category, p.amount, p.reported_count,
         d.contact_id AS m_contact_id, d.payee_code AS m_payee_code, d.name AS m_payee_name,
         d.name_kana AS m_payee_kana, f.account_id AS m_account_id, f.site_code AS m_site_code,
         f.name AS m_site_name, f.name_alt AS m_site_name_alt, f.name_kana AS m_site_kana
  FROM payments p
  LEFT JOIN doc_active d ON d.payee_code = p.payee_code
  LEFT JOIN fac_active f ON f.code_hi IS NOT NULL AND f.code_lo IS NOT NULL AND f.code_hi || f.code_lo = p.site_code
),
doc_pairs AS (
  SELECT s.source_file, s.row_id, c.contact_id, c.payee_code, c.name, c.name_key
  FROM step1 s
  LEFT JOIN doc_active c ON c.name_key = nullif(replace(replace(s.payee_name, ' ', ''), '　', ''), '')
  WHERE s.m_contact_id IS NULL
),
doc_match AS (
  SELECT source_file, row_id, count(*) AS joined,
         CASE WHEN count(*) = 1 AND count(contact_id) = 1 THEN 'matched'
              WHEN count(*) = 1 THEN 'not_found' ELSE 'ambiguous' END AS status,
         CASE WHEN count(*) = 1 AND count(contact_id) = 1 THEN min(contact_id) END AS contact_id
  FROM doc_pairs GROUP BY source_file, row_id
),
step2 AS (
  SELECT s.source_file, s.row_id, s.payee_code, s.payee_name, s.site_code, s.site_name, s.dept, s.title,
         s.category, s.amount, s.reported_count,
         CASE WHEN m.status = 'matched' THEN d.contact_id ELSE s.m_contact_id END AS m_contact_id,
         CASE WHEN m.status = 'matched' THEN d.payee_code ELSE s.m_payee_code END AS m_payee_code,
         CASE WHEN m.status = 'matched' THEN d.name ELSE s.m_payee_name END AS m_payee_name,
         CASE WHEN m.status = 'matched' THEN d.name_kana ELSE s.m_payee_kana END AS m_payee_kana,
         CASE WHEN m.status = 'matched' THEN 0 ELSE s.m_account_id END AS m_account_id,
         CASE WHEN m.status = 'matched' THEN NULL ELSE s.m_site_code END AS m_site_code,
         CASE WHEN m.status = 'matched' THEN NULL ELSE s.m_site_name END AS m_site_name,
         CASE WHEN m.status = 'matched' THEN NULL ELSE s.m_site_name_alt END AS m_site_name_alt,
         CASE WHEN m.status = 'matched' THEN NULL ELSE s.m_site_kana END AS m_site_kana
  FROM step1 s
  LEFT JOIN doc_match m USING (source_file, row_id)
  LEFT JOIN doc_active d ON m.status = 'matched' AND d.contact_id = m.contact_id
),
site_pairs AS (
  SELECT s.source_file, s.row_id, s.site_name, f.account_id, f.site_code, f.name
  FROM step2 s
  LEFT JOIN fac_active f ON f.name IS NOT NULL AND f.name LIKE '%' || coalesce(s.site_name, '') || '%'
  WHERE s.m_site_name IS NULL
),
site_match AS (
  SELECT source_file, row_id, count(*) AS joined,
         CASE WHEN count(*) = 1 AND count(account_id) = 1 AND min(site_code) IS NOT NULL THEN 'matched'
              WHEN count(*) = 1 THEN 'not_found' ELSE 'ambiguous' END AS status,
         CASE WHEN count(*) = 1 AND count(account_id) = 1 AND min(site_code) IS NOT NULL THEN min(account_id) END
           AS account_id
  FROM site_pairs GROUP BY source_file, row_id
),
linked AS (
  SELECT s.source_file, s.row_id, s.payee_code, s.payee_name, s.site_code, s.site_name, s.dept, s.title,
         s.category, s.amount, s.reported_count, s.m_contact_id, s.m_payee_code, s.m_payee_name, s.m_payee_kana,
         CASE WHEN m.status = 'matched' THEN f.account_id ELSE s.m_account_id END AS m_account_id,
         CASE WHEN m.status = 'matched' THEN f.site_code ELSE s.m_site_code END AS m_site_code,
         CASE WHEN m.status = 'matched' THEN f.name ELSE s.m_site_name END AS m_site_name,
         CASE WHEN m.status = 'matched' THEN f.name_alt ELSE s.m_site_name_alt END AS m_site_name_alt,
         CASE WHEN m.status = 'matched' THEN f.name_kana ELSE s.m_site_kana END AS m_site_kana
  FROM step2 s
  LEFT JOIN site_match m USING (source_file, row_id)
  LEFT JOIN fac_active f ON m.status = 'matched' AND f.account_id = m.account_id
)"""

LINKED_SQL = "WITH" + cleaning.CLEAN_PAYMENTS_CTES + LINKED_CTES + "\nSELECT * FROM linked"

DOCTOR_NAME_MATCH_SQL = (
    "WITH" + cleaning.CLEAN_PAYMENTS_CTES + LINKED_CTES + "\nSELECT source_file, row_id, status, joined, contact_id FROM doc_match"
)

FACILITY_NAME_MATCH_SQL = (
    "WITH" + cleaning.CLEAN_PAYMENTS_CTES + LINKED_CTES + "\nSELECT source_file, row_id, status, joined, account_id FROM site_match"
)

DOCTOR_NAME_CANDIDATES_SQL = (
    "WITH"
    + cleaning.CLEAN_PAYMENTS_CTES
    + LINKED_CTES
    + """
SELECT DISTINCT p.source_file, p.row_id, p.name_key, p.contact_id, p.payee_code, p.name
FROM doc_pairs p WHERE p.contact_id IS NOT NULL"""
)

FACILITY_SUBSTRING_CANDIDATES_SQL = (
    "WITH"
    + cleaning.CLEAN_PAYMENTS_CTES
    + LINKED_CTES
    + """
SELECT DISTINCT t.site_name AS term, f.account_id, f.site_code, f.name
FROM (SELECT DISTINCT site_name FROM step2 WHERE m_site_name IS NULL AND site_name IS NOT NULL) t
JOIN fac_active f ON f.name IS NOT NULL AND f.name LIKE '%' || t.site_name || '%'"""
)

SUBSTRING_CANDIDATE_COUNTS_SQL = (
    "WITH"
    + cleaning.CLEAN_PAYMENTS_CTES
    + LINKED_CTES
    + """,
terms AS (
  SELECT site_name AS term, count(DISTINCT (source_file, row_id)) AS payments
  FROM step2 WHERE m_site_name IS NULL GROUP BY site_name
),
cands AS (
  SELECT t.term, f.account_id FROM terms t
  JOIN fac_active f ON f.name IS NOT NULL AND f.name LIKE '%' || coalesce(t.term, '') || '%'
)
SELECT t.term, (SELECT count(*) FROM cands c WHERE c.term IS NOT DISTINCT FROM t.term) AS candidates,
       t.payments,
       CASE WHEN (SELECT count(*) FROM cands c WHERE c.term IS NOT DISTINCT FROM t.term) = 1
            THEN (SELECT min(account_id) FROM cands c WHERE c.term IS NOT DISTINCT FROM t.term) END AS sole_account_id
FROM terms t"""
)

QUALITY_GATE_SQL = (
    "WITH"
    + cleaning.CLEAN_PAYMENTS_CTES
    + LINKED_CTES
    + """,
g AS (
  SELECT (SELECT count(*) FROM payments) AS payments,
         (SELECT count(*) FROM doc_match WHERE status <> 'matched') AS payee_warnings,
         (SELECT count(*) FROM site_match WHERE status <> 'matched') AS site_warnings
)
SELECT payments, payee_warnings, site_warnings, payments > 0 AND site_warnings = 0 AS passed,
       (payments > 0 AND site_warnings = 0) OR payments > 0 AS proceed
FROM g"""
)

MATCH_DIAGNOSTICS_DOCTOR_SQL = (
    "WITH"
    + cleaning.CLEAN_PAYMENTS_CTES
    + LINKED_CTES
    + """,
cands AS (
  SELECT DISTINCT p.source_file, p.row_id, p.contact_id, p.payee_code, p.name
  FROM doc_pairs p WHERE p.contact_id IS NOT NULL
),
lists AS (
  SELECT source_file, row_id, count(*) AS candidate_count,
         list({'contact_id': contact_id, 'payee_code': payee_code, 'name': name}
              ORDER BY contact_id, payee_code, name)[1:10] AS candidates
  FROM cands GROUP BY source_file, row_id
)
SELECT m.source_file, m.row_id, m.row_id + 2 AS sheet_row, p.payee_name, m.status, m.joined,
       coalesce(l.candidate_count, 0) AS candidate_count, coalesce(l.candidates, []) AS candidates
FROM doc_match m
JOIN payments p USING (source_file, row_id)
LEFT JOIN lists l USING (source_file, row_id)
WHERE m.status IN ('not_found', 'ambiguous')"""
)

MATCH_DIAGNOSTICS_FACILITY_SQL = (
    "WITH"
    + cleaning.CLEAN_PAYMENTS_CTES
    + LINKED_CTES
    + """,
cands AS (
  SELECT DISTINCT p.source_file, p.row_id, p.account_id, p.site_code, p.name
  FROM site_pairs p WHERE p.account_id IS NOT NULL
),
lists AS (
  SELECT source_file, row_id, count(*) AS candidate_count,
         list({'account_id': account_id, 'site_code': site_code, 'name': name}
              ORDER BY site_code ASC NULLS LAST, account_id)[1:10] AS candidates
  FROM cands GROUP BY source_file, row_id
)
SELECT m.source_file, m.row_id, m.row_id + 2 AS sheet_row, p.site_name, m.status, m.joined,
       coalesce(l.candidate_count, 0) AS candidate_count, coalesce(l.candidates, []) AS candidates
FROM site_match m
JOIN payments p USING (source_file, row_id)
LEFT JOIN lists l USING (source_file, row_id)
WHERE m.status IN ('not_found', 'ambiguous')"""
)


def _keep_site_ctes() -> str:
    """The linking CTEs where a doctor matched by name keeps its facility."""
    ctes = LINKED_CTES
    for field in ["m_account_id", "m_site_code", "m_site_name", "m_site_name_alt", "m_site_kana"]:
        erased = "0" if field == "m_account_id" else "NULL"
        old = f"CASE WHEN m.status = 'matched' THEN {erased} ELSE s.{field} END AS {field}"
        assert old in ctes
        ctes = ctes.replace(old, f"s.{field} AS {field}")
    return ctes


def _literal_ctes() -> str:
    """The linking CTEs where facility names must contain the term literally."""
    old = "f.name LIKE '%' || coalesce(s.site_name, '') || '%'"
    assert old in LINKED_CTES
    return LINKED_CTES.replace(old, "contains(f.name, coalesce(s.site_name, ''))")


MATCH_DIAGNOSTICS_LITERAL_SQL = (
    "WITH"
    + cleaning.CLEAN_PAYMENTS_CTES
    + LINKED_CTES
    + """,
searched AS (
  SELECT s.source_file, s.row_id, count(*) AS joined, count(f.account_id) AS found, count(DISTINCT f.account_id) AS candidates,
         min(f.site_code) AS code
  FROM step2 s LEFT JOIN fac_active f ON f.name IS NOT NULL AND contains(f.name, coalesce(s.site_name, ''))
  WHERE s.m_site_name IS NULL
  GROUP BY s.source_file, s.row_id
)
SELECT p.source_file, p.row_id, p.row_id + 2 AS sheet_row, p.site_name,
       CASE WHEN l.joined = 1 THEN 'not_found' ELSE 'ambiguous' END AS status, l.joined, l.candidates AS candidate_count,
       w.status AS wildcard_status
FROM searched l JOIN site_match w USING (source_file, row_id) JOIN payments p USING (source_file, row_id)
WHERE NOT (l.joined = 1 AND l.found = 1 AND l.code IS NOT NULL)"""
)

LINKED_KEEP_SITE_SQL = "WITH" + cleaning.CLEAN_PAYMENTS_CTES + _keep_site_ctes() + "\nSELECT * FROM linked"

FACILITY_NAME_MATCH_LITERAL_SQL = (
    "WITH" + cleaning.CLEAN_PAYMENTS_CTES + _literal_ctes() + "\nSELECT source_file, row_id, status, joined, account_id FROM site_match"
)

IMPORT_AND_LINK_SQL = (
    "WITH"
    + cleaning.CLEAN_PAYMENTS_CTES
    + LINKED_CTES
    + """,
g AS (
  SELECT (SELECT count(*) FROM payments) AS loaded, (SELECT count(*) FROM linked) AS linked_rows,
         (SELECT count(*) FROM doc_match WHERE status <> 'matched') AS payee_warnings,
         (SELECT count(*) FROM site_match WHERE status <> 'matched') AS site_warnings
)
SELECT loaded, linked_rows, payee_warnings, site_warnings, loaded > 0 AND site_warnings = 0 AS passed,
       loaded > 0 AS proceed
FROM g"""
)
