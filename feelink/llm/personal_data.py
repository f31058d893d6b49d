"""Personal data in texts: patterns propose spans, checksums confirm them, and nearby words settle doubtful ones.

Everything here is a column expression.  Patterns take runs of characters whole (possessive quantifiers, and starts only
at the beginning of a run or where the last match ended), so their time grows with the text and not with its square.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters before a span in which a context word counts.
CONTEXT_CHARS = 40
# Score from which a proposed span is reported.
MIN_SCORE = 0.5

# Characters of an international account number, by country.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_ACCOUNT = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in ACCOUNT_LENGTHS.items()
)

_UP_TO_255 = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


class Kind(NamedTuple):
    """One kind of personal data."""

    name: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float  # of a confirmed span without context
    context: str = ""  # words that raise the score by a half
    hint: str = ""  # what every text with such a span matches, quick to test


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digits_between(low: int, high: int) -> Callable[[Column], Column]:
    return lambda match: F.length(_digits(match)).between(low, high)


def _is_card(match: Column) -> Column:
    return F.length(_digits(match)).between(16, 19) & F.call_function("luhn_check", _digits(match))


def _is_address(match: Column) -> Column:
    return match.rlike(rf"^{_UP_TO_255}(?:\.{_UP_TO_255}){{3}}$")


def _is_account(match: Column) -> Column:
    """The remainder by 97 of an account number, its first four characters last and letters as 10 to 35, is 1."""
    compact = F.regexp_replace(match, " ", "")
    moved = F.split(F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4)), "")

    def add(rest: Column, sign: Column) -> Column:
        value = F.conv(sign, 36, 10).cast("int")
        return F.when(sign == "", rest).otherwise((rest * F.when(value > 9, 100).otherwise(10) + value) % 97)

    return F.aggregate(moved, F.lit(0), add) == 1


# A match starts where a run of its characters starts, or where the last match ended within the run.
KINDS = [
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        1.0,
        hint="@",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_address, 1.0, hint=r"[0-9]\.[0-9]"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, 1.0, hint=r"[0-9](?:[\x20-]?[0-9]){15}"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _digits_between(8, 15), 1.0, hint=r"\+[0-9]"),
]
MORE_KINDS = [
    Kind(
        "iban",
        rf"(?<![A-Za-z0-9])(?:{_ACCOUNT})(?![A-Za-z0-9])",
        _is_account,
        0.8,
        r"iban|account|konto|compte|cuenta",
        hint=r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}",
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+.(-])(?<![0-9]\x20)0[0-9][\x20()0-9-]{5,16}+(?![0-9])",
        _digits_between(8, 12),
        0.2,
        r"phone|call|mobile|telefon|handy|t[ée]l\b|tel[ée]fono",
        hint=r"(?i)phone|call|mobile|telefon|handy|t[ée]l",
    ),
]


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind as structs of code-point positions, end exclusive, in text order."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)
    none = F.array().cast("array<struct<start: int, end: int>>")

    def walk(both: Column) -> Column:
        def place(state: Column, at: Column) -> Column:
            start = state["at"] + F.length(F.get(both["gaps"], at))
            match = F.get(both["matches"], at)
            end = start + F.length(match)
            score = F.lit(kind.score)
            if kind.context:
                low = F.greatest(start - CONTEXT_CHARS, F.lit(0))
                near = F.lower(F.substring(text, low + 1, start - low))
                score += F.when(near.rlike(kind.context), 0.5).otherwise(0.0)
            span = F.array(F.struct(start.alias("start"), end.alias("end")))
            confirmed = kind.confirms(match) & (score >= MIN_SCORE)
            spans = F.when(confirmed, F.concat(state["spans"], span)).otherwise(state["spans"])
            return F.struct(end.alias("at"), spans.alias("spans"))

        count = F.size(both["matches"])
        numbers = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
        start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        return F.aggregate(numbers, start, place, lambda state: state["spans"])

    # An array of one lets matches and gaps be worked out once and used for every match.
    found = F.transform(F.array(F.struct(matches.alias("matches"), gaps.alias("gaps"))), walk)
    return F.when(text.rlike(kind.hint), F.get(found, F.lit(0))).otherwise(none)


def personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data of every text: ``doc_id`` and one array column of (start, end) for each kind.

    A null text has none.  Spans of one kind never overlap; those of different kinds may.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.select("doc_id", *(_spans(text, kind).alias(kind.name) for kind in [*KINDS, *MORE_KINDS]))


def _listed(kinds: list[Kind]) -> Column:
    """Spans of several kinds as text, ``kind:start:end`` joined by commas."""

    def named(name: str) -> Column:
        return F.transform(name, lambda span: F.concat_ws(":", F.lit(name), span["start"], span["end"]))

    each = [named(kind.name) for kind in kinds]
    return F.array_join(F.concat(*each), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of personal data in every document, with the places of all spans."""
    spans = personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return spans.select(
        "doc_id",
        *(F.size(kind.name).cast("long").alias(f"n_{kind.name}") for kind in KINDS),
        F.sha2(_listed(KINDS), 256).alias("base_sha256"),
        _listed([*KINDS, *MORE_KINDS]).alias("spans"),
    )
