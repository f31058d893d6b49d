"""Scalar column rules for sheet text, codes, names and messages.

Every helper returns a native Spark ``Column`` so that the work stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two space characters that name keys drop: ASCII space and the
# ideographic (full-width) space U+3000.  Tabs, case and width stay.
NAME_SPACES = " 　"

# An integer cell: optional outer white space, an optional sign, ASCII digits.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"

# Text that reads as the boolean true: the word, any case, outer white space.
TRUE_TEXT = r"(?i)^\s*true\s*$"

# Code width of doctor codes, and the all-zero code that means "no code".
PAYEE_CODE_WIDTH = 6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Cell text as stored: untrimmed, with the empty string turned into NULL."""
    return F.nullif(_col(c).cast("string"), F.lit(""))


def name_key(c: Column | str) -> Column:
    """Name with every U+0020 and U+3000 removed; empty becomes NULL."""
    return F.nullif(F.translate(_col(c), NAME_SPACES, ""), F.lit(""))


def pad_code(c: Column | str, width: int = PAYEE_CODE_WIDTH) -> Column:
    """Left-pad a code with zeros to ``width`` without ever truncating it.

    A blank cell and the all-zero code both mean "no code" and become NULL.
    """
    text = blank_to_null(c)
    padded = F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(text)
    return F.nullif(padded, F.lit("0" * width))


def lenient_integer(c: Column | str, data_type: str = "bigint") -> Column:
    """Parse an integer cell leniently: anything that is not one gives 0.

    Outer white space and a sign are accepted; decimals, separators,
    exponents, currency marks and values that overflow ``data_type`` are 0.
    """
    digits = F.regexp_extract(_col(c), INTEGER_TEXT, 1)
    parsed = F.when(digits != "", digits).try_cast(data_type)
    return F.coalesce(parsed, F.lit(0).cast(data_type))


def lenient_boolean(c: Column | str) -> Column:
    """True only for the word ``true`` in any case; everything else is false."""
    return F.coalesce(_col(c).cast("string").rlike(TRUE_TEXT), F.lit(False))


def concat_code(*parts: Column | str) -> Column:
    """Concatenate code parts, NULL parts as empty text; empty becomes NULL."""
    return F.nullif(F.concat_ws("", *[_col(p) for p in parts]), F.lit(""))


def like_pattern(term: Column | str) -> Column:
    """Pattern for "name contains term", where ``%`` and ``_`` in the term stay
    wildcards and a backslash is literal.  A NULL term is the empty term and
    matches every name."""
    escaped = F.replace(F.coalesce(_col(term), F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def previous_month(c: Column | str) -> Column:
    """Step a ``yyyyMM`` month back by one; text that is no month gives NULL."""
    return F.date_format(F.add_months(F.try_to_date(_col(c), "yyyyMM"), -1), "yyyyMM")


def bundle_file_name(*parts: Column | str) -> Column:
    """Workbook name for a recipient: parts joined with ``-``, NULL parts as
    empty text, spaces turned into ``_``, path separators removed."""
    joined = F.concat_ws("-", *[F.coalesce(_col(p), F.lit("")) for p in parts])
    return F.concat(F.translate(joined, " /\\", "_"), F.lit(".xlsx"))


def _java_regex_literal(text: str) -> str:
    """Escape text so that a Java regular expression matches it literally."""
    return "".join(ch if ch.isalnum() or ch == "_" else "\\" + ch for ch in text)


def _java_replacement_literal(text: str) -> str:
    """Escape text so that a Java replacement string inserts it literally."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def render_template(text: Column | str, params: Sequence[tuple[str, str]]) -> Column:
    """Replace ``$name`` placeholders, one parameter after another.

    Names compare without case and without word boundaries, values are
    inserted as literal text, and later parameters see earlier replacements.
    Unknown placeholders stay; a NULL text stays NULL.
    """
    out = _col(text)
    for name, value in params:
        key = name if name.startswith("$") else "$" + name
        out = F.regexp_replace(
            out,
            F.lit("(?i)" + _java_regex_literal(key)),
            F.lit(_java_replacement_literal("" if value is None else str(value))),
        )
    return out


def whole_total(amounts: str) -> Column:
    """Sum of whole numbers as a 64-bit integer, NULL where it does not fit, without failing on the way."""
    return F.sum(F.col(amounts).cast("decimal(38,0)")).try_cast("bigint")
