"""Text expressions: job keys, HTML cells, the digest time format,
message signatures and quoting for restore commands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def guid_key(col: Column) -> Column:
    """Join key of a job GUID: trimmed and lower-cased.

    Catalog, history and dimension export GUIDs in different cases; the
    scheduler compares them case-insensitively.
    """
    return F.lower(F.trim(col))


def html_escape(col: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` for an HTML text node (``&`` first)."""
    amp = F.replace(col, F.lit("&"), F.lit("&amp;"))
    lt = F.replace(amp, F.lit("<"), F.lit("&lt;"))
    return F.replace(lt, F.lit(">"), F.lit("&gt;"))


def mail_datetime_text(col: Column) -> Column:
    """A time as the scheduler's mail shows it: ``Jan  5 2026  9:07AM``.

    Month abbreviation, day padded with a space to two characters, year,
    12-hour clock padded with a space to two characters, minutes, AM/PM.
    """
    return F.concat(
        F.date_format(col, "MMM"), F.lit(" "),
        F.lpad(F.date_format(col, "d"), 2, " "), F.lit(" "),
        F.date_format(col, "yyyy"), F.lit(" "),
        F.lpad(F.date_format(col, "h"), 2, " "), F.lit(":"),
        F.date_format(col, "mm"), F.date_format(col, "a"))


def message_signature(col: Column) -> Column:
    """Signature of an error message for grouping look-alike failures.

    Lower-cased, each run of ASCII digits masked as ``#``, each run of
    white space collapsed to one space, then trimmed.
    """
    masked = F.regexp_replace(F.lower(col), r"[0-9]+", "#")
    return F.trim(F.regexp_replace(masked, r"\s+", " "))


def quoted_literal(col: Column) -> Column:
    """Body of a T-SQL ``N'...'`` literal: embedded quotes doubled."""
    return F.replace(col, F.lit("'"), F.lit("''"))


def bracketed_name(col: Column) -> Column:
    """A T-SQL ``[identifier]`` with embedded ``]`` doubled."""
    return F.concat(F.lit("["), F.replace(col, F.lit("]"), F.lit("]]")),
                    F.lit("]"))
