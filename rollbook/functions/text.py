"""String column expressions."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.nested import evaluate_once

MAX_NAME_LENGTH = 80


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def has_text(text: Column | str) -> Column:
    """Return true if the text is neither null nor empty, and false otherwise."""
    return F.isnotnull(text) & (as_column(text) != "")


def add_prefix(prefix: str, text: Column | str) -> Column:
    return F.concat(F.lit(prefix), text)


def after_prefix(prefix: str, text: Column | str) -> Column:
    """Return the substring after ``prefix``, or null if the text does not start with it."""
    return F.when(
        F.startswith(text, F.lit(prefix)), F.substr(text, F.lit(len(prefix) + 1))
    )


def abbreviate(text: Column | str, limit: int) -> Column:
    """Truncate text longer than ``limit`` to that many characters, including a trailing ``...``."""
    truncated = F.concat(F.substring(text, 1, limit - 3), F.lit("..."))
    return F.when(F.length(text) > limit, truncated).otherwise(as_column(text))


def single_quoted(text: Column | str) -> Column:
    """Wrap text in single quotes; null or empty text becomes an empty string."""
    return F.when(has_text(text), F.concat(F.lit("'"), text, F.lit("'"))).otherwise("")


def escape_brackets(text: Column | str) -> Column:
    return F.regexp_replace(text, r"[\[\]]", r"\\$0")


def file_name(text: Column | str, extension: str = "") -> Column:
    """Encode text as a single safe path segment; distinct inputs produce distinct names."""
    name = F.url_encode(text)
    for pattern, replacement in (
        (r"^\.", "%2E"),
        ("^_", "%5F"),
        (r"\*", "%2A"),
        ("^$", "~empty"),
    ):
        name = F.regexp_replace(name, pattern, replacement)
    return F.concat(
        F.coalesce(evaluate_once(name, _truncate_with_hash), F.lit("~null")),
        F.lit(extension),
    )


def slug(text: Column | str) -> Column:
    """Return a lowercase ASCII slug for files and URLs, or null if empty: ' Café%20No.4 ' becomes 'cafe-no.4'."""
    trimmed = F.btrim(text, F.lit("".join(map(chr, range(0x21)))))
    decoded = F.when(trimmed.rlike("%(?![0-9A-Fa-f]{2})"), trimmed).otherwise(
        F.try_url_decode(trimmed)
    )
    unaccented = F.translate(
        F.regexp_replace(decoded, r"\s", "-"), *_accented_letters()
    )
    sanitized = F.regexp_replace(
        F.regexp_replace(unaccented, r"[^\w.-]", ""), "-+", "-"
    )
    return F.nullif(F.lower(F.btrim(sanitized, F.lit("-"))), F.lit(""))


def _truncate_with_hash(name: Column) -> Column:
    """Truncate a long name and append its hash. Checks the encoded length, as Spark re-escapes directory names."""
    hashed = F.concat_ws("~", F.substring(name, 1, 24), F.md5(name))
    return F.when(F.length(F.url_encode(name)) > MAX_NAME_LENGTH, hashed).otherwise(
        name
    )


@cache
def _accented_letters() -> tuple[str, str]:
    """Return accented characters and their ASCII base letters (by NFD decomposition) as two aligned strings."""
    bases = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for code in range(0x80, 0x3000)
    }
    letters = {
        accented: base
        for accented, base in bases.items()
        if base.isascii() and base.isalpha()
    }
    return "".join(letters), "".join(letters.values())
