"""JSON parsing and formatting. Input that is null, malformed or of an unexpected shape parses to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from rollbook.functions.nested import evaluate_once

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": "1000000",
}
KEEP_NULLS = {"ignoreNullFields": "false"}


def is_object(text: Column | str) -> Column:
    """Return whether the text is exactly one JSON object. The result is never null."""
    return _parse(text, StructType()).isNotNull()


def parse_object(text: Column | str, schema_ddl: str) -> Column:
    """Parse a JSON object into a struct matching ``schema_ddl``. Missing or type-mismatched fields are null."""
    return _parse(text, StructType.fromDDL(schema_ddl))


def parse_list(text: Column | str, element_type: str) -> Column:
    """Parse a JSON array with elements of ``element_type``."""
    return _parse(text, DataType.fromDDL(f"array<{element_type}>"))


def record(**fields: Column | str | int | bool) -> Column:
    """Build a struct for a JSON document, treating non-column values as literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def display_json(values: Column | str) -> Column:
    """Format an array as single-quoted JSON for a spreadsheet cell, stripping escaped newlines and backslashes."""
    serialized = F.coalesce(F.to_json(values), F.lit("[]"))
    unescaped = F.replace(F.replace(serialized, F.lit("\\n")), F.lit("\\"))
    return F.replace(unescaped, F.lit('"'), F.lit("'"))


def _parse(text: Column | str, value_type: DataType) -> Column:
    """Parse text that contains exactly one complete JSON value.

    On its own, ``from_json`` returns partial results for truncated input and ignores trailing content. To detect
    both, the text is wrapped in an object with a final sentinel field, which is reached only if the text is complete.
    The text is reparsed only after an error, to distinguish malformed JSON from a field type mismatch.
    """
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"reached_end":true}'))
    schema = (
        StructType()
        .add("value", value_type)
        .add("reached_end", "boolean")
        .add("error", "string")
    )
    is_complete = F.from_json(wrapped, "reached_end boolean", STRICT_JSON_OPTIONS)[
        "reached_end"
    ]

    def extract_if_valid(parsed: Column) -> Column:
        return F.when(
            (parsed["reached_end"] & parsed["error"].isNull()) | is_complete,
            parsed["value"],
        )

    return evaluate_once(
        F.from_json(
            wrapped,
            schema,
            STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "error"},
        ),
        extract_if_valid,
    )
