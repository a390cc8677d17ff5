"""Strict parsing of JSON string columns, without size limits."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, from_json, get, transform, when

# Accept only standard JSON, and lift the parser limits that would flag valid input as malformed.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}


def parse_json(text: Column | str, schema: str, **options: str) -> Column:
    """Parse JSON with ``schema``, ignoring unknown fields. Duplicate keys keep the last value."""
    return from_json(text, schema, {**_STRICT_JSON_OPTIONS, **options})


def parse_object(text: str, fields: str = "") -> Column:
    """Parse ``fields`` from column ``text``; null unless it is exactly one complete JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect that
    content, the text is wrapped in an array and followed by a sentinel object, which is parsed as
    the second element only if nothing comes between them.
    """
    wrapped = expr(
        f"""concat('[', {text}, ',{{"bytes_before":', octet_length({text}), '}}]')"""
    )
    schema = ", ".join(filter(None, ["bytes_before: string", fields]))
    parsed = when(
        col(text).rlike(r"\A\s*+\{"), parse_json(wrapped, f"array<struct<{schema}>>")
    )

    def unwrap_if_valid(items: Column) -> Column:
        sentinel = expr(f"array(string(octet_length({text})))")
        return when(F.slice(items["bytes_before"], 2, 2) == sentinel, get(items, 0))

    return transform(array(parsed), unwrap_if_valid)[0]


def is_single_json_object(text: str) -> Column:
    """Check whether column ``text`` is exactly one complete JSON object; false for null."""
    return parse_object(text).isNotNull()
