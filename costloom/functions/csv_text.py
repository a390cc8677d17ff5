"""Parse CSV text stored in a column using built-in expressions.

Spark's CSV reader reads files rather than column values, and matches columns across files by
position. Email attachments arrive as column values, each with its own column order.

A field that starts with a quote extends to its closing quote and may contain commas, line breaks
and doubled quotes. Backslashes, and quotes anywhere else, are treated literally. All quantifiers
are possessive, so matching takes linear time and constant stack space on text of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_OPENING_QUOTE = r'(?<![^,\n])"'
_RECORD = rf'(?:[^"\r\n]++|{_OPENING_QUOTE}{_QUOTED_CONTENT}"?+|"|\r(?!\n))++'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+'


def decode_utf8(content: str) -> Column:
    """Decode bytes as UTF-8, stripping any byte order mark. Return null for invalid UTF-8."""
    without_bom = (
        f"if(startswith({content}, X'EFBBBF'), substr({content}, 4), {content})"
    )
    return expr(f"try_validate_utf8(string({without_bom}))")


def split_records(text: str) -> Column:
    """Split CSV text into records, skipping empty lines.

    After an unclosed quote, all remaining text becomes part of the last record.
    """
    return expr(f"regexp_extract_all({text}, r'{_RECORD}', 0)")


def quotes_are_closed(record: str) -> Column:
    """Check whether every quoted field in the record has a closing quote."""
    return expr(rf"{record} RLIKE r'\A{_FIELD}(?:,{_FIELD})*+\z'")


def split_fields(record: str) -> Column:
    """Split a record into fields, preserving their quotes."""
    return expr(f"""
        if(contains({record}, '"'),
           regexp_extract_all(concat(',', {record}), r',({_FIELD})', 1),
           split({record}, ','))
    """)


def unquote_field_sql(field: str) -> str:
    """Return SQL that unquotes a field from ``split_fields``. Empty fields become null."""
    return f"""
        CASE WHEN {field} IN ('', '""') THEN NULL
             WHEN startswith({field}, '"') THEN regexp_replace(substr({field}, 2), '"("?)', '$1')
             ELSE {field} END
    """
