"""Validate and decode URL-safe base64, the encoding used for email attachments."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Java matches an enumerated character class by table lookup, several times faster than ranges.
_ALPHABET = f"{string.ascii_letters}{string.digits}_-"


def base64_status(text: str) -> Column:
    """Return ``missing`` for null, ``ok`` if decodable (padding optional), else ``undecodable``."""
    return expr(rf"""
        CASE WHEN {text} IS NULL THEN 'missing'
             WHEN {text} RLIKE r'\A[{_ALPHABET}]*+=*+\z'
                  AND octet_length(replace({text}, '=')) % 4 != 1 THEN 'ok'
             ELSE 'undecodable' END
    """)


def decode_urlsafe_base64(text: str) -> Column:
    """Decode URL-safe base64 to bytes. The input's ``base64_status`` must be ``ok``.

    ``unbase64`` silently skips ``-`` and ``_``, so they are first mapped to ``+`` and ``/``.
    """
    return expr(f"unbase64(replace(replace(replace({text}, '='), '-', '+'), '_', '/'))")
