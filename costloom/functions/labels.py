"""IN-list predicates and CASE expressions for matching and labeling rows.

Each list is passed to Spark as one SQL expression, since every Column call is a JVM round trip.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def in_list_sql(value: str, choices: Iterable[str]) -> str:
    """Return SQL that checks whether the column or expression ``value`` is in ``choices``."""
    literals = ", ".join(map(quoted, choices))
    return f"{value} IN ({literals})" if literals else "false"


def first_matching_label(
    conditions: Mapping[str, str], default: str | None = None
) -> Column:
    """Return the label of the first matching SQL condition, or ``default`` if none match."""
    cases = " ".join(
        f"WHEN {cond} THEN {quoted(label)}" for label, cond in conditions.items()
    )
    fallback = "string(NULL)" if default is None else quoted(default)
    return expr(f"CASE {cases} ELSE {fallback} END" if cases else fallback)


def map_labels(column: str, labels: Mapping[str, str]) -> Column:
    """Map column values using the ``labels`` lookup. Unmapped values become null."""
    values_by_label: dict[str, list[str]] = {}
    for value, label in labels.items():
        values_by_label.setdefault(label, []).append(value)
    return first_matching_label(
        {
            label: in_list_sql(column, values)
            for label, values in values_by_label.items()
        }
    )
