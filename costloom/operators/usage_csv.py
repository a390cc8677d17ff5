"""Validate usage CSV files and parse their columns by header name.

Email attachments arrive as bytes in a ``content`` column. One task splits a file into records,
which are then parsed in chunks across the cluster. Files read from a folder are already split into
records by ``csv_lines``. Invalid UTF-8, an unclosed quote or a missing required header causes the
entire file to be rejected.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from costloom.catalog import CUSTOMER_HEADERS, USAGE_HEADERS
from costloom.functions import csv_text
from costloom.functions.labels import quoted
from costloom.operators.csv_lines import SplitFiles
from costloom.operators.usage import total_usage

_RECORDS_PER_CHUNK = 20_000
_ALL_HEADERS = {**USAGE_HEADERS, **CUSTOMER_HEADERS}


def _sql_array(names: Iterable[str]) -> str:
    return f"array({', '.join(map(quoted, names))})"


def _validate_headers(
    files: DataFrame, first_record: str, headers: Mapping[str, str]
) -> DataFrame:
    """Add the parsed ``header``, the ``positions`` of ``headers`` and any rejection ``reason``."""
    missing = (
        f"array_join(array_except({_sql_array(USAGE_HEADERS.values())}, header), ', ')"
    )
    reason = f"""CASE WHEN NOT is_utf8 THEN 'invalid UTF-8' WHEN record_count = 0 THEN 'empty file'
        WHEN NOT is_closed THEN 'unclosed quote'
        ELSE 'missing header: ' || nullif({missing}, '') END"""
    positions = f"transform({_sql_array(headers.values())}, x -> int(array_position(header, x)) - 1)"
    return (
        files.withColumn("header", csv_text.split_fields(first_record))
        .withColumn(
            "header",
            expr(f"transform(header, name -> {csv_text.unquote_field_sql('name')})"),
        )
        .selectExpr("*", f"{positions} AS positions", f"{reason} AS reason")
    )


def _extract_columns(
    records: DataFrame, keep_cols: Sequence[str], headers: Mapping[str, str]
) -> DataFrame:
    """Select ``keep_cols`` and the unquoted field for each of ``headers`` (null in header rows)."""
    field_exprs = (
        f"if(record_no > 0, get(fields, positions[{index}]), NULL) AS {name}"
        for index, name in enumerate(headers)
    )
    unquote_exprs = (
        f"{csv_text.unquote_field_sql(name)} AS {name}" for name in headers
    )
    return records.selectExpr(*keep_cols, *field_exprs).selectExpr(
        *keep_cols, *unquote_exprs
    )


def _problem_status() -> Column:
    return expr("""inline(CASE
        WHEN reason IS NOT NULL THEN array(struct('rejected' AS status, reason))
        WHEN record_count = 1 THEN array(struct('header_only' AS status, 'no records' AS reason))
    END)""")


def _validate_files(files: DataFrame) -> DataFrame:
    split_files = (
        files.withColumn("text", csv_text.decode_utf8("content"))
        .withColumn("records", csv_text.split_records("text"))
        .withColumn(
            "is_closed", csv_text.quotes_are_closed("try_element_at(records, -1)")
        )
        .selectExpr(
            "*", "records IS NOT NULL AS is_utf8", "size(records) AS record_count"
        )
    )
    return _validate_headers(split_files, "get(records, 0)", USAGE_HEADERS)


def file_chunks(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split valid files into record chunks and rebalance them; a rejected file yields one row."""
    size = _RECORDS_PER_CHUNK
    slices = f"transform(sequence(1, size(records), {size}), start -> slice(records, start, {size}))"
    explode_expr = (
        f"posexplode_outer(if(reason IS NULL, {slices}, NULL)) AS (chunk_no, chunk)"
    )
    chunks = _validate_files(files).selectExpr(
        *keys, "reason", "record_count", "positions", explode_expr
    )
    return chunks.hint("rebalance")


def _lines(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode chunks into records; each header and rejected file yields a row of null values."""
    record_no = expr(f"bigint(chunk_no) * {_RECORDS_PER_CHUNK} + place")
    records = chunks.selectExpr(
        "*", "posexplode_outer(chunk) AS (place, record)"
    ).withColumns({"record_no": record_no, "fields": csv_text.split_fields("record")})
    return _extract_columns(records, [*keys, "reason", "record_no"], USAGE_HEADERS)


def chunk_records(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``usage_records`` from the output of ``file_chunks``."""
    return _lines(chunks, keys).where("record_no > 0").drop("reason")


def chunk_problems(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``file_problems`` from the output of ``file_chunks`` or ``folder_layouts``."""
    return chunks.select(*keys, _problem_status())


def usage_records(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse valid files into records of untrimmed strings, numbered from 1; blanks are null."""
    return chunk_records(file_chunks(files, keys), keys)


def file_totals(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return customer counts and measures per file; rejected files get zeros and a ``reason``."""
    return total_usage(_lines(file_chunks(files, keys), keys), [*keys, "reason"])


def file_problems(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return files that yield no records, as ``rejected`` with a reason or as ``header_only``."""
    return _validate_files(files).select(*keys, _problem_status())


def folder_layouts(file_names: DataFrame, split_files: SplitFiles) -> DataFrame:
    """Return the column positions or rejection ``reason`` for each ``file_name``."""
    extra_columns = f"""filter(
        transform(header, (name, position) -> struct(name, position)),
        x -> array_position(header, x.name) = x.position + 1
            AND NOT array_contains({_sql_array(_ALL_HEADERS.values())}, x.name))"""
    files = (
        file_names.join(split_files.files, "file_name", "left")
        .fillna({"record_count": 0})
        .join(split_files.records.where("record_no = 0"), "file_name", "left")
    )
    return _validate_headers(files, "record", _ALL_HEADERS).selectExpr(
        *("file_name", "reason", "record_count", "positions"),
        f"if(reason IS NULL, {extra_columns}, NULL) AS further",
    )


def folder_records(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return a folder's ``usage_records`` with optional columns and a ``further_columns`` map."""
    value = csv_text.unquote_field_sql("get(fields, x.position)")
    extra_columns = f"map_from_arrays(further.name, transform(further, x -> {value}))"
    parsed = (
        records.where("record_no > 0")
        .join(layouts.where("reason IS NULL"), "file_name")
        .withColumn("fields", csv_text.split_fields("record"))
        .withColumn("further_columns", expr(extra_columns))
    )
    return _extract_columns(
        parsed, ["file_name", "record_no", "further_columns"], _ALL_HEADERS
    )
