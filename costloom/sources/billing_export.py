"""Read and write billing exports: CSV files with a header and JSON-encoded tags."""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_csv,
    from_json,
    lit,
    struct,
    to_json,
    when,
)

from costloom.functions.dates import extract_date
from costloom.functions.labels import first_matching_label
from costloom.functions.numbers import AMOUNT_TYPE, parse_decimal
from costloom.operators.csv_lines import Sink, unordered_records
from costloom.sources.filesystem import STRICT_READ_OPTIONS, read_lines
from costloom.sources.schemas import SCHEMAS, to_ddl
from costloom.sources.validation import InputError

_COLUMNS = SCHEMAS["billing_line"]
_REQUIRED = ("linked_account", "usage_date", "service", "record_type", "posted_at")
_RAW_SCHEMA = to_ddl(dict.fromkeys([*_COLUMNS, "misshapen"], "string"))

# By default Spark reads both an empty field and "" as null. With a null sentinel that never occurs
# in the data, only the empty field is null.
_CSV_OPTIONS = {
    "escape": '"',
    "nullValue": "\uffffnull\uffff",
    "columnNameOfCorruptRecord": "misshapen",
}


def read_billing_export(
    spark: SparkSession, path: str, *, multi_line: bool = True, sink: Sink | None = None
) -> DataFrame:
    """Read an export as typed rows, setting ``problem`` and the raw ``record`` on invalid ones.

    Files of any size are read once and in parallel, even if quoted fields contain line breaks.
    If none do, ``multi_line=False`` avoids a scratch copy of the lines. The read fails if a header
    does not match the declared columns.

    Passing a ``sink`` also avoids that copy. It receives the rows that can be parsed during the
    scan, and only the remaining rows are returned. Header validation is not complete until this
    function returns.
    """
    if not multi_line:
        reader = spark.read.schema(_RAW_SCHEMA).options(
            **_CSV_OPTIONS, **STRICT_READ_OPTIONS
        )
        raw_df = reader.csv(path, header=True, enforceSchema=False)
        return _cast_and_validate(raw_df.withColumn("is_cut_off", lit(False)))
    if sink:
        records = unordered_records(
            read_lines(spark, path), partial(_parse_to_sink, sink)
        )
    else:
        records = unordered_records(read_lines(spark, path))
        _raise_on_invalid_header(
            records.agg(_first_invalid_header_file()).first()["file_name"]
        )
    return _cast_and_validate(_parse_csv_records(records))


def _parse_to_sink(sink: Sink, records: DataFrame) -> DataFrame:
    """Send records to ``sink`` as typed rows, validating headers in the same pass."""
    observation = Observation()
    raw_df = _parse_csv_records(
        records.observe(observation, _first_invalid_header_file()), "pending"
    )
    # Pending rows have not been parsed yet, so do not flag them as invalid.
    error_cols = {
        name: expr(f"if(pending IS NULL, {name}, NULL)")
        for name in ("problem", "record")
    }
    pending_df = sink(_cast_and_validate(raw_df, "pending").withColumns(error_cols))
    _raise_on_invalid_header(observation.get["file_name"])
    return pending_df


def _cast_and_validate(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Cast fields to their declared types and record the first failed check in ``problem``."""
    casts = {
        "usage_date": extract_date("raw.usage_date"),
        "tags": from_json("raw.tags", _COLUMNS["tags"]),
        "usage_quantity": parse_decimal("raw.usage_quantity", AMOUNT_TYPE),
        "net_amortized_cost": parse_decimal("raw.net_amortized_cost", AMOUNT_TYPE),
        "posted_at": expr("try_cast(raw.posted_at AS timestamp)"),
    }
    checks = {
        "unclosed quote": "is_cut_off",
        "wrong number of fields": "misshapen IS NOT NULL",
        **{
            f"invalid {name}": f"{name} IS NULL AND raw.{name} IS NOT NULL"
            for name in casts
        },
        **{f"missing {name}": f"{name} IS NULL" for name in _REQUIRED},
    }
    return (
        raw_df.withColumn("raw", struct(*_COLUMNS))
        .withColumns(casts)
        .withColumn("problem", first_matching_label(checks))
        .selectExpr(
            *_COLUMNS,
            "problem",
            "if(problem IS NULL, NULL, coalesce(misshapen, to_json(raw))) AS record",
            *passthrough_cols,
        )
    )


def _first_invalid_header_file() -> Column:
    """Build an aggregate expression for the first ``file_name`` with an invalid header."""
    header_pattern = ",".join(f'(?:{name}|"{name}")' for name in _COLUMNS)
    is_invalid = col("is_header") & ~col("record").rlike(f"(?i)^{header_pattern}$")
    return F.min(when(is_invalid, col("file_name"))).alias("file_name")


def _raise_on_invalid_header(invalid_file: str | None) -> None:
    if invalid_file:
        raise InputError(f"the header of {invalid_file} is not {','.join(_COLUMNS)}")


def _parse_csv_records(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse non-header records into the declared columns."""
    fields = from_csv("record", lit(_RAW_SCHEMA), _CSV_OPTIONS).alias("fields")
    return (
        records.where("NOT is_header")
        .select("record", "is_cut_off", fields, *passthrough_cols)
        .select("is_cut_off", "record", "fields.*", *passthrough_cols)
        .withColumn("misshapen", expr("if(is_cut_off, record, misshapen)"))
    )


def write_billing_export(billing_df: DataFrame, path: str) -> None:
    """Write rows to a new folder as CSV that round-trips through ``read_billing_export``."""
    export_df = billing_df.select(*_COLUMNS).withColumn("tags", to_json("tags"))
    export_df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    )
