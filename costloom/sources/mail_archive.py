"""Read a JSON Lines mail archive with one nested message or standalone attachment per line."""

from pyspark.sql import DataFrame, SparkSession

from costloom.functions.json_text import is_single_json_object, parse_json
from costloom.sources.filesystem import STRICT_READ_OPTIONS
from costloom.sources.schemas import SCHEMAS, to_ddl

# Required fields for each archive table.
MAIL_TABLES = {
    "mail_message": ("message_id", "internal_date_ms"),
    "mail_attachment": ("message_id", "attachment_id"),
}


def read_mail_archive(
    spark: SparkSession, path: str, table: str = "mail_message"
) -> DataFrame:
    """Parse each non-blank line into a row of ``table``, with its ``source_file``.

    ``unreadable_line`` holds the raw text of a line that is not a single complete JSON object, does
    not match the schema or lacks a required field. It is null for valid lines.
    """
    schema_ddl = to_ddl({**SCHEMAS[table], "misfit": "string"})
    not_null_checks = (f"parsed.{name} IS NOT NULL" for name in MAIL_TABLES[table])
    is_valid = " AND ".join(["is_object", "parsed.misfit IS NULL", *not_null_checks])
    return (
        spark.read.options(**STRICT_READ_OPTIONS)
        .text(path)
        .selectExpr("value", "_metadata.file_path AS source_file")
        .where(r"value RLIKE r'\S'")
        .withColumn(
            "parsed",
            parse_json("value", schema_ddl, columnNameOfCorruptRecord="misfit"),
        )
        .withColumn("is_object", is_single_json_object("value"))
        .selectExpr(
            *(f"parsed.{name}" for name in SCHEMAS[table]),
            "source_file",
            f"if({is_valid}, NULL, value) AS unreadable_line",
        )
    )
