"""Read and write folders of usage CSV files."""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from costloom.sources.filesystem import Folder, read_lines


def read_usage_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder with ``read_lines``, tagging each line with its file's base name."""
    return read_lines(spark, folder, "file_name")


def get_file_names(lines: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each ``read_usage_lines`` input file, including empty files."""
    names = [unquote(uri.rpartition("/")[2]) for uri in lines.inputFiles()]
    return lines.sparkSession.createDataFrame(
        pa.table({"file_name": pa.array(names, pa.string())})
    )


def write_usage_folder(files: DataFrame, folder: str) -> int:
    """Write each row's bytes to a file in a new folder on the executors and return the file count.

    Each file is written to a hidden temporary path and then renamed, so a retried or speculative
    task never leaves a partially written output file.
    """
    target = Folder(files.sparkSession, folder)
    target.create()
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    uri = re.sub("^s3a:", "s3:", target.uri())

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if "/" in name or name.startswith((".", "_")):
                    raise ValueError(f"not a plain file name: {name!r}")
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{name}")
            yield batch.select(["file_name"])

    return (
        files.select("file_name", "content")
        .mapInArrow(write_files, "file_name string")
        .count()
    )
