"""File system utilities and Parquet/CSV I/O for any Hadoop-compatible file system."""

from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# Spark writes this file last, so a folder without it is incomplete and must not be read.
_SUCCESS_MARKER = "_SUCCESS"

# UTF-8 CSV with a header and quotes escaped by doubling. Preserves line breaks and surrounding whitespace.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
}

# A value that never occurs in the data. Using it as nullValue stops Spark from reading "" as null.
_NULL_SENTINEL = chr(0xFFFF)


class MissingDataError(FileNotFoundError):
    """Raised when an input, dataset or saved model is missing or only partially written."""


def get_file_system_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = get_file_system_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file rather than a folder."""
    file_system, hadoop_path = get_file_system_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a dataset has a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/{_SUCCESS_MARKER}")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write the ``_SUCCESS`` marker, for write modes in which Spark does not create it."""
    write_text(spark, f"{path}/{_SUCCESS_MARKER}", "")


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct subfolders that have a ``_SUCCESS`` marker."""
    file_system, pattern = get_file_system_and_path(
        spark, f"{folder}/*/{_SUCCESS_MARKER}"
    )
    return sorted(
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or []
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a marker or a schema. An interrupted write may leave it empty."""
    file_system, hadoop_path = get_file_system_and_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text`."""
    file_system, hadoop_path = get_file_system_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def replacing(rows: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that creates a ``_SUCCESS`` marker on completion."""
    return rows.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows as Parquet, overwriting existing output, and read them back."""
    replacing(rows).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table written by :func:`write_table`, raising if it is missing or incomplete."""
    if not is_complete(spark, path):
        raise MissingDataError(f"No finished dataset at {path}")
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def write_csv(rows: DataFrame, path: str, compression: str | None = None) -> None:
    """Write rows as a folder of CSV files with headers, overwriting existing output."""
    writer = replacing(rows).options(
        **CSV_OPTIONS, lineSep="\n", timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    )
    writer.csv(path, compression=compression)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, keep_empty: bool = False
) -> DataFrame:
    """Read CSV with a header and an explicit schema. Quoted empty strings are null unless ``keep_empty`` is set."""
    if not exists(spark, path):
        raise MissingDataError(f"No CSV data at {path}")
    null_value = _NULL_SENTINEL if keep_empty else ""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, nullValue=null_value, mode="FAILFAST")
        .csv(path)
    )
