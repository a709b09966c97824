"""Batch and streaming readers for a job's input tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.parsing import ISO_DATE, parse_amount, parse_date
from riskloom.session import run_concurrently
from riskloom.sources import files
from riskloom.sources.files import MissingDataError
from riskloom.sources.schemas import Table
from riskloom.sources.scratch import TINY_BYTES, estimated_bytes, is_broadcastable

# Supported extensions for a table's file or folder. Anything other than CSV is read as Parquet.
_FILE_EXTENSIONS = (".parquet", ".csv", "")

# Maps each declared type to the source types that can be cast to it without loss.
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_CASTABLE_TYPES = {
    "bigint": _INTEGER_TYPES,
    "double": (*_INTEGER_TYPES, "float", "decimal"),
    "string": (*_INTEGER_TYPES, "float", "double", "decimal", "date"),
    "timestamp_ntz": ("timestamp",),
}


@dataclass(frozen=True)
class Extract:
    """An input folder with custom read options. Every job accepts one in place of a path.

    Attributes:
        names: File or folder name overrides, keyed by declared table name.
        date_format: The pattern used to parse dates, such as ``dd/MM/yyyy``.
        one_record_per_line: Disables multiline CSV parsing so that files can be split across tasks.
            Only safe if no field contains a line break.
    """

    folder: str
    names: Mapping[str, str] = field(default_factory=dict)
    date_format: str = ISO_DATE
    one_record_per_line: bool = False


class SchemaError(ValueError):
    """Raised when a required input column is missing or a column has an incompatible type."""


def parse_columns(
    raw_df: DataFrame, table: Table, date_format: str = ISO_DATE
) -> DataFrame:
    """Parse a table's date and amount strings into dates and doubles. Invalid values become null."""
    dates = {name: parse_date(F.col(name), date_format) for name in table.date_texts}
    amounts = {name: parse_amount(F.col(name)) for name in table.amount_texts}
    return raw_df.withColumns(dates | amounts) if dates or amounts else raw_df


def create_empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's parsed schema."""
    columns = (
        F.lit(None).cast(dtype).alias(name) for name, dtype in table.columns.items()
    )
    return parse_columns(spark.range(0).select(*columns), table)


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    if source_type == target_type:
        return F.col(name)
    if source_type == "timestamp":
        return (
            F.to_utc_timestamp(name, F.current_timezone()).cast(target_type).alias(name)
        )
    if target_type.startswith("array"):
        return F.from_json(name, target_type).alias(name)
    return F.col(name).try_cast(target_type).alias(name)


def _conform_to_schema(df: DataFrame, table: Table, file_format: str) -> list[Column]:
    """Validate columns against the declared schema and return them cast and ordered to match it."""
    actual = {name: dtype.split("(")[0] for name, dtype in df.dtypes}
    errors = []
    for name, expected in table.columns.items():
        if name not in actual:
            if name not in table.optional:
                errors.append(f"{name} is missing")
        elif file_format != "csv" and actual[name] not in (
            expected,
            *_CASTABLE_TYPES.get(expected, ()),
        ):
            errors.append(f"{name} is {actual[name]} instead of {expected}")
    if errors:
        raise SchemaError(
            f"{table.name} does not match its declared schema: {'; '.join(errors)}"
        )
    return [
        _cast_column(name, actual[name], expected)
        for name, expected in table.columns.items()
        if name in actual
    ]


def _file_version() -> Column:
    """Return an identifier for a row's source file that changes whenever the file is rewritten."""
    modified_at = F.unix_micros("_metadata.file_modification_time")
    return F.concat_ws(
        " ", "_metadata.file_path", "_metadata.file_size", modified_at
    ).alias("file_version")


def _repartition_unsplittable(df: DataFrame) -> DataFrame:
    """Repartition data from unsplittable files to increase parallelism when the files are few or large."""
    spark, size = df.sparkSession, estimated_bytes(df)
    bytes_per_task = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    num_partitions = max(
        size // bytes_per_task,
        min(size // TINY_BYTES, spark.sparkContext.defaultParallelism),
    )
    return (
        df.repartition(num_partitions, F.xxhash64(*df.columns[:2]))
        if num_partitions > 2 * len(df.inputFiles())
        else df
    )


class Inputs:
    """Reader for the input tables in a folder. Each is a file or folder of Parquet, or of CSV with a header."""

    def __init__(self, spark: SparkSession, folder: str | Extract) -> None:
        self.spark = spark
        self.extract = folder if isinstance(folder, Extract) else Extract(str(folder))
        self.folder = str(self.extract.folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def require(self, *tables: Table) -> "Inputs":
        """Open and validate the tables up front, raising a single error that lists all missing ones."""
        missing = [self._name(table) for table in tables if self._find(table) is None]
        if missing:
            raise MissingDataError(
                f"Missing input in {self.folder}: {', '.join(missing)}"
            )
        run_concurrently(
            self.spark,
            *(
                partial(self.raw, table)
                for table in tables
                if table.name not in self._opened
            ),
        )
        return self

    def raw(self, table: Table) -> DataFrame:
        """Read a table in its declared schema, leaving date and amount strings unparsed.

        Files are listed only once, so every step of a job sees the same set of files.
        """
        if table.name not in self._opened:
            path, file_format = self._locate(table)
            df = self._reader(file_format).load(path)
            if file_format == "csv" and not self.extract.one_record_per_line:
                df = _repartition_unsplittable(df)
            self._opened[table.name] = df.select(
                _conform_to_schema(df, table, file_format)
            )
        return self._opened[table.name]

    def read(self, table: Table) -> DataFrame:
        """Read a table and parse its dates and amounts."""
        return parse_columns(self.raw(table), table, self.extract.date_format)

    def read_spread(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but rebalance small tables ahead of expensive per-row processing.

        A small table has only one or two row groups, which limits parallelism, so it is rebalanced
        by its ID column first. A large table has enough row groups and is not shuffled.
        """
        df = self.raw(table)
        return parse_columns(
            df.hint("rebalance", df.columns[0]) if is_broadcastable(df) else df,
            table,
            self.extract.date_format,
        )

    def stream(self, table: Table, files_per_batch: int) -> DataFrame:
        """Read and parse a table as a stream that ingests each file once, including files added later."""
        path, file_format = self._locate(table)
        reader = self.spark.readStream.format(file_format).schema(
            self._reader(file_format).load(path).schema
        )
        if files.is_file(self.spark, path):
            # The streaming file source requires a folder or a glob, so express a single file as a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        df = reader.options(
            **self._options(file_format), maxFilesPerTrigger=files_per_batch
        ).load(path)
        return parse_columns(
            df.select(_conform_to_schema(df, table, file_format)),
            table,
            self.extract.date_format,
        )

    def file_versions(self, table: Table) -> dict[str, str]:
        """Return a table's file paths keyed by ``file_version``, without opening the files."""
        return dict(self._listing(table).select(_file_version(), "path").collect())

    def read_files(self, table: Table, paths: Sequence[str]) -> DataFrame:
        """Like :meth:`read`, but read only the given files and add a ``file_version`` column."""
        if not paths:
            return create_empty_table(self.spark, table).withColumn(
                "file_version", F.lit("")
            )
        path, file_format = self._locate(table)
        path_options = {} if files.is_file(self.spark, path) else {"basePath": path}
        df = self._reader(file_format).options(**path_options).load(list(paths))
        versioned_df = df.select(
            *_conform_to_schema(df, table, file_format), _file_version()
        )
        return parse_columns(versioned_df, table, self.extract.date_format)

    def fingerprint(self, *tables: Table) -> int:
        """Return a hash that changes whenever a file in these tables is added, removed or rewritten."""
        return (
            self._listing(*tables)
            .agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
            .first()[0]
        )

    def _listing(self, *tables: Table) -> DataFrame:
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        return reader.load([self._locate(table)[0] for table in tables])

    def _options(self, file_format: str) -> dict[str, object]:
        return (
            files.CSV_OPTIONS | {"multiLine": not self.extract.one_record_per_line}
            if file_format == "csv"
            else {}
        )

    def _reader(self, file_format: str) -> DataFrameReader:
        return self.spark.read.format(file_format).options(**self._options(file_format))

    def _name(self, table: Table) -> str:
        return self.extract.names.get(table.name, table.name)

    def _find(self, table: Table) -> tuple[str, str] | None:
        for extension in _FILE_EXTENSIONS:
            path = f"{self.folder}/{self._name(table)}{extension}"
            if files.exists(self.spark, path):
                return path, "csv" if path.endswith(".csv") else "parquet"
        return None

    def _locate(self, table: Table) -> tuple[str, str]:
        location = self._find(table)
        if location is None:
            raise MissingDataError(
                f"Missing input in {self.folder}: {self._name(table)}"
            )
        return location
