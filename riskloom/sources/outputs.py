"""Storage for a job's output datasets, models and reports."""

import json
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType

from riskloom.sources import files
from riskloom.sources.scratch import new_scratch_path

# CSV is untyped, so the schema is saved in a sidecar file once the report is complete.
_CSV_SCHEMA = "_SCHEMA"
_COUNTS = "_COUNTS"

FORMATS = ("parquet", "csv")
CSV_COMPRESSIONS = ("none", "gzip")


@dataclass(frozen=True)
class Destination:
    """An output folder and its file format. Every job accepts one in place of a path.

    Models and nested or partitioned datasets are not supported as CSV and are always written as Parquet.

    Attributes:
        csv_compression: ``none`` or ``gzip``. If unset, CSV is uncompressed unless the job has its own default.
    """

    folder: str | None
    file_format: str = "parquet"
    csv_compression: str | None = None

    def __post_init__(self) -> None:
        if self.file_format not in FORMATS:
            raise ValueError(
                f"The format must be one of {', '.join(FORMATS)}, not {self.file_format!r}"
            )
        if self.csv_compression not in (None, *CSV_COMPRESSIONS):
            raise ValueError(
                f"The compression must be {' or '.join(CSV_COMPRESSIONS)}, not {self.csv_compression!r}"
            )


class Outputs:
    """Reader and writer for named datasets in a folder, which defaults to a new scratch path in shared storage.

    Every ``write`` method overwrites existing output and returns the rows as read back from storage.
    """

    def __init__(
        self, spark: SparkSession, folder: str | Destination | None = None
    ) -> None:
        destination = folder if isinstance(folder, Destination) else Destination(folder)
        self.spark = spark
        self.folder = (
            str(destination.folder).rstrip("/")
            if destination.folder
            else new_scratch_path(spark, "output")
        )
        self.file_format = destination.file_format
        self.csv_compression = destination.csv_compression

    def path(self, name: str) -> str:
        """Return the path of the named dataset."""
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a dataset or report, raising if it is missing or incomplete."""
        schema_path = f"{self.path(name)}/{_CSV_SCHEMA}"
        if files.exists(self.spark, schema_path):
            return files.read_csv(
                self.spark,
                self.path(name),
                files.read_text(self.spark, schema_path),
                keep_empty=True,
            )
        return files.read_table(self.spark, self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a dataset in the configured format, falling back to Parquet if it is nested or partitioned."""
        is_flat = not partition_by and all(
            isinstance(field.dataType, AtomicType) for field in df.schema
        )
        if self.file_format == "csv" and is_flat:
            return self.write_csv(name, df)
        return files.write_table(df, self.path(name), partition_by)

    def write_partitions(
        self, name: str, df: DataFrame, partition_by: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` and return the full dataset."""
        writer = files.replacing(df).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition_by).parquet(self.path(name))
        files.mark_complete(self.spark, self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(df.columns)
        )

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report as CSV with a header and a schema sidecar file."""
        files.write_csv(df, self.path(name), self.csv_compression)
        files.write_text(
            self.spark, f"{self.path(name)}/{_CSV_SCHEMA}", df.schema.toDDL()
        )
        return self.read(name)

    def write_json(self, name: str, df: DataFrame) -> DataFrame:
        """Write a dataset as JSON Lines."""
        files.replacing(df).option("ignoreNullFields", "false").json(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .option("mode", "FAILFAST")
            .json(self.path(name))
        )

    def report_counts(self, name: str, counts: Mapping[str, int]) -> None:
        """Print the counts collected during a write to stderr and save them with the dataset."""
        print(
            f"{name}: {', '.join(f'{metric}: {count}' for metric, count in counts.items())}",
            file=sys.stderr,
        )
        files.write_text(self.spark, f"{self.path(name)}/{_COUNTS}", json.dumps(counts))

    def counts(self, name: str) -> dict[str, int]:
        """Read the counts saved by :meth:`report_counts` for a dataset."""
        return json.loads(files.read_text(self.spark, f"{self.path(name)}/{_COUNTS}"))
