"""Directories on any Hadoop file system that hold a job's tables and small JSON metadata files."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from propensity.runtime import run_concurrently, make_scratch_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Folder:
    """A directory whose entries are accessed by name. The directory itself is never overwritten or deleted."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.root.rstrip('/')}/{name}"

    def child(self, name: str) -> "Folder":
        """Return the subdirectory ``name``."""
        return Folder(self.spark, self.path(name))

    def is_file(self) -> bool:
        """Return whether the root path is a file rather than a directory."""
        fs, path = self._locate(self.root)
        return fs.getFileStatus(path).isFile()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        fs, path = self._locate(self.root)
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        fs, path = self._locate(self.path(pattern))
        return len(fs.globStatus(path) or ())

    def writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        """Return a writer that overwrites the table ``name``; raise ``FileExistsError`` if it holds non-Spark files."""
        table_dir = self.child(name)
        if table_dir.count("*") > table_dir.count(
            "{part-*,_*,.*crc,.spark-staging-*,*=*}"
        ):
            raise FileExistsError(
                f"{table_dir.root} holds files that are not part of a table"
            )
        return df.write.mode("overwrite").options(
            path=table_dir.root, partitionOverwriteMode="static"
        )

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the Parquet table ``name`` with ``df`` and return a DataFrame that reads the written files."""
        self.writer(name, df).partitionBy(*partition_by).format("parquet").save()
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(df.columns)
        )

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write several independent tables concurrently."""

        def write_table(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark, *[partial(write_table, name) for name in builders]
                ),
            )
        )

    def read(self, name: str) -> DataFrame:
        """Read the Parquet table ``name``."""
        return self.spark.read.parquet(self.path(name))

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file from the driver."""
        fs, path = self._locate(self.path(name))
        with closing(fs.create(path, True)) as stream:
            stream.write(content)

    def read_bytes(self, name: str) -> bytes:
        """Read a small file on the driver; return empty bytes if it is missing or fails the file system's checksum."""
        fs, path = self._locate(self.path(name))
        if not fs.exists(path):
            return b""
        try:
            with closing(fs.open(path)) as stream:
                return bytes(stream.readAllBytes())
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in (
                "ChecksumException",
                "EOFException",
            ):
                return b""
            raise

    def write_note(self, name: str, content: Any) -> None:
        """Write a small value to ``<name>.json``."""
        self.write_bytes(f"{name}.json", json.dumps(content, indent=1).encode())

    def read_note(self, name: str) -> Any:
        """Read ``<name>.json``; return None if it is missing or was truncated by an interrupted write."""
        try:
            return json.loads(self.read_bytes(f"{name}.json"))
        except json.JSONDecodeError:
            return None

    def report(self, name: str, **metrics: Any) -> None:
        """Log run metrics and write them to ``<name>.json``."""
        log.info("%s: %s", name, metrics)
        self.write_note(name, metrics)

    def _locate(self, location: str) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> Folder:
    """Return a job's output folder: ``output`` if given, else a new one in the shared scratch space."""
    folder = Folder(spark, output or make_scratch_path(spark, job_name))
    log.info("%s writes to %s", job_name, folder.root)
    return folder
