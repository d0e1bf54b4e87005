"""Paths on any Spark-supported file system, with the storage options needed to access them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import urlencode

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from forgelake.session import file_listing_settings, session_defaults

_ARROW_OPTION_PREFIX = "arrow."


def get_input_files(df: DataFrame) -> list[str]:
    """Return the input files of a scan, avoiding the per-file JVM round trip of ``DataFrame.inputFiles``."""
    return _java_paths_to_strings(df.sparkSession, df._jdf.inputFiles())


def _java_paths_to_strings(spark: SparkSession, java_paths: JavaObject) -> list[str]:
    """Convert a JVM array of paths to Python strings, fetching all elements in one call."""
    joined = (
        _java_class(spark, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(java_paths)
        .mkString("\0")
    )
    return joined.split("\0") if joined else []


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return JavaClass(name, spark.sparkContext._gateway._gateway_client)


@dataclass(frozen=True)
class Location:
    """A file or folder path with its storage options.

    ``options`` are storage settings such as credentials, passed to every Spark reader and writer for this
    location. Options named ``arrow.*`` configure the Arrow file system that tasks use to write and list
    individual files.
    """

    spark: SparkSession = field(repr=False)
    path: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __truediv__(self, name: str) -> Location:
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return replace(self, path=self.hadoop()[1].getParent().toString())

    def read(
        self,
        file_format: str,
        schema: StructType | str | None = None,
        entries: Sequence[str] | None = None,
        **options: str,
    ) -> DataFrame:
        """Read all files at this location, or only the relative paths or globs in ``entries``."""
        paths = (
            [self.path]
            if entries is None
            else [(self / entry).path for entry in entries]
        )
        with session_defaults(self.spark, file_listing_settings(self.spark)):
            return self.spark.read.options(**self.options).load(
                paths, file_format, schema, **options
            )

    def stream(self, file_format: str, schema: str, **options: str) -> DataFrame:
        """Read this location as a stream that picks up new files as they arrive."""
        with session_defaults(self.spark, file_listing_settings(self.spark)):
            return self.spark.readStream.options(**self.options).load(
                self.path, file_format, schema, **options
            )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` configured with the storage options."""
        return df.write.options(**self.options)

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def make_folder(self) -> None:
        """Create the folder and its parents if they don't exist."""
        file_system, path = self.hadoop()
        file_system.mkdirs(path)

    def overlaps(self, other: Location) -> bool:
        """Return whether the two paths are equal or one contains the other."""
        self_path, other_path = (
            f"{location.hadoop()[1].toString().rstrip('/')}/"
            for location in (self, other)
        )
        return self_path.startswith(other_path) or other_path.startswith(self_path)

    def count_matches(self, pattern: str) -> int:
        """Count the paths in this folder that match a Hadoop glob."""
        return len(self._statuses(pattern))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a Hadoop glob, relative to this folder."""
        statuses = self._statuses(pattern)
        if not statuses:
            return []
        paths = _java_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        prefix = f"{self.hadoop()[1].toString()}/"
        return sorted(
            path.removeprefix(prefix)
            for path in _java_paths_to_strings(self.spark, paths)
        )

    def write_text(self, text: str) -> None:
        """Overwrite a small metadata file with ``text``."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Overwrite a small file with ``content``."""
        file_system, path = self.hadoop()
        stream = file_system.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small metadata file, returning an empty string if it doesn't exist."""
        file_system, path = self.hadoop()
        if not file_system.exists(path):
            return ""
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def arrow_uri(self) -> str:
        """Return this location as a URI for ``pyarrow.fs.FileSystem.from_uri``."""
        scheme, _, rest = self.hadoop()[1].toUri().toASCIIString().partition(":")
        arrow_options = {
            key.removeprefix(_ARROW_OPTION_PREFIX): value
            for key, value in self.options.items()
            if key.startswith(_ARROW_OPTION_PREFIX)
        }
        uri = f"{'s3' if scheme == 's3a' else scheme}:{rest}"
        return f"{uri}?{urlencode(arrow_options)}" if arrow_options else uri

    def hadoop(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop file system and fully qualified path for this location."""
        hadoop_conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        if self.options:
            hadoop_conf = _java_class(
                self.spark, "org.apache.hadoop.conf.Configuration"
            )(hadoop_conf)
            for key, value in self.options.items():
                hadoop_conf.set(key, value)
        path = _java_class(self.spark, "org.apache.hadoop.fs.Path")(self.path)
        file_system = path.getFileSystem(hadoop_conf)
        return file_system, file_system.makeQualified(path)

    def _statuses(self, pattern: str) -> Sequence[JavaObject]:
        file_system, path = (self / pattern).hadoop()
        return file_system.globStatus(path) or []
