"""File operations missing from the DataFrame API, for any file system that Spark can read."""

import uuid
from collections.abc import Sequence
from functools import cache
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        qualified_uri = self._fs.makeQualified(self._path).toUri()
        return f"{qualified_uri.getScheme()}://{qualified_uri.getAuthority() or ''}{quote(qualified_uri.getPath())}"

    def make_folder(self) -> None:
        """Create this folder if it does not exist."""
        self._fs.mkdirs(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the folder does not exist."""
        return [entry.getPath().getName() for entry in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None if nothing matches."""
        entries = self._glob(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, text: str = "") -> None:
        """Atomically create a small file in this folder. Never overwrites an existing file."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        target = self / name
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(target)

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder to `target`, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(
                f"Cannot move {self.path} to {target.path}: is another run writing there?"
            )

    def _glob(self, pattern: str):
        return self._fs.globStatus((self / pattern)._path) or []


class TemporaryFolder(Location):
    """A folder created and owned by this run. It is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def read_max_from_footers(
    spark: SparkSession, folders: Sequence[str], column: str
) -> int | None:
    """Return the maximum of a `long` column from Parquet footer statistics, without scanning any rows."""
    jdf = (
        _get_footer_session(spark)
        .read()
        .schema(f"{column} long")
        .parquet(spark._jvm.PythonUtils.toSeq(folders))
    )
    return DataFrame(jdf, spark).agg(F.max(column)).first()[0]


@cache
def _get_footer_session(spark: SparkSession):
    """Return a session with the V2 reader, which aggregate pushdown requires, without affecting other reads."""
    # Python's `newSession` would also bind the caller's `RDD.toDF` to the new session.
    session = spark._jsparkSession.newSession()
    session.conf().set("spark.sql.sources.useV1SourceList", "")
    session.conf().set("spark.sql.parquet.aggregatePushdown", "true")
    return session
