"""File and directory operations on any file system accessible to the Spark session."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

# No file system allows this character in a name.
_NAME_SEPARATOR = "\0"
_MAX_PAGE_SIZE = 2**30


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = self._java_class("org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_empty_file(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._path, False).close()

    def write_number(self, number: int) -> None:
        stream = self._system.create(self._path, False)
        stream.writeLong(number)
        stream.close()

    def read_number(self) -> int:
        stream = self._system.open(self._path)
        try:
            return stream.readLong()
        finally:
            stream.close()

    def size_bytes(self) -> int:
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the direct children. Use only for small directories."""
        return sorted(next(self.pages_of_names(_MAX_PAGE_SIZE)))

    def pages_of_names(self, page_size: int, pattern: str = "*") -> Iterator[list[str]]:
        """Yield one or more pages of names matching the glob ``pattern``, including hidden ones."""
        glob_filter = self._java_class("org.apache.hadoop.fs.GlobFilter")(pattern)
        statuses = self._system.listStatus(self._path, glob_filter)
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        paths = self._java_class("scala.Predef").genericWrapArray(paths)
        for start in range(0, max(paths.length(), 1), page_size):
            # Fetch each page as one string to avoid several JVM calls per file.
            page = paths.slice(start, start + page_size).mkString(_NAME_SEPARATOR)
            yield [
                path.rpartition("/")[2] for path in page.split(_NAME_SEPARATOR) if path
            ]

    def merge_into(self, target: "Location") -> None:
        """Move data files to the same relative paths under ``target``, without overwriting.

        Safe to retry: after an interruption, a rerun moves the remaining files.
        """
        target.make_folder()
        for name in (name for name in self.names() if not name.startswith(("_", "."))):
            src, dst = self / name, target / name
            if not dst.exists():
                if not self._system.rename(src._path, dst._path):
                    raise OSError(f"Could not move {src.uri} to {dst.uri}.")
            elif self._system.getFileStatus(src._path).isDirectory():
                src.merge_into(dst)

    def _java_class(self, name: str):
        return getattr(self._spark._jvm, name)
