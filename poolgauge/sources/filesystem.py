"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop FileSystem, so paths resolve the same way as in `spark.read`,
whether they are local, on HDFS or in an object store.
"""

from contextlib import closing

from pyspark.sql import SparkSession

_SEPARATOR = "\0\0"


class Location:
    """A file or directory path and the Hadoop FileSystem it resolves to."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self.file_system.exists(self.hadoop_path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        statuses = self.file_system.globStatus(self.hadoop_path.suffix(f"/{pattern}"))
        if not statuses:
            return []
        # Fetch the paths from the JVM as one string; a Py4J call per path would be far slower.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString(_SEPARATOR)
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:])
            for path in joined_paths.split(_SEPARATOR)
        )

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self.file_system.mkdirs(self.hadoop_path)

    def create(self, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        with closing(self.file_system.create(self.hadoop_path, False)) as stream:
            stream.write(text.encode())

    def move_to(self, target: "Location") -> None:
        """Rename to `target`, which must not already exist."""
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"could not move {self.hadoop_path} to {target.hadoop_path}")

    def remove(self) -> None:
        """Delete the path recursively. Callers must only delete paths this process created."""
        self.file_system.delete(self.hadoop_path, True)

    def read_text(self) -> str:
        """Return the contents of a small file as a string."""
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return stream.readAllBytes().decode()
