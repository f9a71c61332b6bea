"""File system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id

_SALT_BUCKETS_PER_PARTITION = 16


def partitioned_writer(df: DataFrame, partition_column: str) -> DataFrameWriter:
    """Return a writer that partitions the output by ``partition_column``.

    Without a shuffle, each task would write a file per output partition. Repartitioning by the
    column alone would send the largest partition to a single task. Salting spreads each value over
    a few buckets, which Spark then coalesces if they are small and splits if they are large.
    """
    return repartition_with_salt(df, partition_column).write.partitionBy(
        partition_column
    )


def repartition_with_salt(df: DataFrame, partition_column: str) -> DataFrame:
    """Rebalance by ``partition_column`` and a salt, spreading each value over a few buckets."""
    salted = df.withColumn("_lane", spark_partition_id() % _SALT_BUCKETS_PER_PARTITION)
    return salted.hint("rebalance", partition_column, "_lane").drop("_lane")


class Location:
    """A path on any Hadoop-compatible file system, such as HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._system.isFile(self._path)

    def modified_millis(self) -> int:
        """Return the file's modification time in milliseconds since the Unix epoch."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, excluding hidden ones that Spark ignores."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_match(self, pattern: str) -> "Location | None":
        """Return the lexicographically last glob match under this directory, or None."""
        matches = self._system.globStatus((self / pattern)._path)
        return (
            Location(self.spark, matches[len(matches) - 1].getPath())
            if matches
            else None
        )

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory. It must not already exist."""
        tmp_file = self / f"_{uuid.uuid4().hex}"
        stream = self._system.create(tmp_file._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        tmp_file.move_to(self / name)

    def move_to(self, target: "Location") -> None:
        """Rename this file to ``target``, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(
                f"{target.path} was written by someone else in the meantime"
            )

    def create_temporary_folder(self) -> None:
        """Create this directory and mark it for deletion on exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
