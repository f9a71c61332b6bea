"""Versioned Parquet tables with atomic commits.

Spark cannot update Parquet in place, and overwriting a directory deletes the old rows before the
new ones exist. Each write therefore goes to a new directory and is committed by a small versioned
manifest that lists the table's current directories::

    <table>/data/<write id>/period=2025-03-01/part-....parquet
    <table>/versions/0000000002.json

A failed write leaves only an unreferenced directory. Tables are partitioned by period (day or
month), so an update rewrites the affected partitions and reuses the rest by reference. Nothing is
ever deleted; ``Table.unused_folders`` lists the directories a retention job can remove.

Each manifest also stores commit markers (``marks``): key-value pairs identifying the batches
already applied. Data and markers are committed together, so a restarted job knows exactly which
writes are still pending. Each table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    substring,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from viewledger.scratch import create_scratch_dir
from viewledger.sources.files import Location, repartition_with_salt, partitioned_writer

Marks = Mapping[str, str]

# Partition values are ISO date prefixes; the grain is the prefix length.
BY_DAY = len("YYYY-MM-DD")
BY_MONTH = len("YYYY-MM")

_PERIOD = "period"
_UNDATED = "0000"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and optional date or timestamp column to partition by.

    Rows matching the SQL predicate ``settled`` rarely change and are partitioned by month.
    """

    name: str
    schema: str
    dated_by: str | None = None
    grain: int = BY_DAY
    settled: str = "false"

    @property
    def columns(self) -> list[str]:
        """The column names."""
        return StructType.fromDDL(self.schema).names

    def period(self) -> Column:
        """Return each row's partition value. Null dates map to a sentinel that sorts first."""
        iso_date = col(self.dated_by).cast("date").cast("string")
        grain = when(expr(self.settled), BY_MONTH).otherwise(self.grain)
        return coalesce(substring(iso_date, 1, grain), lit(_UNDATED))

    def period_of(self, day: date) -> str:
        """Return the partition value for a date."""
        return day.isoformat()[: self.grain]

    def periods_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``df``. The date range bounds their count."""
        return sorted(
            period for (period,) in df.select(self.period()).distinct().collect()
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by period to match the layout of data read from the table."""
        return repartition_with_salt(
            df.withColumn(_PERIOD, self.period()), _PERIOD
        ).drop(_PERIOD)


class Table:
    """A snapshot of a table's latest version, as of when it was opened or last written.

    A table with no commits reads from its ``initial`` rows, and the first write copies any of
    them that it does not overwrite.
    """

    def __init__(
        self, location: Location, spec: TableSpec, initial: DataFrame | None = None
    ):
        self.spec = spec
        self._folder = location
        self._schema = StructType.fromDDL(spec.schema)
        self._versions = location / "versions"
        self._state = {"version": 0, "folders": [], "marks": {}}
        self._initial = initial
        if latest_manifest := self._versions.last_match("[0-9]*.json"):
            self._state = json.loads(latest_manifest.read_text())
            self._initial = None

    @property
    def marks(self) -> Marks:
        """The commit markers of all writes so far, with the latest value for each key."""
        return self._state["marks"]

    @property
    def periods(self) -> set[str]:
        """The partition values that have been written."""
        return {_parse_period(name) for name in self._state["folders"]}

    @property
    def is_initial(self) -> bool:
        """Whether reads still scan all the ``initial`` rows, with no partition pruning."""
        return self._initial is not None

    def has(self, marks: Marks | None) -> bool:
        """Return whether a write with these markers has already been committed."""
        return bool(marks) and marks.items() <= self.marks.items()

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table. Later writes do not affect the result."""
        if self._initial is not None:
            df = self._initial.to(self._schema)
            return (
                df if periods is None else df.where(self.spec.period().isin(*periods))
            )
        folders = self._state["folders"]
        return self._scan(
            [
                name
                for name in folders
                if periods is None or _parse_period(name) in periods
            ]
        )

    def read_from(self, start_date: date) -> DataFrame:
        """Read rows dated on or after ``start_date``, pruning earlier partitions."""
        periods = {
            period
            for period in self.periods
            if period >= start_date.isoformat()[: len(period)]
        }
        df = self.read(periods if self._initial is None else None)
        lower_bound = lit(start_date).cast(self._schema[self.spec.dated_by].dataType)
        return df.where(col(self.spec.dated_by) >= lower_bound)

    def read_shared_with(self, other: "Table") -> DataFrame:
        """Read the data directories shared with another version of this table."""
        other_folders = set(other._state["folders"])
        return self._scan(
            [name for name in self._state["folders"] if name in other_folders]
        )

    def read_apart_from(self, other: "Table") -> DataFrame:
        """Read the data directories not in ``other``: those changed between the two versions."""
        if self._initial is not None:
            return self.read()
        other_folders = set(other._state["folders"])
        return self._scan(
            [name for name in self._state["folders"] if name not in other_folders]
        )

    def follow(self, files_per_batch: int) -> DataFrame:
        """Stream a partitioned table's current rows and all rows written later."""
        reader = self._folder.spark.readStream.option(
            "maxFilesPerTrigger", files_per_batch
        )
        stream_df = reader.schema(self._schema).parquet(
            f"{self._folder.path}/data/*/{_PERIOD}=*"
        )
        if not self._state["version"]:
            return stream_df
        commit_time_ms = (
            self._versions / _version_filename(self._state["version"])
        ).modified_millis()
        folder = regexp_extract("_metadata.file_path", "(data/[^/]+/[^/]+)/[^/]+$", 1)
        is_new_file = unix_millis("_metadata.file_modification_time") >= commit_time_ms
        return stream_df.where(folder.isin(self._state["folders"]) | is_new_file)

    def copy_initial(self) -> None:
        """Materialise the initial rows before the first write to enable partition pruning.

        The copy is committed with that write.
        """
        if self._initial is not None:
            folders = self._write(self.read(), gather=True)
            self._state, self._initial = {**self._state, "folders": folders}, None

    def append(
        self, df: DataFrame, marks: Marks | None = None, gather: bool = True
    ) -> None:
        """Append rows, unless ``marks`` are already committed."""
        self.replace(df, periods=(), marks=marks, gather=gather)

    def replace(
        self,
        df: DataFrame,
        periods: Collection[str] | None = None,
        marks: Marks | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite the given partitions or the whole table, unless ``marks`` are committed.

        With ``gather=False`` the shuffle is skipped and each task writes one file per period it
        holds. Use this when the data is already partitioned by period or spans few periods.
        """
        if self.has(marks):
            return
        df, retained_folders = df.to(self._schema), []
        if periods is not None:
            retained_folders = self._folders_outside(periods)
            if self._initial is not None:
                df = df.unionByName(
                    self.read().where(~self.spec.period().isin(*periods))
                )
        self._publish(retained_folders + self._write(df, gather), marks)

    def replace_days(
        self,
        df: DataFrame,
        days: Sequence[date],
        marks: Marks | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite ``days`` in a table partitioned by day. All rows must fall on those days.

        A single day is written directly to its partition directory, avoiding a shuffle.
        """
        periods = [self.spec.period_of(day) for day in days]
        if len(periods) != 1 or self._initial is not None:
            self.replace(df, periods, marks, gather)
        elif not self.has(marks):
            folder = f"{_new_data_path()}/{_PERIOD}={periods[0]}"
            df.to(self._schema).write.parquet(f"{self._folder.path}/{folder}")
            self._publish([*self._folders_outside(periods), folder], marks)

    def unused_folders(self) -> list[str]:
        """List the data directories that were superseded, or orphaned by a failed write."""
        write_ids = (self._folder / "data").names()
        all_folders = {
            name
            for write_id in write_ids
            for name in self._folders_of(f"data/{write_id}")
        }
        unused = all_folders.difference(self._state["folders"])
        return [f"{self._folder.path}/{name}" for name in sorted(unused)]

    def _folders_outside(self, periods: Collection[str]) -> list[str]:
        return [
            name
            for name in self._state["folders"]
            if _parse_period(name) not in periods
        ]

    def _publish(self, folders: list[str], marks: Marks | None) -> None:
        version = self._state["version"] + 1
        manifest = {
            "version": version,
            "folders": folders,
            "marks": {**self.marks, **(marks or {})},
        }
        self._versions.publish_text(
            _version_filename(version), json.dumps(manifest, indent=1)
        )
        self._state, self._initial = manifest, None

    def _scan(self, folders: list[str]) -> DataFrame:
        spark = self._folder.spark
        if not folders:
            return empty_dataframe(spark, self.spec.schema)
        paths = (f"{self._folder.path}/{name}" for name in folders)
        return spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame, gather: bool) -> list[str]:
        writer = df.write
        if self.spec.dated_by:
            period_df = df.withColumn(_PERIOD, self.spec.period())
            writer = (
                partitioned_writer(period_df, _PERIOD)
                if gather
                else period_df.write.partitionBy(_PERIOD)
            )
        data_path = _new_data_path()
        writer.parquet(f"{self._folder.path}/{data_path}")
        return self._folders_of(data_path)

    def _folders_of(self, data_path: str) -> list[str]:
        if self.spec.dated_by is None:
            return [data_path]
        return [f"{data_path}/{name}" for name in (self._folder / data_path).names()]


class Warehouse:
    """A directory of tables. Defaults to a temporary one that lasts until the process exits."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Location(spark, path or create_scratch_dir(spark, "warehouse"))

    def table(self, spec: TableSpec, initial: DataFrame | None = None) -> Table:
        """Open a table. If it does not exist yet, it starts empty or is seeded from ``initial``."""
        return Table(self.folder / spec.name, spec, initial)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimiser recognises as an empty relation."""
    null_struct = lit(None).cast(StructType.fromDDL(schema)).alias("row")
    return spark.range(1).select(null_struct).select("row.*").limit(0)


def _version_filename(version: int) -> str:
    return f"{version:010d}.json"


def _new_data_path() -> str:
    return f"data/{uuid.uuid4().hex}"


def _parse_period(folder: str) -> str:
    return folder.partition(f"{_PERIOD}=")[2]
