"""Load a day's staged batches into an external SQL warehouse over JDBC."""

import logging
import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from viewledger.settings import DEFAULT_RUN_DAY
from viewledger.sources.inputs import read_input

logger = logging.getLogger(__name__)

URL_SETTING = "spark.viewledger.jdbc.url"

# Maps each staged table to its target table in the external warehouse.
TARGET_TABLES = {"staged_videos": "videos_stg", "staged_subscribers": "subscribers_stg"}

_LOAD_ATTEMPTS = 3
_ROWS_PER_INSERT = 10_000


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``properties`` holds credentials and any Spark JDBC options."""

    url: str = field(repr=False)
    schema: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession, schema: str | None = None) -> "Database":
        """Return the database configured by ``spark.viewledger.jdbc.url``.

        If it is unset, local mode falls back to an in-memory Derby database for trial runs. Other
        modes raise an error, because separate executor processes could not access that database.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(url, schema)
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach."
            )
        logger.warning(
            "%s is not set: loading into a trial database in memory.", URL_SETTING
        )
        return cls(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", schema)

    def replace(self, table: str, df: DataFrame) -> None:
        """Atomically overwrite a table with ``df``, using a bounded number of parallel connections.

        Rows are written to a temporary table and then copied to the target in a single transaction,
        so readers never see a partial load and a failed load leaves the data unchanged. Each task
        commits its own partition, so a task retried after its commit (e.g. on executor loss) inserts
        duplicates. The temporary table is therefore reloaded if its row count does not match.
        """
        spark = df.sparkSession
        expected_count = df.count()
        tmp_name = f"{table}_{uuid.uuid4().hex[:8]}"
        target_table = self._qualified(table)
        tmp_table = self._qualified(tmp_name)
        writer = df.repartition(self.connections).write.option(
            "batchsize", _ROWS_PER_INSERT
        )
        for name, mode in ((target_table, "append"), (tmp_table, "error")):
            df.limit(0).write.jdbc(self.url, name, mode, dict(self.properties))
        try:
            for _ in range(_LOAD_ATTEMPTS):
                writer.jdbc(self.url, tmp_table, "overwrite", dict(self.properties))
                if self.row_count(spark, tmp_name).first()[0] == expected_count:
                    insert_sql = f"INSERT INTO {target_table} SELECT * FROM {tmp_table}"
                    return self._transact(
                        spark, f"DELETE FROM {target_table}", insert_sql
                    )
            raise RuntimeError(
                f"{table} did not get its {expected_count} rows in {_LOAD_ATTEMPTS} loads"
            )
        finally:
            self._transact(spark, f"DROP TABLE {tmp_table}")

    def row_count(self, spark: SparkSession, table: str) -> DataFrame:
        """Push a row count down to the database and return it as a one-row, one-column DataFrame."""
        query = f"(SELECT COUNT(*) AS row_total FROM {self._qualified(table)}) counted"
        return spark.read.jdbc(self.url, query, properties=dict(self.properties))

    def _transact(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _qualified(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table


def load_external_warehouse(
    spark: SparkSession,
    data_dir: str,
    run_day: date = DEFAULT_RUN_DAY,
    database: Database | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Overwrite videos_stg and subscribers_stg in the database with one day's staged batches.

    If ``database`` is omitted, the session's configured database is used, with ``schema`` or its
    default schema. Returns the staged and loaded row counts for each table.
    """
    database = database or Database.of_session(spark, schema)

    def load_table(source: str, target: str) -> DataFrame:
        batch = read_input(spark, data_dir, source, run_day)
        database.replace(target, batch)
        return batch.agg(count("*").alias("staged_rows")).select(
            lit(target).alias("table_name"),
            lit(run_day).alias("run_date"),
            "staged_rows",
            database.row_count(spark, target)
            .scalar()
            .cast("long")
            .alias("loaded_rows"),
        )

    return reduce(
        DataFrame.union,
        (load_table(source, target) for source, target in TARGET_TABLES.items()),
    )
