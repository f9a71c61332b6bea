"""Export the staged batches to CSV losslessly.

Files are UTF-8 with a header and RFC 4180 quoting. Null is written as an empty field and the empty
string as "", so no null sentinel is needed. Each export is a versioned directory::

    <export_dir>/000002/staged_videos/run_date=2025-03-01/part-....csv
    <export_dir>/000002/CURRENT

An export is committed by moving the single CURRENT marker file from the previous version. Both
tables therefore switch atomically, and a partial export leaves the current version unchanged.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewledger.scratch import create_scratch_dir
from viewledger.session import run_concurrently
from viewledger.sources.files import Location, partitioned_writer
from viewledger.sources.inputs import SCHEMAS, STAGED_TABLES, read_input

_CURRENT_POINTER = "CURRENT"
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop when adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(spark: SparkSession, data_dir: str, export_dir: str) -> None:
    """Write both staged tables, partitioned by ``run_date``, as a new export version."""
    export_root = Location(spark, export_dir)
    version = (
        max((int(name) for name in export_root.names() if name.isdigit()), default=0)
        + 1
    )
    version_dir = export_root / f"{version:06d}"

    def write_table(table: str) -> None:
        writer = partitioned_writer(read_input(spark, data_dir, table), "run_date")
        writer.options(**_CSV_OPTIONS).csv(f"{version_dir.path}/{table}")

    run_concurrently(spark, *(partial(write_table, table) for table in STAGED_TABLES))
    if marker := export_root.last_match(f"[0-9]*/{_CURRENT_POINTER}"):
        marker.move_to(version_dir / _CURRENT_POINTER)
    else:
        version_dir.publish_text(_CURRENT_POINTER, "")


def read_export(spark: SparkSession, export_dir: str, table: str) -> DataFrame:
    """Read one table from the current export with its declared schema."""
    export_root = Location(spark, export_dir)
    version_dirs = (export_root / name for name in reversed(export_root.names()))
    current_dir = next(
        (path for path in version_dirs if (path / _CURRENT_POINTER).exists()), None
    )
    if current_dir is None:
        raise FileNotFoundError(f"{export_dir} holds no complete export")
    schema = StructType.fromDDL(SCHEMAS[table])
    # Spark reads "" as null by default, so set nullValue to a random string that is not in the data.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return (
        reader.schema(schema).csv(f"{current_dir.path}/{table}").select(*schema.names)
    )


def export_staging_csv(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export both staged tables as CSV and return ``staged_videos`` read back from the export."""
    export_dir = export_dir or create_scratch_dir(spark, "export")
    write_export(spark, data_dir, export_dir)
    return read_export(spark, export_dir, "staged_videos")
