"""Detect already-processed batches so that retries are idempotent.

A batch's fingerprint depends on its row values but not on row order. It is stored in the table's
marks, so retrying the same batch is a no-op, while a batch with added or corrected rows is
reprocessed.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, isnull, xxhash64

from viewledger.sources.warehouse import Marks, Table


class BatchSource(IntEnum):
    """The source of a batch. For the same run date, the lower value counts as the older batch."""

    STAGED = 0
    LANDED = 1


@dataclass(frozen=True)
class Batches:
    """Batches from a single source, with one fingerprint per run date."""

    source: BatchSource
    fingerprints: Mapping[date, str]

    @property
    def days(self) -> list[date]:
        """The run dates, oldest first."""
        return sorted(self.fingerprints)

    @property
    def periods(self) -> list[str]:
        """The batches' partition values in a table partitioned by run date."""
        return [day.isoformat() for day in self.days]

    @property
    def marks(self) -> Marks:
        """The metadata a table records once these batches have been applied."""
        return {
            mark_name(day, self.source): self.fingerprints[day] for day in self.days
        }


def row_hash(*columns: str) -> Column:
    """Return a 64-bit hash of a row's values."""
    # xxhash64 skips nulls, so without the null flags (x, null) and (null, x) would collide.
    return xxhash64(*columns, *map(isnull, columns))


def fingerprint(*columns: str) -> Column:
    """Return an aggregate that computes an order-independent checksum of a group's rows."""
    return concat_ws(":", count("*"), F.sum(row_hash(*columns).cast("decimal(38,0)")))


def mark_name(run_date: date, source: BatchSource) -> str:
    """Return the key in a table's marks for the batch with this run date and source."""
    return f"{run_date} {source.name.lower()}"


def get_processed_batches(table: Table) -> dict[str, date]:
    """Return the run date of every batch in the table's marks, keyed by fingerprint."""
    parsed_marks = (
        (name.partition(" "), digest) for name, digest in table.marks.items()
    )
    return {
        digest: date.fromisoformat(day)
        for (day, _, source), digest in parsed_marks
        if source.upper() in BatchSource.__members__
    }


def get_pending_batches(table: Table, staged_df: DataFrame) -> Batches:
    """Return the batches in ``staged_df`` that are new or have changed since they were applied."""
    digests = (
        staged_df.groupBy("run_date").agg(fingerprint(*staged_df.columns)).collect()
    )
    processed = get_processed_batches(table)
    return Batches(
        BatchSource.STAGED,
        {day: digest for day, digest in digests if digest not in processed},
    )
