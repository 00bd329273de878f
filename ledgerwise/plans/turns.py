"""Turns of writers that share one store: at most one writes a load at a time.

Before a writer may write load N it claims it.  A claim takes two steps, as in the
bakery algorithm: the writer first says that it is choosing, then takes a number
greater than all it sees.  The load belongs to the live claim with the smallest
(number, writer).  This needs no locks and no atomic operation of the file system,
only that a written file shows up in later listings.  Every claim is a small file
of its own, so writers never touch each other's files.

A claim older than ``lease`` counts no more, so a writer that died holds up the
others for that long only.  A restarted job of the same name takes its claim again.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from ledgerwise.sources.tables import path_exists, single_row

CLAIM_SCHEMA = StructType([
    StructField("writer", StringType()), StructField("number", LongType()), StructField("at", TimestampNTZType())])
PAUSE_SECONDS = 0.5


class Turns:
    def __init__(self, spark: SparkSession, folder: str, lease: dt.timedelta):
        self.spark = spark
        self.folder = folder
        self.lease = lease

    def _write(self, load_id: int, writer: str, number: int | None) -> None:
        row = [writer, number, dt.datetime.now(dt.UTC).replace(tzinfo=None)]
        single_row(self.spark, row, CLAIM_SCHEMA).write.parquet(
            f"{self.folder}/load_id={load_id}/claim-{uuid.uuid4().hex}")

    def _claims(self, load_id: int) -> dict[str, int | None]:
        """The number of every live claim; None while its writer is choosing."""
        folder = f"{self.folder}/load_id={load_id}"
        if not path_exists(self.spark, folder):
            return {}
        rows = self.spark.read.schema(CLAIM_SCHEMA).option("recursiveFileLookup", True).parquet(folder).collect()
        oldest = dt.datetime.now(dt.UTC).replace(tzinfo=None) - self.lease
        claims: dict[str, int | None] = {}
        for row in sorted(rows, key=lambda row: row["at"]):
            if row["at"] >= oldest:
                claims[row["writer"]] = row["number"]
        return claims

    def take(self, load_id: int, writer: str, is_written: Callable[[], bool]) -> bool:
        """Wait until ``writer`` may write the load; False if another wrote it meanwhile."""
        if self._claims(load_id).get(writer) is None:
            self._write(load_id, writer, None)
            self._write(load_id, writer, 1 + max((n or 0 for n in self._claims(load_id).values()), default=0))
        while True:
            claims = self._claims(load_id)
            mine = (claims.pop(writer, None), writer)
            if mine[0] is None:
                raise TimeoutError(f"the claim of {writer!r} on load {load_id} has expired")
            if all(number is not None and (number, other) > mine for other, number in claims.items()):
                return not is_written()
            if is_written():
                return False
            time.sleep(PAUSE_SECONDS)

    def holds(self, load_id: int, writer: str) -> bool:
        return self._claims(load_id).get(writer) is not None
