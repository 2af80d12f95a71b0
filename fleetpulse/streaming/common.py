"""Triggers and per-batch writers shared by the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``trigger`` is a processing interval such as '10 seconds', or None to
    process everything available and stop."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def batch_folder(path: str, batch_id: int) -> str:
    """A new folder for one attempt at writing micro-batch ``batch_id``. A
    batch replayed after a restart lands in a second attempt folder with the
    same rows; readers of these tables remove such repeats, and nothing is
    ever overwritten."""
    return f"{path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"


def batch_writer(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch below ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch if prepare is None else prepare(batch)
        out.write.parquet(batch_folder(path, batch_id))
    return write


def preview_writer(rows: int):
    """A ``foreachBatch`` function printing ``rows`` untruncated rows of each
    micro-batch. Only these reach the driver; Spark's own console sink sends it
    the whole micro-batch."""
    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.show(rows, truncate=False)
    return show
