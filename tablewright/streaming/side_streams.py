"""A stateful side stream that serves a main stream's batches and can be reset without replaying the main stream.

State that mirrors a table goes stale when another job writes to the table, and Spark can only discard state
together with the checkpoint, which also holds the source offsets. So the main stream stays stateless and sends
its requests through a folder to a side stream with its own checkpoint:

    <folder>/inbox/<step>/      the previous batch's state updates and the current batch's requests
    <folder>/answers/<batch>/   the side stream's output
    <folder>/done/<step>/       earlier steps, archived to keep listing the inbox cheap

The current step is published with the main stream's batch. A retried batch therefore finds its requests already
delivered and its results written, and no unpublished data enters the state. Like publishing,
this requires atomic directory renames.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from contextlib import suppress
from itertools import count, takewhile
from threading import Thread
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewright.sources.database import Database
from tablewright.sources.files import unique_name
from tablewright.streaming.feeds import create_state_session

# Side stream input column: the step at which a row arrives, encoded as a timestamp with one second per step.
STEP_COLUMN = "step"

POLLING_INTERVAL = "50 milliseconds"


class SideStream:
    """Run `plan` over rows with the DDL `schema`. A batch may call `ask` once, then must call `remember` or `forget`."""

    def __init__(
        self,
        database: Database,
        name: str,
        schema: str,
        plan: Callable[[DataFrame], DataFrame],
        mode: str,
    ):
        self.database = database
        self.name = name
        self.schema = schema
        self.plan = plan
        self.mode = mode
        self._value = f"side_stream.{name}"
        self._query: StreamingQuery | None = None
        self._answer_schema = StructType()

    @property
    def step(self) -> int:
        """The number of batches the state has been kept for, or 0 if there is no state."""
        return (self.database.value(self._value) or {}).get(STEP_COLUMN, 0)

    def ask(self, requests_df: DataFrame) -> DataFrame:
        """Return the plan's output for `requests_df` and the state updates staged by the previous batch."""
        metadata = self.database.value(self._value)
        inbox_path = f"{metadata['folder']}/inbox/{metadata[STEP_COLUMN]}"
        if not self.database.files.exists(inbox_path):
            self._write(requests_df, metadata)
            self._move(metadata["parcel"], inbox_path)
        self._query = self._query or self._start(
            metadata["folder"], metadata["first_bytes"]
        )
        self._query.processAllAvailable()
        return self.database.spark.read.schema(self._answer_schema).parquet(
            *self._unread_answers(metadata)
        )

    def remember(self, updates_df: DataFrame, afresh: bool) -> dict[str, Any]:
        """Stage state updates for the next batch, resetting the state first if `afresh`. Return metadata to publish."""
        metadata = self.database.value(self._value)
        if afresh:
            self.stop()
            metadata = {
                "folder": f"{self.database.root}/streams/{unique_name(self.name)}",
                STEP_COLUMN: 0,
                "answers_read": 0,
            }
        metadata = metadata | {
            STEP_COLUMN: metadata[STEP_COLUMN] + 1,
            "answers_read": metadata["answers_read"]
            + len(self._unread_answers(metadata)),
            "parcel": f"{metadata['folder']}/{unique_name('parcel')}",
        }
        self._write(updates_df, metadata)
        if afresh:
            metadata["first_bytes"] = self.database.files.size(metadata["parcel"])
        return {self._value: metadata}

    def forget(self) -> dict[str, Any]:
        """Stop the query and discard its state. Return metadata to publish."""
        self.stop()
        return {self._value: None}

    def stop(self) -> None:
        query, self._query = self._query, None
        if query:
            query.stop()

    def _write(self, df: DataFrame, metadata: dict) -> None:
        with_step_df = df.withColumn(
            STEP_COLUMN, timestamp_seconds(lit(metadata[STEP_COLUMN]))
        )
        with_step_df.write.parquet(f"{metadata['parcel']}/{unique_name('rows')}")

    def _move(self, source: str, target: str) -> None:
        """Rename a folder, unless an earlier attempt already did."""
        fs = self.database.files
        fs.make_folder(posixpath.dirname(target))
        if not fs.exists(target) and not fs.rename(source, target):
            raise OSError(f"could not move {source} to {target}")

    def _unread_answers(self, metadata: dict) -> list[str]:
        paths = (
            f"{metadata['folder']}/answers/{batch_id}"
            for batch_id in count(metadata["answers_read"])
        )
        return list(takewhile(self.database.files.exists, paths))

    def _start(self, folder: str, state_bytes: int) -> StreamingQuery:
        def write_results(batch_df: DataFrame, batch_id: int) -> None:
            temp_path = f"{folder}/answers/{unique_name('_draft')}"
            batch_df.write.parquet(temp_path)
            self._move(temp_path, f"{folder}/answers/{batch_id}")
            # Archive the previous step here, the only point where the stream is guaranteed not to be listing the inbox.
            if self.step > 1:
                self._move(
                    f"{folder}/inbox/{self.step - 1}", f"{folder}/done/{self.step - 1}"
                )

        spark = create_state_session(self.database, state_bytes)
        reader = spark.readStream.schema(f"{self.schema}, {STEP_COLUMN} timestamp")
        results_df = self.plan(
            reader.parquet(f"{folder}/inbox", recursiveFileLookup=True)
        )
        self._answer_schema = results_df.schema
        writer = (
            results_df.writeStream.outputMode(self.mode)
            .foreachBatch(write_results)
            .trigger(processingTime=POLLING_INTERVAL)
        )
        return writer.start(checkpointLocation=f"{folder}/checkpoint")


def attach_side_streams(
    main_query: StreamingQuery, side_streams: Sequence[SideStream]
) -> StreamingQuery:
    """Stop the side streams when the main query terminates. Until then they keep running with their state loaded."""

    def stop_on_termination() -> None:
        with suppress(StreamingQueryException):
            main_query.awaitTermination()
        for side_stream in side_streams:
            side_stream.stop()

    Thread(target=stop_on_termination, daemon=True).start()
    return main_query
