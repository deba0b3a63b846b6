"""Exactly-once application of a stream to tables, one micro-batch at a time.

These jobs accept arbitrarily late data, so no watermark could ever expire their state. The state is as large
as the offers table, so it is stored in tables, where it can also be queried, rather than in a state store.

A streaming query runs the row-level transformations and writes each micro-batch to a journal through Spark's
exactly-once file sink. Each committed micro-batch is then passed to batch code while the query continues
with the next. An applied micro-batch is never read again.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, unix_millis

from offerlake.session import scratch_scope
from offerlake.sources.filesystem import Location

_POLL_SECONDS = 0.2


class Journal:
    def __init__(self, stream: DataFrame, folder: str, is_rejected: Column):
        """Accepted and rejected rows go to separate partitions, so each can be read without scanning the other."""
        self._stream = stream
        self._is_rejected = is_rejected
        root = Location(stream.sparkSession, folder)
        self._rows = root / "rows"
        self._checkpoint = root / "checkpoint"
        self._applied = root / "applied"
        self._manifests_read: set[str] = set()

    def follow(self, apply_batch: Callable[[DataFrame, DataFrame, str], None]) -> None:
        """Call `apply_batch(accepted, rejected, batch_id)` for each unapplied micro-batch, in order.

        After a restart, the interrupted micro-batch is replayed with the same id.
        """
        self._apply_committed(apply_batch)
        # A micro-batch's timestamp is stored in the checkpoint, so a replayed batch gets the same one.
        partition_cols = {
            "increment": unix_millis(current_timestamp()),
            "rejected": self._is_rejected,
        }
        writer = self._stream.withColumns(partition_cols).writeStream
        writer = writer.trigger(availableNow=True).options(
            checkpointLocation=self._checkpoint.path, retention="30d"
        )
        query = writer.start(
            self._rows.path, format="parquet", partitionBy=list(partition_cols)
        )
        finished = False
        try:
            while not finished:
                finished = query.awaitTermination(_POLL_SECONDS)
                self._apply_committed(apply_batch)
        finally:
            query.stop()

    def spent_folders(self) -> list[str]:
        """List the folders of applied micro-batches, which are safe to delete."""
        batch_ids = self._rows.names("increment=*")
        return [
            f"{self._rows.path}/{batch_id}"
            for batch_id in batch_ids
            if (self._applied / batch_id).exists()
        ]

    def _apply_committed(
        self, apply_batch: Callable[[DataFrame, DataFrame, str], None]
    ) -> None:
        """Apply pending micro-batches using the sink's commit manifests, as failed tasks may leave orphan files."""
        metadata_dir = self._rows / "_spark_metadata"
        files_by_batch = defaultdict(set)
        new_manifests = set(metadata_dir.names("[0-9]*")) - self._manifests_read
        for manifest in new_manifests:
            for line in (metadata_dir / manifest).read_text().splitlines()[1:]:
                path = unquote(json.loads(line)["path"])
                files_by_batch[re.findall("increment=[0-9]+", path)[-1]].add(path)
        for batch_id in sorted(files_by_batch):
            if not (self._applied / batch_id).exists():
                with scratch_scope():
                    apply_batch(*self._read(files_by_batch[batch_id]), batch_id)
                self._applied.create_file(batch_id)
        self._manifests_read |= new_manifests

    def _read(self, files: set[str]) -> tuple[DataFrame, DataFrame]:
        """Read a micro-batch's accepted and rejected rows. Legacy files with no `rejected` partition contain both."""
        reader = self._stream.sparkSession.read.schema(self._stream.schema)
        accepted = reader.parquet(
            *[file for file in files if file.split("/")[-2] != "rejected=true"]
        )
        rejected = reader.parquet(
            *[file for file in files if file.split("/")[-2] != "rejected=false"]
        )
        return accepted.filter(~self._is_rejected), rejected.filter(self._is_rejected)
