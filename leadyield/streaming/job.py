"""Shared streaming job logic: checkpoints, state store settings and full-table backfills."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from leadyield.session import (
    SHUFFLE_PARTITIONS,
    configured,
    run_concurrently,
    shuffle_partitions,
)
from leadyield.sources.files import Folder
from leadyield.sources.warehouse import Warehouse
from leadyield.streaming.inputs import (
    DEFAULT_FILES_PER_BATCH,
    FileInput,
    in_several_files,
)

# Each state partition writes a file per batch, so use few partitions for small date-keyed totals.
SMALL_STATE_SETTINGS = {SHUFFLE_PARTITIONS: "4"}

# Each task of a stateful operator reports a metric per partition, so driver traffic grows
# quadratically with the partition count. Exceed this limit only to use more cores.
_LARGE_STATE_PARTITIONS = 32

# Keep state that grows with the data on disk, and upload only the changelog after each batch.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # This format keeps a join's state in one store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that reads raw landing files and writes warehouse tables.

    Attributes:
        name: Name of the job's checkpoint directory within the warehouse.
        warehouse: Warehouse that holds the job's output tables and checkpoint.
        tables: Raw tables to read as streams.
        transform: Builds the output stream from the input streams, passed in ``tables`` order.
        store: Writes one micro-batch. It also receives the batch ID, which is unchanged when
            Spark replays the batch after a failure. A replay must be a no-op.
        output_mode: ``append`` if a batch holds new rows, ``complete`` if it holds all totals.
        settings: Session settings, such as ``SMALL_STATE_SETTINGS`` or ``LARGE_STATE_SETTINGS``.
        own_tables: Tables where appending could duplicate rows written by another job. The job
            fails before writing if the latest write to any of them came from another writer.
    """

    name: str
    warehouse: Warehouse
    tables: tuple[str, ...]
    transform: Callable[..., DataFrame]
    store: Callable[[Warehouse, DataFrame, str], None]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)
    own_tables: tuple[str, ...] = ()

    def start(
        self,
        landing: str,
        files_per_batch: int = DEFAULT_FILES_PER_BATCH,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Process the Parquet files under ``<landing>/<table>/``, resuming from the checkpoint.

        With a trigger ``interval`` such as ``"1 minute"``, the query keeps polling for new files.
        Otherwise it stops after processing the available files.
        """
        self._refuse_foreign_tables()
        inputs = [
            FileInput(table, f"{landing}/{table}", files_per_batch)
            for table in self.tables
        ]
        return self._start(inputs, interval)

    def backfill(self, source: str) -> None:
        """Run the job over the full source tables in multiple micro-batches.

        The job stops after its first file and resumes from its checkpoint, so a job that cannot
        restart fails fast rather than hours in. Calling this again processes any remaining files.
        """
        self._refuse_foreign_tables()
        spark = self.warehouse.spark
        staging_dir = Folder(spark, self.warehouse.root.path(f"_inputs/{self.name}"))
        split_tasks = (
            partial(in_several_files, spark, source, table, staging_dir)
            for table in self.tables
        )
        initial_inputs = []
        full_inputs = []
        file_count = 0
        for table_input, file_names in run_concurrently(spark, split_tasks):
            files_per_batch = min(max(len(file_names) // 2, 1), DEFAULT_FILES_PER_BATCH)
            initial_inputs.append(replace(table_input, only=file_names[0]))
            full_inputs.append(replace(table_input, files_per_batch=files_per_batch))
            file_count += len(file_names)
        job = self._sized_for(file_count)
        # An unfinished batch from an earlier run must be replayed without the file name filter.
        if not self.warehouse.root.exists(self._checkpoint):
            job._start(initial_inputs).awaitTermination()
        job._start(full_inputs).awaitTermination()

    @property
    def _checkpoint(self) -> str:
        return f"_checkpoints/{self.name}"

    def _sized_for(self, file_count: int) -> StreamJob:
        """Cap the state partition count for the input size, since Spark never coalesces them."""
        spark = self.warehouse.spark
        max_partitions = max(
            min(file_count, _LARGE_STATE_PARTITIONS),
            spark.sparkContext.defaultParallelism,
        )
        partition_settings = {
            SHUFFLE_PARTITIONS: str(min(shuffle_partitions(spark), max_partitions))
        }
        return replace(self, settings={**partition_settings, **self.settings})

    def _refuse_foreign_tables(self) -> None:
        for table in self.own_tables:
            version = self.warehouse.version(table)
            if version and not next(reversed(version.folders), "").startswith(
                f"{self.name}-"
            ):
                raise ValueError(
                    f"{table} was written by another job, and the stream {self.name} would repeat "
                    "its rows; give the stream a target of its own"
                )

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._refuse_foreign_tables()
        self.store(self.warehouse, batch_df, f"{self.name}-{batch_id}")

    def _start(
        self, inputs: Sequence[FileInput], interval: str | None = None
    ) -> StreamingQuery:
        spark = self.warehouse.spark
        writer = (
            self.transform(*(file_input.read(spark) for file_input in inputs))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_batch)
            .option("checkpointLocation", self.warehouse.root.path(self._checkpoint))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with configured(spark, self.settings):
            return writer.start()
