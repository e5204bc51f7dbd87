"""Source, sinks and run loop shared by all streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymill.scratch import cached, materialize
from tallymill.sources import filesystem
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.outputs import Output
from tallymill.sources.tables import (
    SCHEMAS,
    read_table,
    require_one_source,
    spread,
    get_scan_size_bytes,
)

DEFAULT_BATCHES = 3

# Spark config key and default for the input size of a micro-batch, in bytes.
BATCH_BYTES_KEY = "spark.tallymill.batchBytes"
_DEFAULT_BATCH_BYTES = 16 << 30


class Feed:
    """Stream an input table from a landing directory. Attach sinks to ``rows``, then :meth:`run`.

    A static table is split into at least ``batches`` micro-batches and replayed in order of the
    ``arrival`` column. Later runs with the same target replay only new rows. A ``ValueError`` is
    raised if replayed rows were updated or deleted, or if ``in_order`` is set and new rows are
    not strictly later than those already replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        data_dir: str | None,
        target: str | None,
        folder: str | None,
        batches: int,
        arrival: str = "received_at",
        in_order: bool = False,
    ):
        require_one_source(data_dir, folder)
        if batches < 1:
            raise ValueError("a replay needs at least one batch")
        self.spark = spark
        self.output = Output(spark, target, f"stream_{table}")
        self._history = None if folder else read_table(spark, data_dir, table)
        self._landing = folder or self.output.path("replay/landing")
        self._batches = batches
        self._arrival = arrival
        self._in_order = in_order
        self._batch_bytes = int(
            spark.conf.get(BATCH_BYTES_KEY, str(_DEFAULT_BATCH_BYTES))
        )
        self._writers: list[DataStreamWriter] = []
        reader = spark.readStream.schema(SCHEMAS[table]).option(
            "recursiveFileLookup", "true"
        )
        if folder:
            reader.option("maxBytesPerTrigger", self._batch_bytes)
        else:
            self._stage_replay()
        self.rows = reader.parquet(self._landing)

    def append_to(self, name: str, df: DataFrame) -> None:
        """Append a stateless stream to the Parquet table ``name``."""
        self._add(
            name,
            df.writeStream.format("parquet").option("path", self.output.path(name)),
        )

    def upsert_into(self, table: KeyedTable, aggregate_df: DataFrame) -> None:
        """Upsert the updated rows of a streaming aggregation into ``table`` on each micro-batch."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id in table.versions():
                # This batch was committed before a restart, but Spark's state store may not
                # include it. Force evaluation with a noop write to update the state.
                batch_df.write.format("noop").mode("append").save()
            table.commit(batch_df, batch_id)

        self._add(
            "aggregate",
            aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        )

    def for_each_batch(
        self, df: DataFrame, batch_fn: Callable[[DataFrame, int], object]
    ) -> None:
        """Call ``batch_fn`` with each cached micro-batch and its ID. It must be idempotent."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                batch_fn(batch_df, batch_id)

        self._add("batches", df.writeStream.foreachBatch(process_batch))

    def run(self) -> None:
        """Process all available input, or replay the table one micro-batch at a time."""
        for _ in self._arrivals():
            queries = []
            try:
                for writer in self._writers:
                    queries.append(writer.start())
                for query in queries:
                    query.awaitTermination()
            finally:
                for query in queries:
                    query.stop()

    def _add(self, name: str, writer: DataStreamWriter) -> None:
        checkpoint = self.output.path(f"checkpoints/{name}")
        self._writers.append(
            writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
        )

    def _stage_replay(self) -> None:
        """Stage rows that have not been replayed yet, so a restart sees the same micro-batches."""
        filesystem.make_folder(self.spark, self._landing)
        num_loads = len(filesystem.glob(self.spark, self.output.path("replay/load-*")))
        if not num_loads:
            self._stage(
                spread(self._history), get_scan_size_bytes(self._history), num_loads
            )
        elif (new_df := self._gained_rows()) is not None:
            self._stage(new_df, get_scan_size_bytes(new_df), num_loads)

    def _gained_rows(self) -> DataFrame | None:
        reader = self.spark.read.schema(self._history.schema).option(
            "recursiveFileLookup", "true"
        )
        staged_df = reader.parquet(self.output.path("replay"))
        stat_exprs = (
            "count(*)",
            "sum(decimal(xxhash64(*) >> 32))",
            f"max({self._arrival})",
        )
        source_stats, staged_stats = (
            df.selectExpr(*stat_exprs).first() for df in (self._history, staged_df)
        )
        if tuple(source_stats) == tuple(staged_stats):
            return None
        new_df = materialize(self._history.exceptAll(staged_df))
        new_count, min_arrival = new_df.selectExpr(
            "count(*)", f"min({self._arrival})"
        ).first()
        if staged_stats[0] + new_count != source_stats[0]:
            raise ValueError(
                "rows that were replayed have changed or gone: use a new target"
            )
        if self._in_order and staged_stats[2] and min_arrival <= staged_stats[2]:
            raise ValueError(
                "new rows arrived before ones that were replayed: use a new target"
            )
        return new_df

    def _stage(self, df: DataFrame, size_bytes: int, load_id: int) -> None:
        """Range-partition rows by arrival time and stage them as similarly sized micro-batches."""
        num_batches = max(self._batches, math.ceil(size_bytes / self._batch_bytes))
        arrival_seconds = F.expr(
            f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', {self._arrival})"
        )
        percentiles = [n / num_batches for n in range(1, num_batches + 1)]
        bounds = df.select(F.percentile_approx(arrival_seconds, percentiles)).first()[
            0
        ] or [0]
        batch_index = F.size(
            F.filter(F.lit(bounds), lambda bound: arrival_seconds > bound)
        )
        with self.output.create_together(f"replay/load-{load_id:06}") as staging:
            batched_df = df.withColumn("delivery", F.format_string("%06d", batch_index))
            batched_df.write.partitionBy("delivery").parquet(staging.folder)

    def _arrivals(self) -> Iterator[None]:
        if self._history is None or filesystem.glob(self.spark, f"{self._landing}/*"):
            yield
        pending_paths = filesystem.glob(
            self.spark, self.output.path("replay/load-*/delivery=*")
        )
        for path in sorted(pending_paths):
            load_name, batch_name = path.replace("=", "-").split("/")[-2:]
            filesystem.rename(
                self.spark, path, f"{self._landing}/{load_name}-{batch_name}"
            )
            yield
