"""Streaming sources, sinks and the run helper."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from aurochs.sources.tables import table_path, table_schema


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream of its files.  The source lists a pattern,
    so the last letter is one that matches only itself."""
    path = table_path(data_dir, name)
    return stream_files(spark, f"{path[:-1]}[{path[-1]}]",
                        table_schema(spark, data_dir, name), max_files_per_trigger)


def stream_files(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Files at ``path`` (a folder or glob) read as a stream."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def stream_source(spark: SparkSession, fmt: str, options: dict[str, str] | None = None,
                  schema: StructType | str | None = None) -> DataFrame:
    """Any source that Spark can stream, such as ``kafka``, ``text`` or ``json``,
    with that source's own options; file sources take their folder as ``path``."""
    reader = spark.readStream.format(fmt).options(**(options or {}))
    return (reader.schema(schema) if schema is not None else reader).load()


def open_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """What a stopped stream with one stateful step still keeps as state, as
    ``(key, value)``."""
    return spark.read.format("statestore").load(checkpoint).select("key", "value")


class BatchSink:
    """``foreachBatch`` writer storing micro-batch N under ``<path>/batch_id=N``
    with overwrite, so replaying a batch after a failure leaves one copy."""

    def __init__(self, path: str, schema: StructType, fmt: str = "parquet"):
        self.path = path
        self.schema = schema
        self.fmt = fmt

    def init(self, spark: SparkSession) -> None:
        """Create the sink with an empty partition so it can be read before
        any batch arrived."""
        self.write(spark.createDataFrame([], self.schema), -1)

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").format(self.fmt).save(os.path.join(self.path, f"batch_id={batch_id}"))

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        self.write(df, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        schema = StructType(list(self.schema.fields)).add("batch_id", "long")
        return spark.read.schema(schema).format(self.fmt).load(self.path)

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What one micro-batch stored; no other batch's files are listed."""
        return spark.read.schema(self.schema).format(self.fmt).load(os.path.join(self.path, f"batch_id={batch_id}"))


def latest_batch(df: DataFrame) -> DataFrame:
    """Rows of the highest batch id (a complete-mode table)."""
    last = df.agg(F.max("batch_id").alias("batch_id"))
    return df.join(last, "batch_id").drop("batch_id")


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """For update-mode output: each key's row from its latest batch."""
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]))


def start_stream(stream: DataFrame, checkpoint: str, *, every: str | None = None, output_mode: str = "append",
                 foreach_batch=None, path: str | None = None, fmt: str = "parquet",
                 state_partitions: int | None = None) -> StreamingQuery:
    """Start a stream that resumes from ``checkpoint``.  With ``every``, such as
    ``1 minute``, it runs until stopped; else it ends with the input now at hand.

    ``state_partitions`` sets how many partitions the stateful operators keep
    (the shuffle partition count at the first start is fixed in the
    checkpoint; later runs reuse it).  Default: the session's parallelism,
    but never more than the configured shuffle partitions."""
    spark = stream.sparkSession
    key = "spark.sql.shuffle.partitions"
    configured = int(spark.conf.get(key))
    wanted = state_partitions or spark.sparkContext.defaultParallelism
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .trigger(**({"processingTime": every} if every else {"availableNow": True})))
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt).option("path", path)
    spark.conf.set(key, str(max(1, min(wanted, configured))))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, str(configured))


def run_available(stream: DataFrame, checkpoint: str, **settings) -> None:
    """Process everything available now, then stop; resumes from ``checkpoint``
    when run again.  Takes the settings of :func:`start_stream`."""
    start_stream(stream, checkpoint, **settings).awaitTermination()
