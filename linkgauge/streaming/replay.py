"""Replay a stored table as a stream in multiple batches."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from linkgauge.sources import files
from linkgauge.sources.lake import Lake
from linkgauge.streaming.runner import StreamJob


def replay_batches(
    stream: DataFrame, batch_key: Column, lake: Lake, name: str
) -> Iterator[DataFrame]:
    """Split a stream's backlog by ``batch_key`` and replay the batches in ascending order.

    Yields one stream per batch so the caller can rerun its job from the same checkpoint. A file
    source cannot stop partway through a file, so new rows are first staged in one partition per
    replay batch. Staging is also checkpointed, so a later call picks up only newly added files.
    An empty table yields one empty batch.
    """
    spark = stream.sparkSession
    staging_path = f"{lake.path('deliveries')}/{name}"

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        keyed_df = batch_df.withColumn("delivery", batch_key)
        keyed_df.write.parquet(
            f"{staging_path}/{batch_id}", mode="overwrite", partitionBy="delivery"
        )

    files.make_folder(spark, staging_path)
    job = StreamJob(lake.checkpoints, trigger=None)
    job.run(job.updating(f"deliveries/{name}", stream, stage_batch))
    partition_values = {
        int(partition_dir.removeprefix("delivery="))
        for batch_dir in files.list_child_names(spark, staging_path)
        for partition_dir in files.list_child_names(
            spark, f"{staging_path}/{batch_dir}"
        )
        if partition_dir.startswith("delivery=")
    }
    for partition_value in sorted(partition_values) or [0]:
        reader = spark.readStream.schema(stream.schema)
        yield reader.parquet(
            f"{staging_path}/*/delivery={partition_value}", recursiveFileLookup=True
        )


def replay_even_batches(
    stream: DataFrame, num_batches: int, lake: Lake, name: str
) -> Iterator[DataFrame]:
    """Replay all rows in ``num_batches`` hash buckets of similar size, ignoring time order."""
    return replay_batches(
        stream, pmod(xxhash64(*stream.columns), lit(num_batches)), lake, name
    )
