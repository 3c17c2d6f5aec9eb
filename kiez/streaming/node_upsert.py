"""Keep the newest version of every node from a stream of node rows.

A Structured Streaming aggregation holds one row per node id, the highest
version seen, in checkpointed state.  Each micro-batch's changed ids are
merged into a stored table with ``foreachBatch``: the merge keeps the
higher version, so late older versions and repeats change nothing, and a
replayed batch id rewrites the same snapshot folder from the previous one,
so no batch is applied twice or skipped after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


NODE_COLUMNS = ["id", "version", "lat", "lon", "ts"]


def newest_per_id(df: DataFrame) -> DataFrame:
    return (df.groupBy("id")
            .agg(F.max_by(F.struct(*NODE_COLUMNS), F.col("version")).alias("_r"))
            .select("_r.*"))


def _merge_batch(table: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        incoming = batch.select(*NODE_COLUMNS)
        if batch_id > 0:
            previous = spark.read.parquet(f"{table}/v={batch_id - 1}").select(*NODE_COLUMNS)
            incoming = newest_per_id(previous.unionByName(incoming))
        incoming.write.mode("overwrite").parquet(f"{table}/v={batch_id}")
    return run


def upsert_node_stream(spark: SparkSession, folder: str, pattern: str, out: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Stream node rows from the Parquet files or tables in ``folder`` whose
    names match ``pattern`` into a current node table under ``out`` and return
    the table after all input is read."""
    source = f"{folder}/{pattern}"
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    rows = reader.parquet(source).select(*NODE_COLUMNS)
    state = newest_per_id(rows)
    q = (state.writeStream.outputMode("update")
         .option("checkpointLocation", f"{out}/checkpoint")
         .foreachBatch(_merge_batch(f"{out}/table"))
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    t = spark.read.parquet(f"{out}/table")
    last = t.agg(F.max("v")).collect()[0][0]
    return t.where(F.col("v") == last).select(*NODE_COLUMNS)
