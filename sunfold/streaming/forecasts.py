"""Keep the raw forecast observations current from a stream of stored responses.

The stream reads response files (the columns of ``forecast_responses``). Each
response is rolled up inside its row (no explode), then a streaming
aggregation keeps, per (city, run_date), the usable response with the latest
fetch (then the larger id): ``max(struct(fetched_at, response_id, row))``.
The result does not depend on arrival order, so late fetches weeks after the
run date and reruns of a city-day are handled by the same rule as the batch
extraction.

The aggregation runs in update mode; ``foreachBatch`` replaces the updated
city-days in their run-date partitions and writes the micro-batch's rejects
into a partition of their own. Both writes are
idempotent, so a replayed micro-batch after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from ..jobs.forecasts import ForecastPaths, store_raw_rows
from ..rules import DEFAULT_RULES, ComfortRules
from ..schemas import RAW_COLUMNS
from ..sources.forecasts import RESPONSE_ORDER, forecast_rejects, rollup_responses
from ..sources.sinks import overwrite_partitions

# Columns of a stored forecast response file.
RESPONSE_LOG = StructType(
    [
        StructField("response_id", LongType()),
        StructField("city", StringType()),
        StructField("run_date", DateType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)


def response_stream(spark: SparkSession, responses_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RESPONSE_LOG).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(responses_dir)


def latest_observations(responses: DataFrame, rules: ComfortRules = DEFAULT_RULES) -> DataFrame:
    """Streaming (or batch) aggregate: the winning raw observation per (city, run_date)."""
    rolled = rollup_responses(responses, rules)
    payload = [c for c in RAW_COLUMNS if c != "city"]
    winner = F.max(F.struct(*[F.col(c) for c in RESPONSE_ORDER], F.struct(*payload).alias("row"))).alias("w")
    agg = rolled.groupBy("city", "run_date").agg(winner)
    return agg.select("city", *[F.col(f"w.row.{c}").alias(c) for c in payload], "run_date",
                      F.col("w.response_id").alias("response_id"))


def _write_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    store_raw_rows(spark, batch.select(*RAW_COLUMNS, "run_date"), root)


def _write_rejects(batch: DataFrame, batch_id: int, root: str) -> None:
    rejects = forecast_rejects(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
    overwrite_partitions(rejects, f"{ForecastPaths(root).rejects}_stream", ["batch_id"])


def stream_forecast_responses(spark: SparkSession, responses_dir: str, root: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True,
                              rules: ComfortRules = DEFAULT_RULES) -> list[StreamingQuery]:
    """Start the two queries (observations and rejects); with ``available_now`` they stop when caught up."""
    def trigger(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")

    observations = trigger(
        latest_observations(response_stream(spark, responses_dir, max_files_per_trigger), rules)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: _write_batch(spark, df, bid, root))
        .option("checkpointLocation", f"{checkpoint}/observations")
        .queryName("sunfold_forecast_observations")
    ).start()
    rejects = trigger(
        response_stream(spark, responses_dir, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, bid: _write_rejects(df, bid, root))
        .option("checkpointLocation", f"{checkpoint}/rejects")
        .queryName("sunfold_forecast_rejects")
    ).start()
    return [observations, rejects]
