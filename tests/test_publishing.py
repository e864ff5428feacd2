"""Tests that publishing a micro-batch avoids recomputation."""

from pyspark.sql import functions as F

from roadrisk.operators import messages
from roadrisk.operators.joins import asof_join
from roadrisk.streaming.logs import FolderLog, start_producer


def test_batch_parses_each_observation_once(spark, tmp_path):
    parse_count = spark.sparkContext.accumulator(0)
    parse_udf = F.udf(lambda i: parse_count.add(1) or f"sky {i}", "string")
    observations = spark.range(5).select(
        F.lit(1).alias("cell"), F.col("id").alias("time"), parse_udf("id").alias("sky")
    )
    reports = spark.range(3).selectExpr(
        "id AS message_id", "1 AS cell", "3 * id AS time"
    )
    reports.write.parquet(f"{tmp_path}/reports")

    def to_messages(batch_df):
        return messages.route_messages(
            asof_join(batch_df, observations, ["cell"], "time"),
            ("sky", None, F.col("match.sky")),
        )

    log = FolderLog(spark, f"{tmp_path}/log")
    stream = spark.readStream.schema(reports.schema).parquet(f"{tmp_path}/reports")
    start_producer(
        stream, log, f"{tmp_path}/producer", to_messages=to_messages
    ).awaitTermination()
    assert sorted(row.msg_value for row in log.read().collect()) == [
        "sky 0",
        "sky 3",
        "sky 4",
    ]
    assert parse_count.value == 5
    assert not list(tmp_path.glob("producer/**/*.parquet"))
