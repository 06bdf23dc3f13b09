"""How late messages reach the broker, as quantile sketches that merge.

A sketch of a few kilobytes stands for all delays of an hour. Sketches of hours
give those of a day without reading any record again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.timeutil import bucket_start
from marketlens.sources.messages import is_json_object

# Sketch size; the rank error is then about 0.3 %.
SKETCH_SIZE = 1000
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def own_time(value: Column, topic: Column) -> Column:
    """Epoch seconds at which a message was made, by its own account; NULL without a number there.

    Articles carry their scrape time. Alerts with a ``change`` count in milliseconds, all others in seconds.
    """
    told = F.from_json(value, "timestamp DECIMAL(38,9), scraped_at DECIMAL(38,9)")
    in_millis = (topic == "rawalert") & F.coalesce(F.array_contains(F.json_object_keys(value), "change"), F.lit(False))
    return F.when(is_json_object(value), F.when(topic == "rawarticle", told["scraped_at"])
                  .when(in_millis, told["timestamp"] / 1000).otherwise(told["timestamp"]))


def delivery_delays(records: DataFrame) -> DataFrame:
    """``topic, kafka_ts, delay``: seconds from a message's own time to its arrival; repeated records count once."""
    distinct = records.select("topic", "partition", "offset", "value", "kafka_ts").distinct()
    made = F.round(own_time(F.col("value"), F.col("topic")) * 1_000_000, 0).try_cast("long")
    return (distinct.select("topic", "kafka_ts", ((F.unix_micros("kafka_ts") - made) / 1_000_000).alias("delay"))
            .where("delay IS NOT NULL"))


def hourly_sketches(delays: DataFrame) -> DataFrame:
    """``topic, hour, records, sketch``: the delays of each topic and hour of arrival."""
    return (delays.groupBy("topic", bucket_start("kafka_ts", "1 hour").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"), F.kll_sketch_agg_double("delay", SKETCH_SIZE).alias("sketch")))


def delay_percentiles(hours: DataFrame, period: str, width: str) -> DataFrame:
    """``topic, period, start, records`` and the percentiles of each period of ``width``, from hourly sketches alone."""
    merged = (hours.groupBy("topic", bucket_start("hour", width).alias("start"))
              .agg(F.sum("records").alias("records"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")))
    return merged.select("topic", F.lit(period).alias("period"), "start", "records",
                         *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])
