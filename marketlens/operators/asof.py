"""As-of join: for each event, the latest quote of its key at or before the event's time, or the next one after it.

Quotes and events are merged into one time-ordered stream per key and the
last quote is carried forward. To keep a busy key off a single task the
stream is cut into (key, time slice) partitions; an event whose slice has no
earlier quote takes the last quote of the key's previous slices from a small
per-slice summary (one row per key and slice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.timeutil import bucket_start, order_key


def asof_latest(events: DataFrame, quotes: DataFrame, key: str = "pair", value: str = "last",
                slice_width: str | float | None = None, forward: bool = False) -> DataFrame:
    """Add ``observed`` to each event: ``value`` of the key's latest quote by (timestamp, seq) at or before it.

    With ``forward`` it is the key's earliest quote at or after the event.

    ``events`` need ``key, timestamp, seq`` (plus any columns, kept);
    ``quotes`` need ``key, timestamp, seq, value``; repeated quotes do no harm.
    Quotes with a NULL ``value`` are passed over; a struct of NULLs is not.
    """
    if slice_width is None:
        from marketlens.operators.prices import slice_width_for

        slice_width = slice_width_for(quotes, key)
    ev_cols = events.columns
    q = quotes.select(key, "timestamp", "seq", F.col(value).alias("_v"), F.lit(0).alias("_kind"))
    ev = events.select(key, "timestamp", "seq", F.lit(None).cast(q.schema["_v"].dataType).alias("_v"),
                       F.lit(1).alias("_kind"), F.struct(*ev_cols).alias("_event"))
    q = q.withColumn("_event", F.lit(None).cast(ev.schema["_event"].dataType))
    both = q.unionByName(ev).withColumn("_slice", bucket_start("timestamp", slice_width))

    turn = F.desc if forward else F.asc
    edge = F.min_by if forward else F.max_by
    tails = (q.withColumn("_slice", bucket_start("timestamp", slice_width))
             .groupBy(key, "_slice").agg(edge("_v", order_key("timestamp", "seq")).alias("_tail")))
    slices = both.select(key, "_slice").distinct().join(tails, [key, "_slice"], "left")
    seeds = slices.select(key, "_slice", F.last("_tail", ignorenulls=True).over(
        Window.partitionBy(key).orderBy(turn("_slice")).rowsBetween(Window.unboundedPreceding, -1)).alias("_seed"))

    w = (Window.partitionBy(key, "_slice").orderBy(turn("timestamp"), "_kind", turn("seq"))
         .rowsBetween(Window.unboundedPreceding, 0))
    carried = F.last("_v", ignorenulls=True).over(w)
    merged = (both.repartition(key, "_slice").join(seeds, [key, "_slice"], "left")
              .withColumn("observed", F.coalesce(carried, F.col("_seed"))))
    return merged.where(F.col("_kind") == 1).select("_event.*", "observed")


def backtest(forecasts: DataFrame, ticks: DataFrame) -> DataFrame:
    """Each forecast's observed price (latest tick at or before it), percent error and band hit.

    ``forecasts`` need ``seq, timestamp, pair, predicted_price`` and the
    interval bounds; ``ticks`` need ``seq, timestamp, pair, last``.
    """
    joined = asof_latest(forecasts, ticks, "pair", "last")
    obs = F.col("observed")
    error = F.abs(obs - F.col("predicted_price")) / F.when(obs != 0, obs) * 100
    lo, hi = F.col("confidence_interval_low"), F.col("confidence_interval_high")
    inside = F.when(obs.isNotNull() & lo.isNotNull() & hi.isNotNull(), (obs >= lo) & (obs <= hi))
    return joined.select("seq", "pair", obs.alias("observed_price"), error.alias("error_percent"),
                         inside.alias("inside_band"))
