"""Cool-down of alerts: after one is raised, a pair stays silent for a while.

Whether an alert is raised depends on all earlier ones of its pair. So that a
busy pair does not land in one task, time is cut into slices. A slice's effect
is small to state: for each time from which it may be entered, the time of the
last alert it raises. These summaries are chained per pair, and then every
slice picks its alerts on its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.timeutil import duration_seconds

NEVER = -(1 << 62)


def _successors(times: np.ndarray, wait: int) -> np.ndarray:
    """For each alert the position of the next one raised after it, if it is raised itself."""
    return np.searchsorted(times, times + wait, "left")


def _last_raised(times: np.ndarray, wait: int) -> np.ndarray:
    """For each alert the time of its slice's last raised one, if it is raised itself."""
    last, after = times.copy(), _successors(times, wait)
    for i in range(len(times) - 1, -1, -1):
        if after[i] < len(times):
            last[i] = last[after[i]]
    return last


def cool_down(alerts: DataFrame, cooldown: str = "1 hour", slice_width: str = "1 day") -> DataFrame:
    """The rows of ``alerts`` (``pair, timestamp, seq`` and others) that are raised.

    The first alert of a pair by ``(timestamp, seq)`` is raised, a later one if
    at least ``cooldown`` has passed since the pair's last raised one. Without
    a cool-down all are. Rows need a timestamp.
    """
    wait = round(duration_seconds(cooldown) * 1_000_000)
    if wait <= 0:
        return alerts
    width = max(wait, round(duration_seconds(slice_width) * 1_000_000))
    rows = alerts.withColumn("_us", F.unix_micros("timestamp")).withColumn("_slice", F.floor(F.col("_us") / width))

    def summarize(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        times = np.sort(frame["_us"].to_numpy())
        # Only alerts of the slice's first cool-down, or the first after it, can be the first raised.
        last = _last_raised(times, wait)[:np.searchsorted(times, int(key[1]) * width + wait) + 1]
        ends = np.flatnonzero(np.append(last[1:] != last[:-1], True))
        return pd.DataFrame({"pair": key[0], "_slice": key[1], "upto": times[ends], "last": last[ends]})

    def chain(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        entered, since = [], NEVER
        frame = frame.sort_values(["_slice", "upto"])
        for at, steps in frame.groupby("_slice", sort=True):
            entered.append((key[0], at, since))
            found = int(np.searchsorted(steps["upto"].to_numpy(), since + wait, "left"))
            if found < len(steps):
                since = int(steps["last"].iloc[found])
        return pd.DataFrame(entered, columns=["pair", "_slice", "since"])

    def pick(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["_us", "seq"]).reset_index(drop=True)
        times = frame["_us"].to_numpy()
        after, raised = _successors(times, wait), []
        i = int(np.searchsorted(times, int(frame["since"].iloc[0]) + wait, "left"))
        while i < len(times):
            raised.append(i)
            i = int(after[i])
        return frame.iloc[raised][["pair", "seq"]]

    slim = rows.select("pair", "seq", "_us", "_slice")
    steps = slim.groupBy("pair", "_slice").applyInPandas(summarize, "pair string, _slice long, upto long, last long")
    entries = steps.groupBy("pair").applyInPandas(chain, "pair string, _slice long, since long")
    seq = alerts.schema["seq"].dataType.simpleString()
    raised = slim.join(entries, ["pair", "_slice"]).groupBy("pair", "_slice").applyInPandas(pick, f"pair string, seq {seq}")
    return alerts.join(raised, ["pair", "seq"], "left_semi")
