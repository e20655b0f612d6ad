"""Heavy hitters in bounded memory (Misra-Gries summaries).

Each Spark task keeps at most ``counters`` counters per topic: it adds the
exact counts of each Arrow batch, and when more than ``counters`` keys are
held it subtracts the (counters+1)-th largest count from all of them and
drops those that reach zero. A key's summary count is then at most its true
count and at least the true count minus N/(counters+1), N being the rows the
task saw. Summing the task summaries keeps both bounds with N the total
(Agarwal et al., "Mergeable Summaries", PODS 2012), so only
``counters`` rows per task and topic are shuffled, however many keys exist.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "topic string, key string, est bigint"


def _summaries(counters: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, pd.Series] = {}
        for batch in batches:
            batch = batch[batch["key"].notna()]
            if batch.empty:
                continue
            counts = batch.groupby(["topic", "key"], sort=False).size()
            for topic, part in counts.groupby(level=0, sort=False):
                part = part.droplevel(0)
                merged = part if topic not in held else held[topic].add(part, fill_value=0)
                if len(merged) > counters:
                    cut = merged.nlargest(counters + 1).iloc[-1]
                    merged = merged[merged > cut] - cut
                held[topic] = merged.astype("int64")
        for topic, summary in held.items():
            yield pd.DataFrame(
                {"topic": topic, "key": summary.index.astype(object), "est": summary.values}
            )

    return run


def heavy_keys(
    records: DataFrame,
    *,
    support: float = 0.01,
    counters: int = 10_000,
) -> DataFrame:
    """Keys holding at least ``support`` of their topic's records, with estimated counts.

    ``records`` are de-duplicated. Every key at or above ``support`` x N is
    reported, since its estimate is at most N/(counters+1) below the true
    count and the cut is (support - 1/(counters+1)) x N; a key reported has
    a true count at least that cut.
    """
    totals = records.groupBy("topic").agg(F.count(F.lit(1)).alias("_n"))
    summaries = records.select("topic", "key").mapInPandas(_summaries(counters), SUMMARY_SCHEMA)
    summed = summaries.groupBy("topic", "key").agg(F.sum("est").alias("est_records"))
    threshold = support - 1.0 / (counters + 1)
    return summed.join(totals, "topic").where(
        F.col("est_records") >= F.lit(threshold) * F.col("_n")
    ).select("topic", "key", F.col("est_records").cast("bigint").alias("est_records"))
