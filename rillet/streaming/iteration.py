"""The feedback loop on a stream.

Spark stream plans have no cycles either, so each micro-batch runs the loop of
:func:`rillet.operators.iteration.iterate` as a batch and writes both outputs,
the rows that left the loop and the rows that were fed back, under its batch
id as write-once attempts.  A replayed micro-batch loops over the same rows
again, and readers take one committed attempt per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.iteration import iterate
from rillet.streaming.folders import new_attempt


def start_iterate(
    stream: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    feed_back: Callable[[DataFrame], Column],
    base: str,
    max_rounds: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Loop every micro-batch; exits go to ``base/exits``, fed-back rows to ``base/feedback``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        exits, feedback = iterate(batch, step, feed_back, max_rounds=max_rounds)
        exits.write.mode("errorifexists").parquet(new_attempt(f"{base}/exits/batch_id={batch_id}"))
        feedback.write.mode("errorifexists").parquet(new_attempt(f"{base}/feedback/batch_id={batch_id}"))

    w = stream.writeStream.foreachBatch(process).option("checkpointLocation", base + "/checkpoint")
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()
