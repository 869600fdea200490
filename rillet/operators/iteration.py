"""Bulk iteration with a feedback edge.

:func:`iterate_rows` is one recursive query, for steps that change each row by itself.  :func:`iterate`
takes any step.  Its loop runs on the driver, one Spark job per
round.  Only the rows still in the loop are carried; lineage is cut every few
rounds with a reliable checkpoint into ``spark.checkpoint.dir``, so a lost
executor costs one segment, not the whole history.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.session import run_dir, work_dir


def iterate(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    feed_back: Callable[[DataFrame], Column],
    max_rounds: int = 1000,
    checkpoint_every: int = 10,
) -> tuple[DataFrame, DataFrame]:
    """Apply ``step`` at least once; rows where ``feed_back`` holds go round again.

    Returns ``(exits, feedback)``: every row that left the loop and every row
    that was fed back, each with a ``round`` column (1 for the first step).
    Reaching round ``max_rounds`` fails the run, so a loop may finish within
    ``max_rounds - 1`` rounds.
    """
    work_dir(df.sparkSession)  # checkpoints need the shared folder
    exits: DataFrame | None = None
    feedback: DataFrame | None = None
    current = df
    for rnd in range(1, max_rounds):
        stepped = step(current).withColumn("round", F.lit(rnd))
        if rnd % checkpoint_every == 0:
            stepped = stepped.checkpoint(eager=True)
        cond = feed_back(stepped)
        out = stepped.where(~cond)
        back = stepped.where(cond)
        exits = out if exits is None else exits.unionByName(out)
        feedback = back if feedback is None else feedback.unionByName(back)
        if back.isEmpty():
            return exits, feedback
        current = back.drop("round")
    raise RuntimeError(f"iteration did not finish before reaching {max_rounds} rounds")


def iterate_rows(df: DataFrame, step: Mapping[str, str], feed_back: str, max_rounds: int = 1000) -> tuple[DataFrame, DataFrame]:
    """The loop of :func:`iterate` as one recursive query, written once for both outputs.

    ``step`` gives the new value of each column that changes, and ``feed_back`` the condition for another
    round, both as SQL over the columns of ``df``.  For example ``{"value": "value - 1"}`` and ``"value > 0"``.
    """
    spark, names = df.sparkSession, df.columns
    listed = ", ".join(f"`{n}`" for n in names)
    changed = ", ".join(f"CAST({step[n]} AS {df.schema[n].dataType.simpleString()}) AS `{n}`" if n in step else f"`{n}`" for n in names)
    rounds = spark.sql(
        f"""WITH RECURSIVE loop(round, {listed}) MAX RECURSION LEVEL {max_rounds} AS (
              SELECT 0, {listed} FROM {{df}}
              UNION ALL
              SELECT CASE WHEN round + 1 < {max_rounds} THEN round + 1
                     ELSE CAST(raise_error('iteration did not finish before reaching {max_rounds} rounds') AS INT) END, {changed}
              FROM loop WHERE round = 0 OR ({feed_back}))
            SELECT {listed}, round, coalesce({feed_back}, false) AS `again` FROM loop WHERE round > 0""",
        df=df,
    )
    # Spark stops a recursive query at a number of rows unless told otherwise, when it runs.
    limit, path = "spark.sql.cteRecursionRowLimit", run_dir(spark, "loop")
    before = spark.conf.get(limit, None)
    spark.conf.set(limit, "-1")
    try:
        rounds.write.parquet(path)
    finally:
        spark.conf.unset(limit) if before is None else spark.conf.set(limit, before)
    written = spark.read.schema(rounds.schema).parquet(path)
    return written.where("NOT again").drop("again"), written.where("again").drop("again")
