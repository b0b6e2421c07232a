"""Row sinks chosen by name: print to the console, write to a log, or discard.

Each sink reports how many rows it received, counted by an observed metric
on the write itself, so counting costs no extra pass over the data.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, functions as F

TARGETS = ("console", "log", "discard")
LOGGER_NAME = "eventide.rows"


def _emit_batches(target: str):
    """A mapInPandas function that prints or logs each Arrow batch, then drops it."""
    def emit(batches):
        log = logging.getLogger(LOGGER_NAME)
        for pdf in batches:
            for row in pdf.itertuples(index=False, name=None):
                if target == "console":
                    print(row)
                else:
                    log.info("%s", row)
            yield pdf.iloc[0:0]
    return emit


def send_rows(df: DataFrame, target: str) -> int:
    """Send every row of a batch DataFrame to ``target``; return the row count.

    ``console`` prints rows on the executors that hold them, ``log`` writes
    them to the ``eventide.rows`` logger there, and ``discard`` runs the full
    job and drops the rows. No rows travel to the driver.
    """
    if target not in TARGETS:
        raise ValueError(f"unknown sink target {target!r}; choose one of {TARGETS}")
    obs = Observation("rows_sent")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if target != "discard":
        observed = observed.mapInPandas(_emit_batches(target), observed.schema)
    observed.write.format("noop").mode("overwrite").save()
    return int(obs.get["rows"])


def stream_rows(df: DataFrame, target: str, checkpoint: str, trigger: dict | None = None):
    """Start a streaming query that sends rows to ``target``."""
    if target not in TARGETS:
        raise ValueError(f"unknown sink target {target!r}; choose one of {TARGETS}")
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if target == "discard":
        return writer.format("noop").start()
    if target == "console":
        return writer.format("console").option("truncate", "false").start()

    def log_batch(batch: DataFrame, _batch_id: int) -> None:
        (batch.mapInPandas(_emit_batches("log"), batch.schema)
         .write.format("noop").mode("overwrite").save())

    return writer.foreachBatch(log_batch).start()
