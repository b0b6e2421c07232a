"""Running streaming queries over the data available now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_available(query: StreamingQuery) -> dict:
    """Wait until a query started with ``availableNow`` has drained its input.

    Returns totals over the run's progress reports: input rows and rows
    dropped by the watermark.
    """
    reports: dict[int, dict] = {}
    ended = False
    while not ended:
        # Spark keeps only the latest reports, so they are gathered as they come.
        ended = query.awaitTermination(0.5)
        reports.update((p["batchId"], p) for p in query.recentProgress)
    if query.exception():
        raise query.exception()
    dropped = [int(op.get("numRowsDroppedByWatermark", 0) or 0)
               for p in reports.values() for op in p.get("stateOperators", []) or []]
    return {"input_rows": sum(int(p.get("numInputRows", 0) or 0) for p in reports.values()),
            "rows_dropped_by_watermark": sum(dropped), "batches": len(reports)}


def to_folder(stream: DataFrame, folder: str, checkpoint: str, fmt: str = "parquet") -> StreamingQuery:
    """Append an insert-only stream to a folder of files, exactly once.

    The file sink records committed files in its own log, so a restart from
    the checkpoint writes no row twice.
    """
    return (stream.writeStream.format(fmt).outputMode("append")
            .option("path", folder).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
