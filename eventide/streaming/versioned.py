"""State carried between micro-batches as versioned Parquet folders.

Batch ``n`` reads version ``n - 1`` and writes version ``n``,
replacing any earlier attempt, so a replayed batch sees the same state and
writes the same result. Versions that no replay can need are removed, so the
number of folders stays the same however long a job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException


def latest_version(spark: SparkSession, folder: str, schema: str,
                   before: int | None = None) -> DataFrame | None:
    """Rows of the newest version, or of the one just below ``before``.

    Every micro-batch writes a version, so batch ``n`` needs version ``n - 1``
    and reads no other. Only the first batch, or a job that never ran, has no
    state (None); state that should be there and is not stops the job.
    """
    if before == 0:
        return None
    path = folder if before is None else f"{folder}/version={before - 1}"
    try:
        stored = spark.read.schema(schema + (", version long" if before is None else "")).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        if before is None:
            return None
        raise RuntimeError(f"the state of batch {before - 1} is missing: {path}") from e
    if before is not None:
        return stored
    latest = stored.agg(F.max("version")).first()[0]
    return None if latest is None else stored.where(F.col("version") == latest).drop("version")


# The versions that this process wrote, by folder. No others are ever removed.
_written: dict[str, list[int]] = {}


def write_version(df: DataFrame, folder: str, version: int) -> None:
    """Write the state after batch ``version``; a replay of that batch still finds the version before it."""
    df.write.mode("overwrite").parquet(f"{folder}/version={int(version)}")
    old = [v for v in _written.get(folder, []) if v < version - 1]
    for v in old:
        _remove(df.sparkSession, f"{folder}/version={v}")
    _written[folder] = sorted({*_written.get(folder, []), int(version)} - set(old))


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder through the file system that it lies on."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(place, True)
