"""Keep the enrollment table current while roster rows land.

Roster rows arrive as files in a landing folder and are read with Structured
Streaming. Each micro-batch (``foreachBatch``):

1. stores its rows under ``landed/_epoch=N``;
2. finds the extract files it touched and re-screens each of them whole, from
   every row of the file landed so far (reading only the epochs that hold rows
   of those files), so a row that lands days late joins its own file's batch
   and can change what that file contributes;
3. stores those files' contributions under ``contrib/_epoch=N`` and the list of
   files under ``touched/_epoch=N`` (a file's current contribution is the one
   from the latest epoch that touched it);
4. upserts the enrollment table: keys the touched files held before or hold now
   are recomputed from current contributions; every other key is carried over.
   The result is ``enrollments/_epoch=N``.

Every write of epoch N replaces only the ``_epoch=N`` partition and reads only
earlier epochs, so a batch replayed after a failure rewrites the same data: with
the stream's checkpoint this gives no lost and no doubled rows across restarts.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caresift.plans.enrollments import ENROLLMENT_COLUMNS, KEY, file_order, merge_latest
from caresift.plans.profiles import PROFILES
from caresift.plans.screening import long_form_matches, screen_kept
from caresift.session import stored
from caresift.sources.tables import Lookups, read_if_written


class EnrollmentStream:
    def __init__(self, spark: SparkSession, lookups: Lookups, state_path: str, as_of):
        self.spark = spark
        self.lookups = lookups
        self.state = state_path.rstrip("/")
        self.as_of = as_of

    @cached_property
    def _shared_lookups(self) -> Lookups:
        """The lookups with the patients' code sets, which are matched once for all batches of a run."""
        matches = long_form_matches(self.lookups, [p.name for p in PROFILES.values() if p.uses_codes])
        return replace(self.lookups, matches=stored(matches))

    def _read(self, name: str, before: int | None = None) -> DataFrame | None:
        df = read_if_written(self.spark, f"{self.state}/{name}")
        return df if df is None or before is None else df.filter(F.col("_epoch") < before)

    def _write(self, df: DataFrame, name: str, epoch: int) -> None:
        (df.withColumn("_epoch", F.lit(epoch)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_epoch")
         .parquet(f"{self.state}/{name}"))

    def _latest(self, name: str, before: int) -> DataFrame | None:
        table = self._read(name, before)
        if table is None:
            return None
        last = table.agg(F.max("_epoch")).first()[0]
        return None if last is None else table.filter(F.col("_epoch") == last).drop("_epoch")

    def _current_contributions(self, upto: int) -> DataFrame | None:
        touched = self._read("touched", upto + 1)
        contrib = self._read("contrib", upto + 1)
        if touched is None or contrib is None:
            return None
        latest = touched.groupBy("source_file").agg(F.max("_epoch").alias("_epoch"))
        return contrib.join(latest, ["source_file", "_epoch"], "inner").drop("_epoch")

    def _rows_of(self, files: DataFrame, epoch: int) -> DataFrame:
        """Every landed row of ``files`` up to this epoch.

        Only the epochs that earlier touched one of the files are read (the
        touched log names them), so a batch reads its own rows plus the
        earlier partitions its late rows belong to, not all landed data.
        """
        epochs = [epoch]
        touched = self._read("touched", epoch)
        if touched is not None:
            earlier = touched.join(files, "source_file", "left_semi").select("_epoch").distinct().collect()
            epochs += [r._epoch for r in earlier]
        landed = self._read("landed", epoch + 1).filter(F.col("_epoch").isin(epochs)).drop("_epoch")
        return landed.join(files, "source_file", "left_semi")

    def process(self, batch: DataFrame, epoch: int) -> None:
        if batch.limit(1).count() == 0:
            return
        self._write(batch, "landed", epoch)
        files = batch.select("source_file").distinct()
        rows = self._rows_of(files, epoch)
        kept = screen_kept(rows, self._shared_lookups, self.as_of, batch_cols=("source_file",))
        contributions = kept.join(file_order(rows), "source_file", "inner")

        before = self._current_contributions(epoch - 1)
        self._write(contributions, "contrib", epoch)
        self._write(files, "touched", epoch)

        written = self._read("contrib", epoch + 1)
        touched_keys = (contributions.select(*KEY).limit(0) if written is None
                        else written.filter(F.col("_epoch") == epoch).select(*KEY))
        if before is not None:
            touched_keys = touched_keys.unionByName(before.join(files, "source_file", "left_semi").select(*KEY))
        touched_keys = touched_keys.distinct()
        current = self._current_contributions(epoch)
        if current is None:
            current = contributions.limit(0)
        recomputed = merge_latest(current.join(touched_keys, KEY, "left_semi").select(*ENROLLMENT_COLUMNS, "_file_first_at"))
        previous = self._latest("enrollments", epoch)
        table = recomputed if previous is None else (
            previous.join(touched_keys, KEY, "left_anti").unionByName(recomputed.select(*previous.columns)))
        self._write(table, "enrollments", epoch)

    def table(self) -> DataFrame:
        """The latest enrollment table."""
        latest = self._latest("enrollments", 1 << 62)
        if latest is None:
            raise RuntimeError("no batch has been processed yet")
        return latest.select(*ENROLLMENT_COLUMNS)


def run_enrollment_stream(spark: SparkSession, landing_path: str, schema: StructType, lookups: Lookups,
                          state_path: str, as_of, files_per_batch: int = 3) -> DataFrame:
    """Process every file now in the landing folder, then stop; return the enrollment table.

    Restarting with the same ``state_path`` resumes from the stream's checkpoint.
    """
    job = EnrollmentStream(spark, lookups, state_path, as_of)
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_path))
    query = (stream.writeStream.foreachBatch(job.process)
             .option("checkpointLocation", f"{job.state}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return job.table()
