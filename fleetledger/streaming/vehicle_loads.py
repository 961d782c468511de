"""Loading vehicle records that arrive as files: collect them on a stream, load each run once it is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetledger import schemas
from fleetledger.plans.vehicle_load import LoadResult, VehicleState, run_vehicle_load
from fleetledger.sources import store


def start_vehicle_arrivals(spark: SparkSession, source: str, state: VehicleState, checkpoint: str,
                           files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Append arriving raw records to the state's raw table, one committed folder per micro-batch.

    A run may be spread over any number of files and micro-batches; nothing is
    loaded here.
    """
    raw = (spark.readStream.schema(schemas.VEHICLE_RECORDS).option("maxFilesPerTrigger", files_per_trigger)
           .parquet(source))

    def collect(batch: DataFrame, epoch_id: int) -> None:
        epoch = f"e{epoch_id:012d}"
        if not store.has_version(spark, state.path("vehicle_raw"), epoch, prefix="a"):
            store.append(batch, state.path("vehicle_raw"), version=epoch)

    writer = raw.writeStream.foreachBatch(collect).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def complete_runs(state: VehicleState, quiet: int = 0) -> list[str]:
    """Delivered runs of which none of the last ``quiet`` deliveries brought a record."""
    raw = store.read_appended(state.spark, state.path("vehicle_raw"), schemas.VEHICLE_RECORDS)
    if not raw.inputFiles():
        return []
    number = F.regexp_extract("_metadata.file_path", r"/a-(\d+)-[^/]*/[^/]*$", 1).cast("long")
    latest = raw.groupBy("oic_instance_id").agg(F.max(number).alias("latest")).collect()  # one short row for each run
    newest = max((r.latest for r in latest), default=0)
    return sorted(r.oic_instance_id for r in latest if r.oic_instance_id is not None and r.latest <= newest - quiet)


def load_arrived_runs(state: VehicleState, lookups: DataFrame, load_runs: DataFrame, runs: list[str] | None = None,
                      quiet: int = 0) -> LoadResult | None:
    """Load runs whose delivery is complete and that haven't been loaded, as if one after another.

    To be called again as deliveries arrive: each run is loaded once.  A load that
    stopped part-way is finished first.  ``runs`` names complete runs; without it a run counts as
    complete when the last ``quiet`` deliveries brought nothing of it.  Records that arrive
    for a run after its load stay in the raw table.
    """
    raw = store.read_appended(state.spark, state.path("vehicle_raw"), schemas.VEHICLE_RECORDS)
    for stopped in state.unfinished():
        run_vehicle_load(state, raw, lookups, load_runs, stopped)
    loaded = state.loaded_runs()
    runs = [r for r in (complete_runs(state, quiet) if runs is None else runs) if r not in loaded]
    return run_vehicle_load(state, raw, lookups, load_runs, runs) if runs else None
