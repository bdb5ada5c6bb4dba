"""Jobs that run in a new scratch folder, for queries that depend on published output."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs.etl import EtlJob
from orderloom.schema import PUBLISHED_TABLE
from orderloom.sinks.landing import land_uploads
from orderloom.sinks.published import OutputLayout
from orderloom.sinks.scratch import scratch_folder, scratch_table_name
from orderloom.sources.tables import load_shop
from orderloom.sources.uploads import load_uploads


def create_scratch_job(
    spark: SparkSession, layout: OutputLayout = OutputLayout.RUNS
) -> EtlJob:
    """Create a job with a new, empty root folder."""
    return EtlJob(spark, str(scratch_folder(spark, "job")), layout=layout)


def create_job_with_uploads(
    spark: SparkSession, data_dir: str, layout: OutputLayout = OutputLayout.RUNS
) -> EtlJob:
    """Create a job and write all uploads from ``data_dir`` to its dataset folder as CSV files."""
    job = create_scratch_job(spark, layout)
    land_uploads(load_uploads(spark, data_dir), job.dataset)
    return job


def run_latest_uploads(
    spark: SparkSession, data_dir: str, n_runs: int
) -> tuple[EtlJob, list[str]]:
    """Land and process uploads, newest first, until ``n_runs`` succeed or none remain.

    Return the job and the published snapshot names, newest first.
    """
    job = create_scratch_job(spark)
    uploads = load_uploads(spark, data_dir)
    pending = uploads.snapshots()[::-1]
    published_runs = []
    while pending and (n_remaining := n_runs - len(published_runs)):
        batch, pending = pending[:n_remaining], pending[n_remaining:]
        land_uploads(uploads.of_snapshots(batch), job.dataset)
        published_runs += [
            run.run_timestamp for run in reversed(job.backfill(batch)) if run.succeeded
        ]
    return job, published_runs


def publish_and_read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job once on the shop tables in ``data_dir`` and read the output through the catalog, as analysts do."""
    job = create_scratch_job(spark)
    job.run_tables(load_shop(spark, data_dir))
    return job.results.declare(scratch_table_name(spark, PUBLISHED_TABLE))
