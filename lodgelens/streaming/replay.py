"""Backfilling: feeding a table that already exists through a streaming job.

The rows land in the job's inbox as several deliveries. The job is started for each and stops
after it, so every delivery but the first is a restart from the checkpoint.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgelens.runtime.folders import Folder
from lodgelens.sources.documents import write_files
from lodgelens.streaming.job import StreamingJob

DEFAULT_NUM_BATCHES = 3


def replay_rows(
    job: StreamingJob, df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay ``df`` through the job as Parquet files and return the job's result."""
    staging = _new_staging_folder(job)
    _assign_batches(job, df, num_batches).write.partitionBy("folder").parquet(
        str(staging)
    )
    return _process_staged_batches(job, staging)


def replay_files(
    job: StreamingJob, files: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay each row's ``content`` as a file named ``file_name`` and return the job's result."""
    staging = _new_staging_folder(job)
    write_files(_assign_batches(job, files, num_batches), str(staging))
    return _process_staged_batches(job, staging)


def _assign_batches(job: StreamingJob, df: DataFrame, num_batches: int) -> DataFrame:
    """Assign each row a ``folder`` round-robin, so that duplicates and late rows span batches."""
    input_df = df.to(StructType.fromDDL(job.input_schema))
    return input_df.withColumn(
        "folder", F.pmod(F.monotonically_increasing_id(), num_batches)
    )


def _new_staging_folder(job: StreamingJob) -> Folder:
    return Folder(job.spark, f"{job.folder}/_outbox-{uuid.uuid4().hex}")


def _process_staged_batches(job: StreamingJob, staging: Folder) -> DataFrame:
    input_folder = Folder(job.spark, f"{job.folder}/inbox").create()
    stream = job.watch(str(input_folder))
    for name in sorted(
        name for name in staging.names() if not name.startswith(("_", "."))
    ):
        (staging / name).publish_as(input_folder / f"delivery-{uuid.uuid4().hex}")
        job.catch_up(stream)
    return job.result()
