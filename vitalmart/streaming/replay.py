"""Rebuild a streaming job's tables by replaying archived data through a new job in batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, pmod, size, unix_micros

from vitalmart.functions.columns import hash_bucket
from vitalmart.sources.delivery import restore_files, stream_delivery
from vitalmart.sources.files import Folder
from vitalmart.sources.scratch import create_scratch_folder, scratch_scope
from vitalmart.sources.tables import stream_inbox
from vitalmart.streaming.running import StreamingJob

DEFAULT_NUM_BATCHES = 3

_BATCH_COLUMN = "Batch"


def replay_rows(
    job: StreamingJob, df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> None:
    """Replay rows in hash-assigned batches, so any batch may contain any year and area."""
    _replay_table(
        job, df.withColumn(_BATCH_COLUMN, hash_bucket(df.columns, num_batches))
    )


def replay_in_order(
    job: StreamingJob,
    df: DataFrame,
    time_col: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay rows in consecutive ranges of ``time_col`` with roughly equal row counts."""
    epoch_micros = unix_micros(time_col)
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = df.select(percentile_approx(epoch_micros, percentiles, 100)).scalar()
    batch_id = size(F.filter("_Ends", lambda bound: bound < epoch_micros))
    _replay_table(
        job,
        df.withColumn("_Ends", upper_bounds)
        .withColumn(_BATCH_COLUMN, batch_id)
        .drop("_Ends"),
    )


def replay_files(
    job: StreamingJob, lines_df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> None:
    """Replay an archived CSV delivery without splitting any file across batches."""
    batched_df = lines_df.withColumn(_BATCH_COLUMN, pmod("FileID", lit(num_batches)))
    _replay(
        job,
        lambda path: restore_files(batched_df, path, [_BATCH_COLUMN]),
        lambda inbox_dir: stream_delivery(job.spark, inbox_dir),
    )


def _replay_table(job: StreamingJob, batched_df: DataFrame) -> None:
    _replay(
        job,
        batched_df.write.partitionBy(_BATCH_COLUMN).parquet,
        lambda inbox_dir: stream_inbox(
            job.spark, inbox_dir, batched_df.drop(_BATCH_COLUMN).schema
        ),
    )


def _replay(
    job: StreamingJob,
    stage_batches: Callable[[str], None],
    read_stream: Callable[[str], DataFrame],
) -> None:
    """Move staged batches into an inbox one at a time, running the job to completion for each."""
    if job.has_progress():
        raise FileExistsError(
            f"{job.path} is in use; a replay would feed it the same rows again"
        )
    spark = job.spark
    with scratch_scope():
        root = create_scratch_folder(spark, "replay")
        staging = Folder(spark, f"{root}/pending")
        inbox = Folder(spark, f"{root}/inbox")
        stage_batches(staging.path)
        inbox.create()
        partition_names = sorted(
            staging.names(f"{_BATCH_COLUMN}=*"),
            key=lambda name: int(name.partition("=")[2]),
        )
        for name in partition_names:
            Folder(spark, f"{staging.path}/{name}").move_to(
                Folder(spark, f"{inbox.path}/{name}")
            )
            job.run(read_stream(inbox.path), spark.sparkContext.defaultParallelism)
