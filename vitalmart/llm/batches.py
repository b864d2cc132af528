"""Run Arrow UDFs on text columns in batches of bounded size."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to the given columns as an Arrow UDF.

    Each task has its own copy of ``func``, which may keep state across batches. Text uses many
    times more memory once split into words, so this lowers the session's Arrow batch byte limit
    unless one is already set. A text that exceeds the limit gets its own batch.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)

    def run(*arrays):
        result = func(*arrays)
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
        return result

    return arrow_udf(run, return_type)(*columns)
