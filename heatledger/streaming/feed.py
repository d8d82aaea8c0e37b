"""Read a landing folder as a stream and process it in micro-batches."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from heatledger.schemas import TELEMETRY
from heatledger.sources.columns import get_input_files, require_file_columns
from heatledger.sources.files import Folder
from heatledger.sources.inputs import nullify_non_finite
from heatledger.sources.tables import BatchMarker, is_versioned

# Process a backlog in batches of about this size, so that an interruption loses little work.
MAX_BATCH_BYTES = 256 << 30

# By default Spark skips files that were modified over a week before the newest one, such as a
# backlog that is moved in. Disabling this means Spark has to track every file name indefinitely.
_MAX_FILE_AGE = "1000000d"

_OWNER_FILE = "stream.txt"


class ParquetStreamSource:
    """Exposes a Parquet file or folder as the stream ``rows``, with non-finite numbers set to null.

    Each file is validated against ``schema`` before its rows are processed. An invalid file fails
    the stream until it is replaced. ``max_files`` limits batches by file count instead of bytes.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType = TELEMETRY,
        max_files: int | None = None,
    ):
        if is_versioned(spark, location):
            raise ValueError(
                f"{location} is a table that gets rewritten, not a landing folder."
            )
        self._spark = spark
        self._location = location
        self._schema = schema
        self._checked: set[str] = set()
        self._check_new_files()
        if Folder(spark, location).is_file():
            # The file source rejects a single file path, but accepts a glob that matches only it.
            location = re.sub(r"[^/]+$", r"{\g<0>}", location)
        file_limit = {"maxFilesPerTrigger": max_files}
        batch_limit = (
            file_limit if max_files else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
        )
        reader = spark.readStream.schema(schema).options(
            maxFileAge=_MAX_FILE_AGE, **batch_limit
        )
        self.rows = nullify_non_finite(reader.parquet(location).select(*schema.names))

    def _check_new_files(self) -> None:
        files = set(
            get_input_files(
                self._spark.read.schema(self._schema).parquet(self._location)
            )
        )
        require_file_columns(self._spark, files - self._checked, self._schema)
        self._checked = files

    def run(
        self,
        stream_name: str,
        process_batch: Callable[[DataFrame, BatchMarker], None],
        output: str,
        every: str | None,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Call ``process_batch`` with each micro-batch of new or changed rows and its batch marker.

        ``prepare`` transforms the streaming DataFrame, so it can prune the scan and be stateful.
        If ``every`` is a trigger interval such as '5 minutes', the query runs until stopped.
        Otherwise it returns once all available files are processed. Failures are raised either way.
        """

        def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
            self._check_new_files()
            process_batch(batch_df, ("batch", batch_id))

        _claim_output(Folder(self._spark, output), stream_name)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        query = (
            prepare(self.rows)
            .writeStream.queryName(f"{stream_name} to {output}")
            .outputMode("update")
            .foreachBatch(validate_and_process)
            .option("checkpointLocation", f"{output}/checkpoint")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _claim_output(output: Folder, stream_name: str) -> None:
    """Record this stream as the owner of ``output``, or raise if another stream owns it.

    Reusing another stream's checkpoint would silently skip every file that stream has read.
    """
    if not output.exists(_OWNER_FILE):
        output.add_text(_OWNER_FILE, stream_name)
    elif (owner := output.read_text(_OWNER_FILE)) != stream_name:
        raise ValueError(f"{output.uri()} is the output of the {owner} stream.")
