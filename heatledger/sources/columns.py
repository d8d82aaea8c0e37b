"""Validate input files against their declared schemas.

Spark fills a declared column that is missing from a file with nulls, which would overwrite valid
indicators with empty ones. Schema merging would also hide this, so every file's footer is checked.
"""

import re
from collections.abc import Collection, Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from heatledger.sources.files import Folder

# (stored type, declared type) pairs for which the upcast is lossless.
_ALLOWED_UPCASTS = {("int", "bigint"), ("int", "double"), ("float", "double")}


class InputError(ValueError):
    """Raised when a job's input fails validation."""


def require_columns(
    actual_schema: StructType, expected_schema: StructType, source: str
) -> None:
    """Raise `InputError` listing every expected column that is missing or type-incompatible."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        actual = actual_types.get(field.name.lower())
        expected = field.dataType.simpleString()
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif actual != expected and (actual, expected) not in _ALLOWED_UPCASTS:
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise InputError(f"{source}: {'; '.join(errors)}")


def get_input_files(df: DataFrame) -> list[str]:
    """Return the input file URIs of ``df``, fetched from the JVM in a single call."""
    array_seq = getattr(df.sparkSession._jvm, "scala.collection.immutable.ArraySeq")
    return array_seq.unsafeWrapArray(df._jdf.inputFiles()).mkString(" ").split()


def require_file_columns(
    spark: SparkSession, files: Collection[str], schema: StructType
) -> None:
    """Validate each Parquet file with `require_columns`. Partition columns count as present."""
    for uri in (
        _select_file_per_schema(spark, files, schema) if len(files) > 1 else files
    ):
        path = unquote(uri)
        data_schema = StructType(
            [field for field in schema if f"/{field.name}=" not in path]
        )
        required = {name.lower() for name in data_schema.names}
        file_schema = Folder(spark, path).parquet_schema()
        actual_schema = pa.schema(
            field for field in file_schema if field.name.lower() in required
        )
        require_columns(from_arrow_schema(actual_schema), data_schema, path)


def _select_file_per_schema(
    spark: SparkSession, files: Collection[str], schema: StructType
) -> list[str]:
    """Return one representative file per distinct physical schema of the declared columns.

    Footers are read on the executors. A file that Arrow cannot read from there forms its own
    group, so it is still validated.
    """
    names = schema.names
    required = {name.lower() for name in names}

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = {}

        def fingerprint(uri: str) -> str:
            parsed = urlsplit(re.sub(r"^s3[an]:", "s3:", uri))
            try:
                if parsed[:2] not in fs_cache:
                    fs_cache[parsed[:2]], _ = FileSystem.from_uri(parsed.geturl())
                file_schema = pq.read_schema(
                    unquote(parsed.path), filesystem=fs_cache[parsed[:2]]
                )
            except (OSError, pa.ArrowException):
                return uri
            columns = [
                f"{f.name} {f.type}" for f in file_schema if f.name.lower() in required
            ]
            return repr(
                [sorted(columns), [name for name in names if f"/{name}=" in uri]]
            )

        for batch in batches:
            yield batch.append_column(
                "kind", pa.array(map(fingerprint, batch["uri"].to_pylist()))
            )

    files_df = spark.createDataFrame(pa.table({"uri": list(files)}))
    samples_df = (
        files_df.mapInArrow(add_fingerprints, "uri string, kind string")
        .groupBy("kind")
        .agg(F.min("uri"))
    )
    return sorted(uri for _, uri in samples_df.collect())
