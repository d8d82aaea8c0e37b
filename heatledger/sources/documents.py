"""Read and write JSON documents for a web service: ``<base>/<building>/<indicator>.json``.

A document is ``{"columns": [names], "data": [[cells], ...]}``. Spark's file writers choose their
own file names, so the executors write the documents directly through Arrow's file systems.
"""

import itertools
import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.functions.numbers import finite_or_null_sql
from heatledger.schemas import CO2_REDUCTION, ENERGY_SAVINGS, BUILDING_KPI_KEY
from heatledger.sources.files import Folder

DOCUMENT_COLUMNS = {
    ENERGY_SAVINGS: ("edificio_id", "kpi_id", "fecha", "v_01"),
    CO2_REDUCTION: ("edificio_id", "kpi_id", "fecha", "v_01", "v_02"),
}

_DECIMALS = 10
_MAX_FILENAME_LENGTH = 200
_DOCUMENT_READ_OPTIONS = {"pathGlobFilter": "*.json", "recursiveFileLookup": True}

_Batches = Iterator[pa.RecordBatch]


def _encode_path_segment(id_col: str) -> Column:
    """Encode an id as a unique, safe file name. Ordinary ids are unchanged.

    Other ids are URL-encoded. Names that would be empty or hidden are prefixed with '~', and an id
    too long for a file name is replaced by its hash.
    """
    encoded = f"replace(url_encode({id_col}), '*', '%2A')"
    return F.expr(
        f"""CASE WHEN length({encoded}) > {_MAX_FILENAME_LENGTH} THEN '~' || sha2({id_col}, 256)
                 WHEN left({encoded}, 1) IN ('', '.', '_') THEN '~' || {encoded}
                 ELSE {encoded} END"""
    )


def _make_document_writer(
    base_uri: str, columns: Sequence[str]
) -> Callable[[_Batches], _Batches]:
    """Return a ``mapInArrow`` function that streams sorted batches into JSON documents.

    No document has to fit in memory. Each is written to a hidden temporary file and then renamed,
    so readers never see a partial document and task retries are idempotent.
    """
    arrow_uri = re.sub(r"^s3[an]:", "s3:", base_uri)
    json_prefix = (
        f'{{"columns":{json.dumps(list(columns), separators=(",", ":"))},"data":['
    )

    def iter_chunks(batches: _Batches) -> Iterator[tuple[str, str]]:
        """Yield the path and comma-joined JSON rows of each document in each batch."""
        for batch in batches:
            runs = pc.run_end_encode(batch["path"])
            end_offsets = np.cumsum(batch["cells"].is_valid())[
                runs.run_ends.to_numpy() - 1
            ]
            rows = pa.ListArray.from_arrays(
                np.append(0, end_offsets), batch["cells"].drop_null()
            )
            json_chunks = pc.binary_join(rows, pa.scalar(",", batch["cells"].type))
            yield from zip(
                runs.values.to_pylist(), json_chunks.to_pylist(), strict=True
            )

    def write_partition(batches: _Batches) -> _Batches:
        fs, base_dir = FileSystem.from_uri(arrow_uri)
        for path, chunks in itertools.groupby(
            iter_chunks(batches), lambda chunk: chunk[0]
        ):
            building_dir = f"{base_dir}/{path.partition('/')[0]}"
            fs.create_dir(building_dir)
            temp_path = f"{building_dir}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
                stream.write(json_prefix.encode())
                for index, text in enumerate(text for _, text in chunks if text):
                    stream.write(f"{',' if index else ''}{text}".encode())
                stream.write(b"]}")
            fs.move(temp_path, f"{base_dir}/{path}")
        return iter(())

    return write_partition


def with_document_paths(df: DataFrame) -> DataFrame:
    """Add each row's document ``path``, relative to the base folder."""
    segments = (_encode_path_segment(key) for key in BUILDING_KPI_KEY)
    return df.withColumn("path", F.concat(F.concat_ws("/", *segments), F.lit(".json")))


def list_documents(spark: SparkSession, base_path: str) -> DataFrame:
    """List the ``path`` of every document under ``base_path`` without opening any of them."""
    files = spark.read.format("binaryFile").load(base_path, **_DOCUMENT_READ_OPTIONS)
    return files.selectExpr("substring_index(path, '/', -2) AS path")


def export_split_json(
    df: DataFrame,
    columns: Sequence[str],
    base_path: str,
    expected_paths: DataFrame | None = None,
) -> None:
    """Write one document per building and indicator in ``df``, overwriting any existing one.

    Rows are sorted ascending by ``columns``, nulls first. Numbers are rounded to ten decimals and
    non-finite values become null. Any ``path`` in ``expected_paths`` without rows gets an empty
    document, so stale data is not served.
    """
    base_dir = Folder(df.sparkSession, base_path)
    base_dir.create()
    float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    cell_exprs = [
        (
            f"round({finite_or_null_sql(f'double({name})')}, {_DECIMALS})"
            if name in float_cols
            else name
        )
        for name in columns
    ]
    rows = with_document_paths(df).selectExpr(
        "path",
        f"struct({', '.join(cell_exprs)}) AS position",
        f"to_json(array({', '.join(f'cast({expr} AS variant)' for expr in cell_exprs)})) AS cells",
    )
    if expected_paths is not None:
        rows = rows.unionByName(expected_paths.select("path"), allowMissingColumns=True)
    sorted_df = (
        rows.repartition("path")
        .sortWithinPartitions("path", "position")
        .drop("position")
    )
    write_df = sorted_df.mapInArrow(
        _make_document_writer(base_dir.uri(), columns), "path string"
    )
    write_df.write.format("noop").mode("append").save()


def read_split_json(spark: SparkSession, base_path: str) -> DataFrame:
    """Read every data row of the documents under ``base_path``, with its row number and header."""
    documents = spark.read.json(
        base_path,
        schema="columns array<string>, data array<array<string>>",
        mode="FAILFAST",
        **_DOCUMENT_READ_OPTIONS,
    )
    return (
        documents.selectExpr("columns", "posexplode(data) AS (place, cells)")
        .selectExpr("*", "map_from_arrays(columns, cells) AS cell")
        .selectExpr(
            "cell['edificio_id'] AS edificio_id",
            "cell['kpi_id'] AS kpi_id",
            "place + 1 AS row_no",
            "array_join(columns, ',') AS header",
            "cell['fecha'] AS fecha",
            "double(cell['v_01']) AS v_01",
            "double(cell['v_02']) AS v_02",
        )
    )
