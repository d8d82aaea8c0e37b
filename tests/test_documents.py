"""Tests for the files written by the JSON document export."""

import json
import math

from heatledger.jobs.result_tables import export_documents
from heatledger.schemas import DOUBLE, KPI_EDI, STRING, build_schema
from heatledger.sources.documents import (
    DOCUMENT_COLUMNS,
    with_document_paths,
    export_split_json,
)
from tests.support import assert_rows, frame, utc, write_table

ROWS = build_schema(edificio_id=STRING, kpi_id=STRING, fecha=STRING, v_01=DOUBLE)


def test_document_contains_columns_and_sorted_rows(spark, tmp_path):
    rows = [
        ("001", "KPI_19", "2022-03", math.nan),
        ("001", "KPI_19", "2022-01", 23.567221711311563),
        ("001", "KPI_19", "2022-01", None),
    ]
    base_dir = tmp_path / "not there" / "yét"
    export_split_json(
        frame(spark, rows, ROWS), DOCUMENT_COLUMNS["KPI_19"], str(base_dir)
    )
    assert [path.name for path in base_dir.rglob("*")] == ["001", "KPI_19.json"]
    assert (base_dir / "001" / "KPI_19.json").read_text() == (
        '{"columns":["edificio_id","kpi_id","fecha","v_01"],"data":['
        '["001","KPI_19","2022-01",null],'
        '["001","KPI_19","2022-01",23.5672217113],'
        '["001","KPI_19","2022-03",null]]}'
    )


def test_document_spans_multiple_arrow_batches(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rows = [[name, "KPI_19", "2022-01", n] for name in "ab" for n in range(8)]
    expected = with_document_paths(
        frame(session, [(name, "KPI_19") for name in "abc"], ROWS)
    )
    export_split_json(
        frame(session, map(tuple, rows), ROWS), ROWS.names, str(tmp_path), expected
    )
    documents = [
        json.loads(path.read_text())["data"] for path in sorted(tmp_path.glob("*/*"))
    ]
    assert documents == [rows[:8], rows[8:], []]


def test_building_ids_cannot_cause_path_traversal_or_collisions(spark, tmp_path):
    # Adversarial IDs crafted to break the output directory layout.
    ids = [
        "..",
        ".",
        "",
        "../up",
        "/root",
        "a b",
        "a+b",
        "~",
        "_",
        "~_",
        "é" * 200,
        "é" * 201,
    ]
    df = frame(spark, [(name, "KPI_19", "2022-01", 1) for name in ids], ROWS)
    export_split_json(df, DOCUMENT_COLUMNS["KPI_19"], str(tmp_path / "base"))
    paths = list(tmp_path.rglob("*.json"))
    assert {path.parent.parent for path in paths} == {tmp_path / "base"}
    assert sorted(
        json.loads(path.read_text())["data"][0][0] for path in paths
    ) == sorted(ids)


def test_rerun_overwrites_documents_and_empties_stale_ones(spark, tmp_path):
    def export(table_name, *rows):
        kpi_rows = [
            (name, "KPI_20", "2022-01", v, None, None, utc("2022-01-01"))
            for name, v in rows
        ]
        source = write_table(tmp_path / table_name, kpi_rows, KPI_EDI)
        exported = export_documents(spark, source=source, exports=str(tmp_path / "out"))
        return exported.select("edificio_id", "v_01")

    initial_rows = [("a", 1), ("a", 1), ("b", 2), ("_é %41", 4)]
    assert_rows(export("nothing"), [])
    assert_rows(export("first", *initial_rows), initial_rows)
    (tmp_path / "out" / "b" / "KPI_20.json").write_text(
        "corrupted for the test, and never parsed"
    )
    assert_rows(export("second", ("a", 3)), [("a", 3)])
    assert (
        json.loads((tmp_path / "out" / "b" / "KPI_20.json").read_text())["data"] == []
    )
