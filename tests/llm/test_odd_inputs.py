"""Edge cases for every operator and pipeline stage: unusual rows, column conflicts, empty input."""

from collections import Counter
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from heatledger.llm.decontamination import find_contamination
from heatledger.llm.language import identify_language, train_dictionaries
from heatledger.llm.licenses import scan_licenses
from heatledger.llm.line_templates import drop_template_lines
from heatledger.llm.mixing import SourceMixture, cyclic_weights
from heatledger.llm.near_duplicates import near_duplicate_classes
from heatledger.llm.quality import apply_quality_rules
from heatledger.llm.sharding import shard_documents
from heatledger.llm.substrings import remove_repeated_passages
from heatledger.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import documents, generate_text
from tests.support import running_ahead, get_selected_param_values

ROWS = [
    (1, None, None, None),
    (2, "", "aa", "web"),
    (3, " \n\t", "aa", None),
    (None, generate_text(60, "no id"), "aa", "web"),
    (None, None, None, None),
    (4, generate_text(60, "repeated"), "bb", "books"),
    (4, generate_text(60, "repeated"), "bb", "books"),
    (4, generate_text(60, "same id"), None, "books"),
    (-(2**63), generate_text(150_000, "long"), "aa", "web"),
    (2**63 - 1, "x" * 3_000_000, "bb", ""),
    (5, "\0 \U0001f600   İ", "aa", "web"),
]
AUXILIARY_TABLES = {
    "labels": {"doc_id": [4, 5, None], "toxic": [0, None, 1]},
    "benchmark": {"item_id": [1, None], "text": [None, "İ"]},
}

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "found Found_ row row_key text_hash digest size count node group content number line origin"
    " positions unit queue weight _range a.b"
).split()

OPERATORS = {
    "substrings": remove_repeated_passages,
    "near_duplicates": near_duplicate_classes,
    "toxicity": lambda docs: score_toxicity(
        docs,
        train_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id = 5) AS toxic")),
    ),
    "decontamination": lambda docs: find_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "decontamination_by_join": lambda docs: find_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "text"), index_bytes=1
    ),
    "quality": apply_quality_rules,
    "sharding": partial(shard_documents, n_shards=8),
    "line_templates": drop_template_lines,
    "language": lambda docs: identify_language(docs, train_dictionaries(docs)),
    "licenses": scan_licenses,
    "mixing": lambda docs: SourceMixture(
        docs, cyclic_weights(docs, [1]), share=9, max_epochs=1
    ).documents(),
}
STAGES = {f"stage_{name}": stage for name, stage in corpus_pipeline.STAGES}
RESULT_COLUMNS = [
    "n_words",
    "kept",
    "is_toxic",
    "contaminated",
    "slot",
    "margin",
    "licenses",
    "turn",
]


@pytest.fixture(scope="module")
def inputs(spark):
    """Build the inputs with auto-broadcast disabled, so plans match those of a large corpus."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    ids, texts, langs, sources = zip(*ROWS)
    docs = documents(session, texts, doc_id=ids, lang=langs, source=sources)
    docs = docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS + RESULT_COLUMNS)
    )
    docs = docs.withColumn("tags", F.create_map(F.lit("lang"), "lang"))
    return {"odd": docs, "empty": docs.filter("length(text) < 0")}


@pytest.fixture(scope="module")
def results(request, inputs, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for name, columns in AUXILIARY_TABLES.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")

    def run_case(name, input_name):
        docs = inputs[input_name]
        if name in STAGES:
            return STAGES[name](docs.sparkSession, docs, str(data_dir)).toArrow()
        return OPERATORS[name](docs).toArrow()

    cases = get_selected_param_values(request, "name", "rows")
    with running_ahead({case: partial(run_case, *case) for case in cases}) as futures:
        yield futures


@pytest.mark.parametrize("name", [*OPERATORS, *STAGES])
@pytest.mark.parametrize("rows", ["empty"])
def test_empty_input_returns_empty_output(results, name, rows):
    result = results[name, rows].result()
    assert len(result) == 0 and set(result.column_names) > set(CONFLICTING_COLUMNS)


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("rows", ["odd"])
def test_operator_preserves_rows_and_passthrough_columns(results, name, rows):
    result = results[name, rows].result()
    expected_rows = [row for row in ROWS if name != "mixing" or (row[1] or "").split()]
    actual_rows = zip(*result.select(["doc_id", "lang", "source"]).to_pydict().values())
    assert Counter(actual_rows) == Counter(
        (doc_id, *rest) for doc_id, _, *rest in expected_rows
    )
    assert len(set(result.column_names)) == result.num_columns
    assert all(
        set(result[column].to_pylist()) == {column} for column in CONFLICTING_COLUMNS
    )


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("stage_toxicity", 11),
        ("stage_near_duplicates", 7),
        ("stage_decontamination", 10),
        ("stage_mixing", None),
        ("stage_sharding", 11),
    ],
)
@pytest.mark.parametrize("rows", ["odd"])
def test_stage_does_not_modify_retained_rows(results, inputs, name, n_rows, rows):
    result = results[name, rows].result()
    assert set(zip(*result.select(range(4)).to_pydict().values())) <= set(ROWS)
    assert len(result) == n_rows or n_rows is None and len(result) > 0
    if name != "stage_sharding":
        assert result.column_names == inputs[rows].columns
        assert all(
            set(result[c].to_pylist()) == {c}
            for c in CONFLICTING_COLUMNS + RESULT_COLUMNS
        )
