"""The ready-made queries and the pipeline, on the sample corpus."""

import re
from functools import partial

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from heatledger.llm import __main__ as command_line
from heatledger.llm import queries
from tests.support import (
    assert_same_table,
    collect_rows,
    run_sql,
    running_ahead,
    get_reference_sql,
)

EXACT_QUERIES = [
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.quality_verdicts,
]
NATIVE_QUERIES = [
    queries.source_mix,
    queries.quality_verdicts,
    queries.boilerplate_lines,
]
SHUFFLE_FREE_QUERIES = [
    queries.toxicity_scores,
    queries.benchmark_overlap,
    queries.quality_verdicts,
    queries.language_predictions,
]
OTHER_QUERIES = [corpus_pipeline.run, queries.near_duplicates, queries.stated_licenses]


@pytest.fixture(scope="module")
def runs(spark, sample_data):
    """Each query's rows and the plan that made them, without broadcasts of the optimizer's own."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run(query):
        result = query(session, str(sample_data))
        rows = result.toArrow()
        plan = result._jdf.queryExecution().executedPlan().toString()
        return rows, plan.partition("== Initial Plan ==")[0]

    tasks = {
        query: partial(run, query)
        for query in OTHER_QUERIES
        + EXACT_QUERIES
        + NATIVE_QUERIES
        + SHUFFLE_FREE_QUERIES
    }
    with running_ahead(tasks) as futures:
        yield futures


@pytest.fixture
def ask(runs, sample_data, tmp_path):
    """Runs SQL over the sample tables and the ``result`` of a query."""

    def ask(query, sql):
        file = tmp_path / f"{query.__name__}.parquet"
        pq.write_table(runs[query].result()[0], file)
        return collect_rows(
            run_sql(f"WITH result AS (FROM '{file}') {sql}", sample_data)
        )

    return ask


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_its_statement(runs, sample_data, query):
    assert_same_table(
        runs[query].result()[0], run_sql(get_reference_sql(query), sample_data)
    )


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_no_python_runs_in_tasks(runs, query):
    assert not re.search("Python|Arrow|Pandas", runs[query].result()[1])


@pytest.mark.parametrize("query", SHUFFLE_FREE_QUERIES)
def test_texts_are_judged_where_they_are_read(runs, query):
    assert "Exchange" not in runs[query].result()[1]


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.boilerplate_lines]
)
def test_several_joins_share_one_shuffle_of_the_texts(runs, query):
    assert runs[query].result()[1].count("FileScan parquet") == 1


def test_held_out_toxicity(ask):
    [(recall, false_alarms)] = ask(
        queries.toxicity_scores,
        """SELECT avg(predicted) FILTER (toxic = 1), avg(predicted) FILTER (toxic = 0)
        FROM result JOIN labels USING (doc_id) WHERE held_out""",
    )
    assert recall > 0.65 and false_alarms < 0.05


def test_held_out_languages(ask):
    right = "avg((lang = lang_pred)::INT) FROM result JOIN documents USING (doc_id) WHERE held_out"
    assert ask(queries.language_predictions, f"SELECT {right}")[0][0] > 0.98


def test_rules_keep_exactly_the_good_documents_that_are_long_enough(ask):
    wrong = "FROM result JOIN labels USING (doc_id) WHERE n_words >= 50 AND kept != (quality = 1)"
    assert ask(queries.quality_verdicts, wrong) == []


def test_licences_are_those_of_the_notices(ask):
    found = ask(
        queries.stated_licenses,
        """SELECT DISTINCT regexp_extract(text, 'MIT L|Apache|GNU G|CC BY|rights res'), licenses
        FROM result JOIN documents USING (doc_id) ORDER BY ALL""",
    )
    assert [licenses for _, licenses in found] == [
        "",
        "Apache-2.0",
        "CC-BY-NC-4.0",
        "GPL-3.0",
        "MIT",
        "LicenseRef-All-Rights-Reserved",
    ]


def test_every_decision_of_the_pipeline_takes_effect(ask):
    copies = dict(
        ask(corpus_pipeline.run, "SELECT doc_id, count(*) FROM result GROUP BY ALL")
    )
    toxic = ask(
        queries.toxicity_scores, "SELECT doc_id FROM result WHERE predicted = 1"
    )
    leaked = ask(
        queries.benchmark_overlap, "SELECT doc_id FROM result WHERE contaminated"
    )
    classes = dict(ask(queries.near_duplicates, "SELECT doc_id, class_id FROM result"))
    assert (
        toxic
        and leaked
        and not copies.keys() & {doc_id for (doc_id,) in toxic + leaked}
    )
    assert len({classes[doc_id] for doc_id in copies}) == len(copies) > 400
    assert {1, 2} <= set(copies.values()) <= {1, 2, 3}
    shards = ask(
        corpus_pipeline.run, "SELECT sum(strlen(text))::INT FROM result GROUP BY shard"
    )
    assert len(shards) == 8 and max(shards)[0] < 1.02 * min(shards)[0]


def test_the_command_line_saves_a_result(spark, sample_data, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(
        ["balanced_shards", str(sample_data), "--save", str(tmp_path / "plan")]
    )
    sizes = pq.read_table(tmp_path / "plan").to_pandas().groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(8)) and sizes.max() < 1.001 * sizes.min()
