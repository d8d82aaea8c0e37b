"""Five-stage pipeline from raw documents to training shards. Each stage feeds the next."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.llm import queries
from heatledger.llm.decontamination import find_contamination
from heatledger.llm.mixing import SourceMixture, cyclic_weights
from heatledger.llm.near_duplicates import drop_near_duplicates
from heatledger.llm.sharding import shard_documents
from heatledger.llm.toxicity import score_toxicity
from heatledger.session import new_work_dir


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, plus a ``row`` struct that protects the original columns."""
    return docs.select("doc_id", "text", "source", F.struct("*").alias("row"))


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels in ``sf_dir``."""
    model = queries.build_toxicity_model(docs, queries.read(spark, sf_dir, "labels"))
    return (
        score_toxicity(_wrap_rows(docs), model).filter("NOT is_toxic").select("row.*")
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``."""
    flagged_df = find_contamination(
        _wrap_rows(docs), queries.read(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, so that each appears zero to three times."""
    weights = cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return SourceMixture(_wrap_rows(docs), weights).documents().select("row.*")


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``shard`` and ``slot`` across eight shards balanced by byte size."""
    return shard_documents(docs, n_shards=queries.N_SHARDS)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each output to the shared work dir."""
    work_dir = new_work_dir(spark, "corpus")
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
