"""Build packed training sequences from raw documents: drop toxic, low-quality and near-duplicate texts, then pack.

Each stage takes `(spark, docs, sf_dir)` and processes all of `docs`. The two classifiers are trained on the labelled
rows of the `documents` and `labels` tables in `sf_dir`, so their predictions do not depend on what earlier stages
removed. Null and empty texts pass the toxicity stage and are dropped by the quality stage, and duplicate rows are
dropped by the deduplication stage. The filters preserve all input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from airtally.llm import near_duplicates, packing, quality, toxicity
from airtally.llm.queries import read_table
from airtally.storage.scratch import materialize_with_cleanup


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose predicted probability of being toxic is below 0.5."""
    model = toxicity.train(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base rules and the quality classifier."""
    model = quality.train(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its assigned sequence and its position in that sequence."""
    return packing.pack_items(packing.to_packing_items(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table, materializing the output of each stage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(stage(spark, docs, sf_dir))
    return docs
