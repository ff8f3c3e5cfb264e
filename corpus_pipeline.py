"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
The first three preserve all input columns, regardless of name, and duplicate rows. Texts that are
null or contain no letters are dropped by the language stage, long texts are never truncated, and
an empty corpus produces no rows. Because the stages share executors, each one caps the session's
Arrow batch size unless it is already configured.

Run it as `python corpus_pipeline.py CORPUS OUTPUT`, or submit it to a cluster.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.batches import use_small_batches
from tillflow.llm.language import fit_language_model, filter_by_language
from tillflow.llm.near_duplicates import drop_near_duplicates
from tillflow.llm.packing import pack_documents
from tillflow.llm.queries import read_corpus_table
from tillflow.llm.toxicity import drop_toxic, fit_toxicity
from tillflow.session import build_session
from tillflow.sources.scratch import Workspace, materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the corpus's `labels` table."""
    use_small_batches(spark)
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or do not clearly match one corpus language."""
    use_small_batches(spark)
    return filter_by_language(docs, fit_language_model(docs))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate group."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row of token IDs per segment."""
    use_small_batches(spark)
    return (
        pack_documents(docs)
        .drop("loss_mask")
        .withColumn("ids_crc32", F.crc32("token_ids"))
    )


STAGES = [
    ("toxicity", without_toxic),
    ("language", in_known_language),
    ("near_duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus, materializing each stage's output as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    with Workspace() as workspace:
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir), replacing=docs)
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
