"""Predefined queries over a corpus folder of tables (`documents`, `labels`, `embeddings`, etc.)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.language import fit_language_model, identify_languages
from tillflow.llm.licences import scan_licences
from tillflow.llm.markov import fit_markov_model, score_likelihood
from tillflow.llm.near_duplicates import near_duplicate_groups
from tillflow.llm.neighbours import nearest_neighbours
from tillflow.llm.packing import pack_conversations, pack_documents
from tillflow.llm.quality import fit_quality_model, score_quality
from tillflow.llm.segmentation import PieceModel, sample_segmentations
from tillflow.llm.toxicity import fit_toxicity, score_toxicity
from tillflow.llm.training import in_fold


def read_corpus_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def _with_held_out_flag(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", "score", predicted, *scores.columns[2:])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(read_corpus_table(spark, folder))
    crc = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def packed_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all conversations under token, segment and assistant-token limits."""
    return pack_conversations(read_corpus_table(spark, folder, "conversations"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out one of five folds."""
    docs = read_corpus_table(spark, folder)
    held_out = in_fold(0, 5)
    model = fit_toxicity(
        docs, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    return _with_held_out_flag(
        _with_prediction(score_toxicity(docs, model), 0.5), held_out
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with a pass threshold of 0.7, holding out one of four folds."""
    docs = read_corpus_table(spark, folder)
    held_out = in_fold(2, 4)
    model = fit_quality_model(
        docs, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    return _with_held_out_flag(
        _with_prediction(score_quality(docs, model), 0.7), held_out
    )


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, with round-trip checks."""
    return sample_segmentations(read_corpus_table(spark, folder), PieceModel())


def likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document likelihood under a hidden Markov model, holding out one of seven folds."""
    docs = read_corpus_table(spark, folder)
    held_out = in_fold(2, 7)
    return _with_held_out_flag(
        score_likelihood(docs, fit_markov_model(docs.filter(~held_out))), held_out
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to near-duplicate groups and flag the one to keep in each group."""
    return near_duplicate_groups(read_corpus_table(spark, folder))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag ambiguous cases, holding out one of four folds."""
    docs = read_corpus_table(spark, folder)
    held_out = in_fold(2, 4)
    return _with_held_out_flag(
        identify_languages(docs, fit_language_model(docs.filter(~held_out))), held_out
    )


def found_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for known licences and notices."""
    return scan_licences(read_corpus_table(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest embeddings by inner product for each `vec_id` divisible by 20."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
