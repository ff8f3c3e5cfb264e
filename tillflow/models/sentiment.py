"""Sentiment classification of review text, with ratings as labels.

The model is a logistic regression on unigrams and bigrams from the title and text. Bigrams
distinguish "not bad" from "bad".
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.dates import is_written_before
from tillflow.functions.measures import has_valid_rating
from tillflow.functions.text import full_review_text, extract_words
from tillflow.settings import RatingRules
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import scratch_folder

# Regularization strength relative to the summed loss. Its effect shrinks as the training set grows.
_REGULARIZATION = 20


def is_positive(rules: RatingRules = RatingRules()) -> Column:
    """Check whether a rating is at or above the alert threshold; null if the rating is invalid."""
    return F.when(has_valid_rating(), F.col("rating") >= rules.alert_below)


def train_sentiment(
    reviews: DataFrame,
    learn_before: date,
    path: str,
    rules: RatingRules = RatingRules(),
) -> None:
    """Train a model on rated reviews written before `learn_before` and save it to a new path.

    Without examples of both classes, the model falls back to the smoothed positive rate.
    """
    training_reviews = reviews.filter(
        has_valid_rating() & is_written_before(learn_before)
    )
    num_examples, num_positive = training_reviews.agg(
        F.count("*"), F.count_if(is_positive(rules))
    ).first()
    if 0 < num_positive < num_examples:
        # Disable standardization so that regularization shrinks rare terms the most.
        estimator = LogisticRegression(
            regParam=_REGULARIZATION / num_examples,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        training_set = _with_features(training_reviews).withColumn(
            "label", is_positive(rules).cast("double")
        )
        estimator.fit(training_set).save(f"{path}/regression")
    Folder(reviews.sparkSession, path).write_note(
        "share", (num_positive + 1) / (num_examples + 2)
    )


def score_sentiment(reviews: DataFrame, path: str) -> DataFrame:
    """Add `positive_score`, the saved model's probability that the review is positive."""
    model_dir = Folder(reviews.sparkSession, path)
    if not model_dir.has("share"):
        raise FileNotFoundError(f"{path} holds no complete sentiment model")
    if not model_dir.has("regression"):
        return reviews.withColumn("positive_score", F.lit(model_dir.read_note("share")))
    scored = LogisticRegressionModel.load(f"{path}/regression").transform(
        _with_features(reviews)
    )
    score = vector_to_array("probability")[1]
    return scored.select(*reviews.columns, score.alias("positive_score"))


def score_later_reviews(
    reviews: DataFrame,
    learn_before: date = date(2011, 7, 1),
    rules: RatingRules = RatingRules(),
) -> DataFrame:
    """Train on reviews written before `learn_before`, then score the text of later rated reviews."""
    path = scratch_folder(reviews.sparkSession)
    train_sentiment(reviews, learn_before, path, rules)
    holdout_reviews = reviews.filter(
        has_valid_rating() & ~is_written_before(learn_before)
    )
    scored = score_sentiment(
        holdout_reviews.withColumn("is_positive", is_positive(rules)), path
    )
    return scored.select(
        "user_id", "asin", "timestamp_ms", "is_positive", "positive_score"
    )


def _with_features(reviews: DataFrame) -> DataFrame:
    tokenized = reviews.withColumn("words", extract_words(full_review_text()))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="word_pairs").transform(
        tokenized
    )
    hashing_tf = HashingTF(binary=True, inputCol="terms", outputCol="features")
    return hashing_tf.transform(
        with_bigrams.withColumn("terms", F.concat("words", "word_pairs"))
    )
