"""Topic extraction for low-rated reviews.

A topic is a community in the co-occurrence graph of complaint keywords. Every complaint, title and
word is counted, all counts are integers, and there is no random sampling, so the result does not
depend on the size or the partitioning of the input.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import is_complaint, has_valid_rating
from tillflow.functions.text import full_review_text, extract_words
from tillflow.operators.communities import detect_communities
from tillflow.operators.reviews import complaint_terms
from tillflow.operators.skew import skew_aware_join, top_per_group
from tillflow.settings import RatingRules
from tillflow.sources.scratch import materialize

# A keyword must occur at least this many times as often in complaints as in other reviews.
_MIN_KEYWORD_RATIO = 2
# Minimum G-test statistic for a keyword (p = 0.001).
_CHI_SQUARE_THRESHOLD = 10.83
_COOCCURRENCE_WINDOW = 3
_LABEL_WORDS = 6
# Punctuation, a line break or an emoji.
_CLAUSE_DELIMITER = r"[.!?,\n\p{So}]|<br />"
# Fixed-point scale factor. Scores are stored as integers so that their sums are exact.
_PARTS = 1000


def complaint_topics(
    reviews: DataFrame, topics: int = 16, rules: RatingRules = RatingRules()
) -> DataFrame:
    """Return each complaint with its dominant `topic` and that topic's top words and vote share.

    The number of topics is inferred from the text, up to `topics`, with no minimum topic size.
    Complaints are classified by their keywords. Those without keywords fall back on how their
    words are used in the other complaints, and have `is_voiced` set to false. Complaints that still
    match no topic get topic -1, "other". Every word is a separate node, however rare, and the
    vocabulary stays distributed; only the final community graph is collected to the driver.
    """
    id_columns = ["parent_asin", "asin", "user_id", "timestamp_ms", "rating"]
    complaints = reviews.filter(is_complaint(rules)).select(
        *id_columns, "title", "text"
    )
    complaints = materialize(
        complaints.withColumn("complaint", F.monotonically_increasing_id())
    )
    keywords = materialize(
        _select_keywords(reviews.withColumn("text", full_review_text()), rules)
    )
    word_topics = materialize(_assign_word_topics(complaints, keywords, topics))

    tokens = materialize(_tokenize_complaints(complaints))
    matched = materialize(_dominant_topic(tokens.join(word_topics, "word")))
    unmatched = tokens.join(matched, "complaint", "left_anti")
    inferred = _dominant_topic(
        skew_aware_join(unmatched, _word_topic_votes(tokens, matched), ["word"])
    )
    assigned = matched.withColumn("is_voiced", F.lit(True)).unionByName(inferred, True)
    labeled = complaints.join(
        assigned.join(F.broadcast(_build_topic_labels(word_topics)), "topic"),
        "complaint",
        "left",
    )
    defaults = {
        "topic": -1,
        "topic_words": "other",
        "topic_weight": 0.0,
        "is_voiced": False,
    }
    return labeled.select(*id_columns, *defaults).fillna(defaults)


def _tokenize_complaints(complaints: DataFrame) -> DataFrame:
    """Return each complaint's distinct words, weighted by `stress`.

    Title-only words get a lower weight because titles mostly express overall sentiment.
    """
    text_words = F.array_distinct(extract_words(F.col("text")))
    title_only_words = F.array_except(extract_words(F.col("title")), text_words)
    terms_by_weight = F.explode(
        F.create_map(F.lit(4), text_words, F.lit(1), title_only_words)
    )
    weighted = complaints.select("complaint", terms_by_weight.alias("stress", "terms"))
    return weighted.select("complaint", "stress", F.explode("terms").alias("word"))


def _stop_words() -> list[str]:
    """Return English stop words, with contractions such as "wouldn't" split at the apostrophe."""
    default_words = StopWordsRemover.loadDefaultStopWords("english")
    return sorted({token for word in default_words for token in word.split("'")})


def _select_keywords(reviews: DataFrame, rules: RatingRules) -> DataFrame:
    """Return the `uses` and `votes` of words significantly overrepresented in complaints.

    The ratio and significance filters are skipped if there are no other reviews to compare with.
    """
    rated = reviews.filter(has_valid_rating())
    complaint_rate = rated.agg(F.avg(is_complaint(rules).cast("int"))).first()[0]
    terms = complaint_terms(reviews, rules).filter(~F.col("word").isin(_stop_words()))
    complaint_count = F.col("complaint_reviews")
    other_count = F.col("other_reviews")
    if complaint_rate and complaint_rate < 1:

        def g_test_term(count: Column, expected: float) -> Column:
            return (
                2
                * count
                * F.log(
                    F.greatest(count, F.lit(1))
                    / (complaint_count + other_count)
                    / expected
                )
            )

        g_statistic = g_test_term(complaint_count, complaint_rate) + g_test_term(
            other_count, 1 - complaint_rate
        )
        terms = terms.filter(
            (F.col("ratio") >= _MIN_KEYWORD_RATIO)
            & (g_statistic >= _CHI_SQUARE_THRESHOLD)
        )
    votes = F.ceil(_PARTS * F.log1p("ratio")).alias("votes")
    return terms.filter(complaint_count > 0).select(
        "word", complaint_count.alias("uses"), votes
    )


def _count_cooccurrences(complaints: DataFrame, keywords: DataFrame) -> DataFrame:
    """Count how often each keyword (`word`) occurs near each `other` word within a clause."""
    clauses = complaints.select(
        F.explode(F.split(full_review_text(), _CLAUSE_DELIMITER)).alias("clause")
    )
    terms = F.array_except(extract_words(F.col("clause")), F.lit(_stop_words())).alias(
        "terms"
    )
    tokens = clauses.groupBy("clause").count().select("count", terms)
    tokens = tokens.select("*", F.posexplode("terms").alias("place", "word"))
    start = F.greatest(F.col("place") - _COOCCURRENCE_WINDOW, F.lit(0))
    context_words = F.slice(
        "terms", start + 1, F.col("place") - start + _COOCCURRENCE_WINDOW + 1
    )
    pairs = tokens.select("word", F.explode(context_words).alias("other"), "count")
    pair_counts = pairs.groupBy("word", "other").agg(F.sum("count").alias("count"))
    return pair_counts.join(keywords, "word", "left_semi")


def _assign_word_topics(
    complaints: DataFrame, keywords: DataFrame, topics: int
) -> DataFrame:
    """Assign a `topic` to each keyword using community detection."""
    graph, total_weight = _build_word_graph(
        materialize(_count_cooccurrences(complaints, keywords))
    )
    return keywords.join(
        detect_communities(graph, total_weight, topics).toDF("word", "topic"), "word"
    )


def _build_word_graph(pairs: DataFrame) -> tuple[DataFrame, int]:
    """Return the word graph and total edge weight expected by `detect_communities`."""
    edge_weight = F.when(
        F.col("word") != F.col("other"), _PARTS * F.col("count")
    ).otherwise(0)
    pairs = pairs.select(
        F.col("word").alias("node"), "other", edge_weight.alias("link"), "count"
    )
    total_weight, total_count = pairs.agg(2 * F.sum("link"), F.sum("count")).first()
    total_weight = total_weight or _PARTS
    total_count = total_count or 1
    symmetric = pairs.union(pairs.select("other", "node", "link", F.lit(0)))
    edges = (
        symmetric.filter(F.col("link") > 0)
        .groupBy("node", "other")
        .agg(F.sum("link").alias("link"))
    )
    # Weight isolated words by frequency so that the rarest are merged first.
    node_weight = F.greatest(
        F.sum("link"), F.ceil(F.sum("count") * (total_weight / (4 * total_count)))
    )
    node_weights = symmetric.groupBy("node").agg(node_weight.alias("weight"))
    return edges.union(node_weights.select("node", "node", "weight")), total_weight


def _dominant_topic(votes: DataFrame) -> DataFrame:
    """Return each complaint's top-voted `topic` and its vote share. Ties go to the lowest ID."""
    weighted_votes = F.sum(F.col("votes") * F.col("stress")).alias("votes")
    totals = votes.groupBy("complaint", "topic").agg(weighted_votes)
    return totals.groupBy("complaint").agg(
        F.max_by("topic", F.struct("votes", -F.col("topic"))).alias("topic"),
        (F.max("votes") / F.sum("votes")).alias("topic_weight"),
    )


def _word_topic_votes(tokens: DataFrame, matched: DataFrame) -> DataFrame:
    """Compute positive `votes` from P(topic | word) - P(topic) over keyword-matched complaints."""
    counts = tokens.join(matched, "complaint").groupBy("word", "topic").count()
    with_totals = skew_aware_join(
        counts, counts.groupBy("word").agg(F.sum("count").alias("all")), ["word"]
    )
    priors = matched.groupBy("topic").agg(
        (F.count("*") / max(matched.count(), 1)).alias("usual")
    )
    votes = F.floor(_PARTS * (F.col("count") / F.col("all") - F.col("usual")))
    return (
        with_totals.join(F.broadcast(priors), "topic")
        .withColumn("votes", votes)
        .filter(votes > 0)
    )


def _build_topic_labels(word_topics: DataFrame) -> DataFrame:
    top_words = top_per_group(
        word_topics, ["topic"], [F.desc("uses"), "word"], _LABEL_WORDS, "rank"
    )
    ordered = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return top_words.groupBy("topic").agg(
        F.array_join(ordered, ", ").alias("topic_words")
    )
