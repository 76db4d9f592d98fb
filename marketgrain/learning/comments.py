"""Language-agnostic complaint classification for review comments."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrain.functions.text import words
from marketgrain.functions.times import timestamp_ntz_literal

MAX_COMPLAINT_SCORE = 2
HASH_BUCKETS = 1 << 16


def classify_review_comments(reviews: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """Train on rated comments created before ``cutoff`` and predict the complaint probability of each later one.

    Features are a binary bag of words over the title and message. Feature hashing keeps the model size fixed as the
    vocabulary grows, and L2 normalization prevents longer comments from getting more confident predictions.
    """
    comments = reviews.where(
        "review_comment_message IS NOT NULL AND review_creation_date IS NOT NULL"
    ).select(
        "review_id",
        "order_id",
        "review_creation_date",
        (F.col("review_score") <= MAX_COMPLAINT_SCORE).alias("low_score"),
        words(F.concat_ws(" ", "review_comment_title", "review_comment_message")).alias(
            "words"
        ),
    )
    hashed = HashingTF(
        inputCol="words", outputCol="hashed", numFeatures=HASH_BUCKETS, binary=True
    ).transform(comments)
    comments = Normalizer(inputCol="hashed", outputCol="features").transform(hashed)

    is_history = F.col("review_creation_date") < timestamp_ntz_literal(cutoff)
    training_data = comments.where(is_history & F.col("low_score").isNotNull())
    scored = comments.where(~is_history)
    probability = F.lit(0.5)
    if count := training_data.count():
        # Equivalent to a fixed prior on the weights: regularization weakens as the training set grows.
        classifier = LogisticRegression(
            family="binomial", regParam=0.5 / count, standardization=False, tol=1e-3
        )
        scored = classifier.fit(
            training_data.selectExpr("features", "double(low_score) AS label")
        ).transform(scored)
        probability = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "review_id", "order_id", "low_score", probability.alias("complaint_probability")
    )
