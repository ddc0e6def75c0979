"""Place name disambiguation and discovery models, trained on context words."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.columns import prevent_pushdown
from placeweave.functions.text import words
from placeweave.operators.joins import Lookup
from placeweave.workspace import checkpoint, new_scratch_path

_HASHED_FEATURES = 1 << 16
# Pseudocount that smooths each feature's rate of known names towards the overall rate.
_PRIOR_USES = 5.0


def score_senses(
    labels: DataFrame, mentions: DataFrame, records: DataFrame
) -> DataFrame:
    """Add a ``score`` to ``mentions``: the probability that ``city`` refers to a place in its record.

    Trains a logistic regression on the name's word shape and context words, using only ``labels``
    ``(record_no, city, is_place)``. If a mention's record is missing or does not contain the name,
    the mention is scored on the name alone.
    """
    join_keys = ["record_no", "city"]
    labels = labels.filter("is_place IS NOT NULL").select(*join_keys, "is_place")
    required_keys = (
        labels.select(join_keys).union(mentions.select(join_keys)).distinct()
    )
    texts = Lookup(required_keys, "record_no").join(
        records.select("record_no", "content"), skewed=False
    )
    tokenized = texts.select(
        *join_keys, F.lower("city").alias("name"), words("content").alias("words")
    )
    context_features = _sense_features(F.col("words"), F.col("name"))
    feature_lookup = Lookup(
        tokenized.select(*join_keys, context_features.alias("clues")), *join_keys
    )
    hasher = HashingTF(
        inputCol="clues",
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
        binary=True,
    )

    def featurize(df: DataFrame) -> DataFrame:
        name_feature = F.concat(F.lit("name "), "city")
        all_features = F.array_append(F.coalesce("clues", F.array()), name_feature)
        return hasher.transform(
            feature_lookup.join(df, how="left").withColumn("clues", all_features)
        )

    training = checkpoint(
        featurize(labels).selectExpr("features", "double(is_place) AS label"),
        places=F.count_if(F.col("label") > 0),
    )
    n_positive = training.metrics["places"]
    if n_positive in (0, training.rows):
        return mentions.withColumn(
            "score", F.lit((n_positive + 1) / (training.rows + 2))
        )
    estimator = LogisticRegression(
        regParam=2 / training.rows, standardization=False, tol=1e-3
    )
    # Save and reload: a newly fitted model references its session, which cannot be serialized to tasks.
    model_path = new_scratch_path(mentions.sparkSession, "sense-model")
    estimator.fit(training.frame).save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(featurize(mentions))
    return scored.select(
        *mentions.columns, vector_to_array("probability")[1].alias("score")
    )


def score_place_names(
    pages: DataFrame, names: DataFrame, min_pages: int = 2
) -> DataFrame:
    """Score alphabetic tokens that are not in ``names`` and occur on at least ``min_pages`` pages.

    Each occurrence has three features: the previous word, the word shape and the suffix. A feature's
    weight is its log-likelihood ratio between known names and other tokens (naive Bayes). The
    ``score``, from 0 to 1, is the sigmoid of the token's mean total weight per occurrence.
    """
    word, token = F.col("word"), F.col("token")
    # Emit an extra row with a null previous word per distinct token on a page, to count its pages.
    distinct_tokens = F.array_distinct(F.transform("words", F.lower))
    previous_words = F.slice(F.array_prepend("words", ""), 1, F.size("words"))
    counts = (
        pages.select("content")
        .distinct()
        .select(prevent_pushdown(words("content")).alias("words"))
        .select(
            F.inline(
                F.arrays_zip(F.concat("words", distinct_tokens), previous_words)
            ).alias("word", "previous")
        )
        .groupBy("word", F.lower("previous").alias("previous"))
        .count()
        .select(
            F.lower(word).alias("token"),
            "previous",
            _word_shape(word).alias("shape"),
            "count",
        )
        .filter(token.rlike(r"\A[a-z]+\z"))
    )
    known_names = Lookup(
        names.select("entity", F.lit(True).alias("listed")).distinct(), "entity"
    )
    n_occurrences = F.when(F.isnotnull("previous"), F.col("count"))
    counts = checkpoint(
        known_names.join(counts, "token", how="left"),
        as_name=F.sum(F.when(F.col("listed"), n_occurrences)),
        n=F.sum(n_occurrences),
    )
    occurrences = counts.frame.filter("previous IS NOT NULL")
    prior = ((counts.metrics["as_name"] or 0) + 1) / ((counts.metrics["n"] or 0) + 2)

    feature_values = F.array("previous", "shape", F.right(token, F.lit(3)))
    features = occurrences.select(
        "token", "listed", "count", F.posexplode(feature_values).alias("kind", "clue")
    )
    name_count = F.sum(F.when(F.col("listed"), F.col("count")).otherwise(0))
    other_count = F.sum("count") - name_count
    log_ratio = F.log(
        (name_count / prior + _PRIOR_USES) / (other_count / (1 - prior) + _PRIOR_USES)
    )
    weights = Lookup(
        features.groupBy("kind", "clue").agg(log_ratio.alias("evidence")),
        "kind",
        "clue",
    )
    mean_log_ratio = 3 * F.sum(F.col("evidence") * F.col("count")) / F.sum("count")
    scores = (
        weights.join(features.filter("listed IS NULL"))
        .groupBy("token")
        .agg((1 / (1 + F.exp(-mean_log_ratio))).alias("score"))
    )
    page_counts = counts.frame.filter("previous IS NULL").selectExpr(
        "token", "count AS n_pages"
    )
    return page_counts.filter(F.col("n_pages") >= min_pages).join(scores, "token")


def _word_shape(word: Column) -> Column:
    return (
        F.when(word.isNull(), "none")
        .when(F.left(word, F.lit(1)).between("0", "9"), "number")
        .when(word == F.lower(word), "lower")
        .when(word == F.upper(word), "upper")
        .otherwise("capitalised")
    )


def _sense_features(page_words: Column, name: Column) -> Column:
    """Extract the distinct context and word shape features of all occurrences of ``name`` on a page."""

    def extract_context(index: Column) -> Column:
        window = {offset: F.get(page_words, index + offset) for offset in (-1, 0, 1, 2)}
        return F.array(
            F.concat_ws(" ", F.lit("before"), F.lower(window[-1])),
            F.concat_ws(" ", F.lit("after"), F.lower(window[1])),
            F.concat_ws(" ", F.lit("written"), _word_shape(window[0])),
            F.concat_ws(
                " ", F.lit("followed"), _word_shape(window[1]), _word_shape(window[2])
            ),
        )

    positions = F.array_compact(
        F.transform(
            page_words, lambda word, index: F.when(F.lower(word) == name, index)
        )
    )
    return F.array_distinct(F.flatten(F.transform(positions, extract_context)))
