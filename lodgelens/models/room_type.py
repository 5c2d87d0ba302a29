"""Predict room types with a naive Bayes classifier over the distinct words in each description."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.analyses.keywords import select_described_listings
from lodgelens.functions.text import distinct_terms, tokenize
from lodgelens.runtime.scratch import materialize

# Room types exactly as spelled in the source data.
ROOM_TYPES = ["Entire home/apt", "Private room", "Shared room"]

# Hashing fixes the model size. Most buckets stay empty on small datasets, hence light smoothing.
_WORD_HASH_BUCKETS = 2**15
_SMOOTHING = 0.1


def predict_room_types(listings: DataFrame) -> DataFrame:
    """Return id, held_out, ``label`` and ``predicted`` type for each listing with a description."""
    label = F.when(F.col("room_type").isin(ROOM_TYPES), F.col("room_type"))
    tokenized = select_described_listings(
        listings, "held_out", "room_type"
    ).withColumns(
        {"label": label, "words": distinct_terms(tokenize(F.col("description")))}
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_WORD_HASH_BUCKETS
    )
    examples = materialize(
        hashing_tf.transform(tokenized).select("id", "held_out", "label", "features")
    )

    training = examples.where(~F.col("held_out") & F.col("label").isNotNull())
    classes = sorted(training.agg(F.collect_set("label")).first()[0])
    if len(classes) < 2:
        default_class = F.lit((classes or ROOM_TYPES)[0])
        return examples.select(
            "id", "held_out", "label", default_class.alias("predicted")
        )

    class_index = F.array_position(F.lit(classes), F.col("label")) - 1
    classifier = NaiveBayes(labelCol="class_no", smoothing=_SMOOTHING)
    model = classifier.fit(training.withColumn("class_no", class_index))
    predicted = F.lit(classes)[F.col("prediction").cast("int")]
    return model.transform(examples).select(
        "id", "held_out", "label", predicted.alias("predicted")
    )
