"""Predict a fair nightly price for every listing.

Log price is regressed on size, room type, amenities, and the price levels of the city and of the
surrounding grid cell. Locations are target-encoded, so the model size does not grow with the data.
"""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.numbers import clamp
from lodgelens.functions.parsing import parse_decimal
from lodgelens.functions.text import amenity_set
from lodgelens.models.room_type import ROOM_TYPES
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.proximity import POSITION
from lodgelens.runtime.scratch import materialize

SIZE_COLUMNS = ("accommodates", "bedrooms", "beds", "bathrooms")

# Pseudo-count of listings used to shrink a location's target encoding towards the global mean.
_PLACE_PRIOR = 3
_CELL_DEGREES = 0.25
_AMENITY_HASH_BUCKETS = 256
_MAX_SIZE = 100.0
_MAX_LOG_PRICE = 44.0


def predict_prices(listings: DataFrame) -> DataFrame:
    """Return id, held_out, price and ``predicted_price``, fit on positive prices not held out."""
    numeric_features = _numeric_features()
    location_keys = {
        "city": F.lower(F.trim("city")),
        "cell": F.xxhash64(
            *(F.floor(F.col(name) / _CELL_DEGREES) for name in POSITION)
        ),
    }
    label = F.when(~F.col("held_out") & (F.col("price") > 0), F.log("price"))
    examples = materialize(
        listings.select(
            "id",
            "held_out",
            "price",
            label.alias("log_price"),
            F.coalesce(amenity_set(F.col("amenities")), F.array()).alias("amenities"),
            *(
                value.alias(name)
                for name, value in (numeric_features | location_keys).items()
            ),
        )
    )
    global_mean = examples.agg(F.avg("log_price")).first()[0]
    if global_mean is None:
        return examples.select(
            "id", "held_out", "price", F.lit(1.0).alias("predicted_price")
        )

    target_encoding = F.sum(F.col("log_price") - global_mean) / (
        F.count("log_price") + _PLACE_PRIOR
    )
    encoded = examples
    encoding_cols = [f"{key}_level" for key in location_keys]
    for key, name in zip(location_keys, encoding_cols):
        encodings = materialize(examples.groupBy(key).agg(target_encoding.alias(name)))
        encoded = lookup_join(encoded, encodings, [key], "left").fillna({name: 0.0})

    hashing_tf = HashingTF(
        inputCol="amenities", outputCol="slots", numFeatures=_AMENITY_HASH_BUCKETS
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, *encoding_cols, "slots"], outputCol="features"
    )
    vectors = assembler.transform(hashing_tf.transform(encoded))
    regression = LinearRegression(labelCol="log_price", regParam=0.002, solver="normal")
    model = regression.fit(vectors.where(F.col("log_price").isNotNull()))

    predicted = F.exp(clamp(F.col("prediction"), 0, _MAX_LOG_PRICE))
    rounded_price = F.round(predicted, 2).alias("predicted_price")
    return model.transform(vectors).select("id", "held_out", "price", rounded_price)


def _numeric_features() -> dict[str, Column]:
    features = {}
    for name in SIZE_COLUMNS:
        size = parse_decimal(F.col(name))
        features[f"log_{name}"] = F.log1p(clamp(size, 0, _MAX_SIZE))
        features[f"no_{name}"] = size.isNull().cast("double")
    for i, room_type in enumerate(ROOM_TYPES):
        features[f"room_{i}"] = (
            F.lower("room_type").eqNullSafe(room_type.lower()).cast("double")
        )
    return features
