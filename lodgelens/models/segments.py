"""Cluster listings into market segments using k-means on price, size, amenities and demand."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.parsing import parse_decimal
from lodgelens.functions.text import amenity_set
from lodgelens.runtime.scratch import materialize


def segment_listings(
    listings: DataFrame, n_segments: int = 8, seed: int = 7
) -> DataFrame:
    """Return id, price, ``segment`` and ``distance`` to the centroid, in standard deviations.

    Only listings with a positive price and a parseable ``accommodates`` are included.
    """
    features = {
        "log_price": F.log("price"),
        "size": parse_decimal(F.col("accommodates")),
        "n_amenities": F.coalesce(
            F.array_size(amenity_set(F.col("amenities"))), F.lit(0)
        ),
        "demand": F.coalesce("reviews_per_month", F.lit(0.0)),
    }
    examples = listings.where(F.col("price") > 0).withColumns(features)
    examples = materialize(examples.select("id", "price", *features)).dropna()

    stat_exprs = [F.array(F.avg(name), F.stddev_pop(name)) for name in features]
    n_listings, *feature_stats = examples.agg(F.count("*"), *stat_exprs).first()
    if n_listings < 2:
        single_segment = {"segment": F.lit(0), "distance": F.lit(0.0)}
        return examples.select("id", "price").withColumns(single_segment)
    standardised = {
        name: (F.col(name) - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for name, (mean, stddev) in zip(features, feature_stats)
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    vectors = assembler.transform(examples.withColumns(standardised))

    k_means = KMeans(
        k=n_segments, seed=seed, maxIter=12, tol=0.01, predictionCol="segment"
    )
    clustered = k_means.fit(vectors).transform(vectors)
    # The model's centroids lag one iteration behind its assignments, so recompute them.
    mean_exprs = [F.avg(name).alias(f"mean_{name}") for name in features]
    centroids = clustered.groupBy("segment").agg(*mean_exprs)
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in features)
    )
    return clustered.join(F.broadcast(centroids), "segment").select(
        "id", "price", "segment", distance.alias("distance")
    )
