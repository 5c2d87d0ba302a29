"""Batch recommendation of alternative listings."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.analyses.alternatives import criteria
from lodgelens.analyses.alternatives.rules import (
    CandidateRules,
    parse_amenities,
    format_alternatives,
)
from lodgelens.analyses.calendar import BOOKED, OPEN
from lodgelens.analyses.keywords import build_description_vectors
from lodgelens.operators import item_sets, text_vectors
from lodgelens.operators.best_nearby import BestNearby
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.nearby_tiles import NO_SCORE, ScorerFactory, ScoreFunction
from lodgelens.operators.proximity import POSITION
from lodgelens.runtime import tasks
from lodgelens.runtime.scratch import materialize

# Columns that determine a request's candidates and their ranking.
SEARCH_COLUMNS = (*criteria.CRITERIA_COLUMNS, "anchor_profile")

# Estimated number of alternatives per request, used to size tasks.
_DEFAULT_SEARCH_DEPTH = 10


@dataclass(frozen=True)
class SimilarityMetric:
    """Similarity metric used to rank candidates.

    ``with_profile`` adds a ``profile`` column to the listings. ``compare`` runs on executors. It
    takes the anchor and candidate profiles and returns a function that scores one anchor against
    a subset of candidates, both given by row index. Scores are non-negative or ``NO_SCORE``.
    """

    with_profile: Callable[[DataFrame], DataFrame]
    compare: Callable[[pa.Array, pa.Array], Callable[[int, np.ndarray], np.ndarray]]
    score_type: str


def _with_amenity_profile(listings: DataFrame) -> DataFrame:
    return item_sets.pack_item_sets(
        listings.withColumn("profile", parse_amenities()), "profile"
    )


def _with_description_profile(listings: DataFrame) -> DataFrame:
    profiles = (
        build_description_vectors(listings)
        .select("id", "vector.entries")
        .toDF("id", "profile")
    )
    return listings.join(profiles.hint("merge"), "id", "left")


AMENITY_OVERLAP = SimilarityMetric(
    _with_amenity_profile, item_sets.make_overlap_kernel(NO_SCORE), "int"
)
DESCRIPTION_SIMILARITY = SimilarityMetric(
    _with_description_profile, text_vectors.make_cosine_kernel(), "double"
)


def _make_scorer(likeness: SimilarityMetric) -> ScorerFactory:
    """Build a scorer factory for offers available on a search's date and within its price limit."""
    compare = likeness.compare

    def build_score_function(searches: pa.Table, offers: pa.Table) -> ScoreFunction:
        profiles = searches["anchor_profile"], offers["profile"]
        compute_similarity = compare(*(column.combine_chunks() for column in profiles))
        search_filters = list(
            zip(*searches.select(["period", "night", "max_price"]).to_pydict().values())
        )
        prices = offers["price"].to_numpy()
        calendars = offers["calendar"].combine_chunks()
        calendars = calendars.cast(pa.list_(calendars.values.type))
        offer_indices, (periods, bitmaps) = (
            calendars.value_parent_indices(),
            calendars.flatten().flatten(),
        )

        @lru_cache(maxsize=64)
        def get_period_bitmaps(period: str) -> np.ndarray:
            in_period = pc.equal(periods, period)
            period_bitmaps = np.zeros(len(offers), np.int64)
            period_bitmaps[offer_indices.filter(in_period).to_numpy()] = bitmaps.filter(
                in_period
            ).to_numpy()
            return period_bitmaps

        @lru_cache(maxsize=512)
        def is_open(period: str, night_bit: int) -> np.ndarray:
            return get_period_bitmaps(period) & night_bit != 0

        def score_candidates(
            search_index: int, offer_slice: slice, in_radius: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            period, night_bit, max_price = search_filters[search_index]
            is_eligible = (
                in_radius
                & is_open(period, night_bit)[offer_slice]
                & (prices[offer_slice] <= max_price)
            )
            eligible_indices = offer_slice.start + is_eligible.nonzero()[0]
            return eligible_indices, compute_similarity(search_index, eligible_indices)

        return score_candidates

    return build_score_function


class Recommender:
    """Recommender that preprocesses listings and the calendar once for reuse across batches.

    Requests have the columns request_id, listing_id, date, price_pct, max_km and top_n. Rows with
    the same ``request_id`` are assumed to be duplicates.
    """

    def __init__(
        self,
        listings: DataFrame,
        calendar: DataFrame,
        rules: CandidateRules = CandidateRules(),
        likeness: SimilarityMetric = AMENITY_OVERLAP,
    ):
        self._rules = rules
        self._likeness = likeness
        required_columns = ["id", "room_type", "price", *POSITION]
        listing_profiles = likeness.with_profile(listings).select(
            *required_columns, "name", "profile"
        )
        self._listings = materialize(listing_profiles).dropna(subset=required_columns)
        calendars = criteria.build_availability_calendars(calendar, rules)
        offers = self._listings.drop("name").join(calendars.hint("merge"), "id")
        self._offers = BestNearby(materialize(offers), ["room_type"])

    def with_search(self, requests: DataFrame) -> DataFrame:
        """Return distinct requests with a valid anchor, plus ``SEARCH_COLUMNS`` and ``search``.

        The ``search`` key is a hash of ``SEARCH_COLUMNS``.
        """
        return self._with_terms(requests).withColumn(
            "search", criteria.digest(SEARCH_COLUMNS)
        )

    def best(self, searches: DataFrame) -> DataFrame:
        """Return the top candidates for each search, including anchors.

        ``searches`` must be materialized and contain ``SEARCH_COLUMNS`` and ``depth`` for each
        ``search``. The output columns are search, place, id, score, distance and price.
        """
        return materialize(self._rated(searches))

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return request_id, rank, id, likeness, distance and price of each request's alternatives.

        Requests with identical candidates and ranking share one search, even if their anchors
        differ. The search fetches the largest ``top_n`` plus one, so each request can exclude its
        own anchor afterwards. Candidates are shuffled once, and the per-request ranking runs in
        the same task as the per-search ranking.
        """
        n_requests = requests.count()
        # Salt searches shared by many requests to keep each collected request list bounded.
        n_salt_buckets = n_requests // tasks.ROWS_PER_TASK + 1
        parallelism = requests.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(
            parallelism, n_requests * _DEFAULT_SEARCH_DEPTH // tasks.ROWS_PER_TASK
        )
        searches = materialize(
            self._with_terms(requests)
            .where(F.col("top_n") > 0)
            .groupBy(*SEARCH_COLUMNS, F.pmod(F.xxhash64("request_id"), n_salt_buckets))
            .agg(
                (F.max("top_n").cast("long") + 1).alias("depth"),
                F.collect_list(F.struct("request_id", "listing_id", "top_n")).alias(
                    "askers"
                ),
            )
            .select(*SEARCH_COLUMNS, "depth", "askers")
            .withColumn("search", F.monotonically_increasing_id())
        )
        requests_by_search = searches.select("search", "askers").repartition(
            n_tasks, "search"
        )
        is_allowed = self._rules.admits(F.col("id"), F.col("listing_id"))
        rank = F.row_number().over(
            Window.partitionBy("search", "request_id").orderBy("place")
        )
        return (
            self._rated(searches.drop("askers"), n_tasks)
            .join(requests_by_search.hint("merge"), "search")
            .select("*", F.inline("askers"))
            .where(is_allowed & (F.col("place") - 1 <= F.col("top_n")))
            .withColumns({"rank": rank, "likeness": F.col("score")})
            .where(F.col("rank") <= F.col("top_n"))
            .select("request_id", "rank", "id", "likeness", "distance", "price")
        )

    def answer_in_full(self, requests: DataFrame) -> DataFrame:
        """Return alternatives with ``request_id`` and the ``find_alternative_listings`` columns.

        Assumes the similarity metric is ``AMENITY_OVERLAP``.
        """
        recommendations = self.answer(requests).withColumnRenamed(
            "likeness", "number_of_common_amenities"
        )
        listing_details = self._listings.select("id", "name", *POSITION)
        return format_alternatives(
            lookup_join(materialize(recommendations), listing_details, ["id"]),
            "request_id",
        )

    def _with_terms(self, requests: DataFrame) -> DataFrame:
        enriched_requests = criteria.with_criteria(
            requests, self._listings, self._rules, "profile"
        )
        return enriched_requests.withColumnRenamed("profile", "anchor_profile")

    def _rated(self, searches: DataFrame, n_tasks: int | None = None) -> DataFrame:
        valid_searches = searches.dropna(subset=["period", "max_price"])
        scorer_factory = _make_scorer(self._likeness)
        score_type = self._likeness.score_type
        return self._offers.find_rated(
            valid_searches, scorer_factory, ["price"], score_type, n_tasks
        )


def find_alternatives_for_booked(
    listings: DataFrame,
    calendar: DataFrame,
    date: str,
    price_pct: int = 10,
    max_km: float = 2,
    n: int = 10,
) -> DataFrame:
    """Return the top ``n`` alternatives for every listing that is fully booked on ``date``."""
    flag = F.col("available")
    listing_statuses = materialize(
        calendar.where((F.col("date") == date) & flag.isin(BOOKED, OPEN))
        .groupBy("listing_id")
        .agg(F.when(F.bool_or(flag == OPEN), OPEN).otherwise(BOOKED).alias("available"))
    )
    date_calendar = listing_statuses.withColumn("date", F.lit(date))
    requests = date_calendar.where(flag == BOOKED).withColumns(
        {
            "request_id": F.col("listing_id"),
            "price_pct": F.lit(price_pct),
            "max_km": F.lit(max_km),
            "top_n": F.lit(n),
        }
    )
    recommendations = Recommender(listings, date_calendar).answer(requests)
    return recommendations.withColumnsRenamed(
        {
            "request_id": "anchor_id",
            "id": "listing_id",
            "likeness": "number_of_common_amenities",
        }
    )
