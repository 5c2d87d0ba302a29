"""Batch allocation of rebooking requests that never double-books a listing for the same night.

First-come, first-served allocation looks sequential, but deferred acceptance (Gale and Shapley,
1962) gives the same result regardless of the order in which requests claim listings. Requests are
therefore partitioned into bounded blocks by date, room type and area. Blocks are processed in
parallel, skipping listings known to be claimed by an earlier request. A block is reprocessed only
if it loses a claim to another block or one of its requests needs more candidates.

Competing requests are almost always in the same block. If an area's requests for one night span
several blocks, resolving them takes up to one iteration per block.
"""

from collections import defaultdict, deque

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.analyses.alternatives.recommender import SEARCH_COLUMNS, Recommender
from lodgelens.functions.geo import z_order
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.proximity import CENTRE
from lodgelens.operators.ranking import rank_all
from lodgelens.runtime.scratch import materialize, release

# Dropping this many low bits from a Z-order index gives the id of a 0.7-degree grid cell.
_AREA_BITS = 44
_DEPTH_GROWTH_FACTOR = 8
_CLAIM_SCHEMA = "block long, turn long, search string, date string, id long"


def allocate_listings(
    recommender: Recommender,
    requests: DataFrame,
    block_size: int = 1024,
    spare_choices: int = 32,
) -> DataFrame:
    """Return request_id, status, listing_id, choice, price and distance for each distinct request.

    Requests are prioritized by ``requested_at``, then ``request_id``. Each gets its best candidate
    not already allocated to an earlier request for the same ``date``, regardless of ``top_n``.
    Allocated requests have ``status`` set to ``placed`` and ``choice`` set to the candidate's rank.
    Otherwise the status is ``all_taken``, or ``no_candidate`` if the request had no candidates,
    and the remaining columns are null.

    Each search initially fetches one candidate per request that shares it, plus ``spare_choices``.
    ``block_size`` and ``spare_choices`` affect performance only, never the result.
    """
    request_times = requests.select("request_id", "requested_at").distinct()
    priorities = rank_all(
        request_times, [], ["requested_at", "request_id"], "turn"
    ).drop("requested_at")
    area = F.shiftright(z_order(*map(F.col, CENTRE)), _AREA_BITS)
    enriched_requests = (
        recommender.with_search(requests)
        .join(priorities, "request_id")
        .withColumn("area", area)
    )
    ranked_requests = rank_all(
        enriched_requests, [], ["date", "room_type", "area", "turn"], "position"
    )
    enriched_requests = materialize(
        ranked_requests.withColumn("block", F.ceil(F.col("position") / block_size))
    )

    depth = (F.count("*") + spare_choices).alias("depth")
    searches = enriched_requests.groupBy("search").agg(
        depth, *(F.first(c).alias(c) for c in SEARCH_COLUMNS)
    )
    queue = enriched_requests.select("block", "turn", "search", "date", "listing_id")
    claims, candidates = _resolve_claims(
        recommender, queue, materialize(searches), block_size
    )
    return (
        priorities.join(
            _build_allocation_results(queue, claims, candidates), "turn", "left"
        )
        .fillna({"status": "no_candidate"})
        .drop("turn")
    )


def _resolve_claims(
    recommender: Recommender, queue: DataFrame, searches: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Iterate until claims converge, then return the final claims and the fetched candidates.

    Each request has one claim row, with a null ``id`` if no listing was allocated.
    """
    candidates = recommender.best(searches)
    searches = materialize(_get_truncated_searches(searches, candidates))
    claims = _with_claim_holders(
        _claim_best_choices(queue, candidates, None, block_size)
    )
    while True:
        unallocated = (
            claims.where(F.col("id").isNull()).select("search", "block").distinct()
        )
        expanded_searches = materialize(
            searches.join(unallocated, "search", "left_semi").withColumn(
                "depth", F.col("depth") * _DEPTH_GROWTH_FACTOR
            )
        )
        unresolved_blocks = claims.where(F.col("holder") < F.col("turn")).select(
            "block"
        )
        stale_dfs = [claims, expanded_searches]
        if not expanded_searches.isEmpty():
            expanded_candidates = recommender.best(expanded_searches)
            stale_dfs += [candidates, searches, expanded_candidates]
            candidates = materialize(
                candidates.join(expanded_searches, "search", "left_anti").unionByName(
                    expanded_candidates
                )
            )
            unchanged_searches = searches.join(expanded_searches, "search", "left_anti")
            searches = materialize(
                unchanged_searches.unionByName(
                    _get_truncated_searches(expanded_searches, expanded_candidates)
                )
            )
            unresolved_blocks = unresolved_blocks.union(
                unallocated.join(expanded_searches, "search", "left_semi").drop(
                    "search"
                )
            )
        elif unresolved_blocks.isEmpty():
            release(expanded_searches, searches)
            return claims, candidates

        retry_blocks = materialize(unresolved_blocks.distinct())
        updated_claims = _claim_best_choices(
            queue.join(retry_blocks, "block", "left_semi"),
            candidates,
            claims,
            block_size,
        )
        unchanged_claims = claims.join(retry_blocks, "block", "left_anti").drop(
            "holder"
        )
        claims = _with_claim_holders(unchanged_claims.unionByName(updated_claims))
        release(retry_blocks, *stale_dfs)


def _get_truncated_searches(searches: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return searches that reached their ``depth`` limit. Only these can have more candidates."""
    result_counts = candidates.groupBy("search").agg(F.max("place").alias("depth"))
    return searches.join(result_counts, ["search", "depth"], "left_semi")


def _with_claim_holders(claims: DataFrame) -> DataFrame:
    """Add ``holder``, the earliest ``turn`` claiming each listing and date, and materialize."""
    # A block claims each listing at most once. Partition null claims by turn to avoid skew.
    claim_window = Window.partitionBy(
        "date", "id", F.when(F.col("id").isNull(), F.col("turn"))
    )
    return materialize(claims.withColumn("holder", F.min("turn").over(claim_window)))


def _claim_best_choices(
    queue: DataFrame, candidates: DataFrame, claims: DataFrame | None, block_size: int
) -> DataFrame:
    """Claim each request's best candidate not held by an earlier one in its block or ``claims``."""

    def allocate_block(requests: pa.Table, offers: pa.Table) -> pa.Table:
        offers_by_search = defaultdict(deque)
        sorted_offers = offers.sort_by("place").select(
            ["offered_search", "id", "holder"]
        )
        for batch in sorted_offers.to_batches(2**16):
            for search_key, listing_id, holder in zip(*batch.to_pydict().values()):
                offers_by_search[search_key].append((listing_id, holder))

        requests = requests.sort_by("turn")
        claimed_keys = set()
        allocated_ids = []
        for request in requests.to_pylist():
            remaining_offers = offers_by_search[request["search"]]
            anchor_offers = []
            claimed_id = None
            while remaining_offers and claimed_id is None:
                listing_id, holder = remaining_offers.popleft()
                is_claimable = holder is None or holder >= request["turn"]
                if listing_id == request["listing_id"]:
                    anchor_offers.append((listing_id, holder))
                elif is_claimable and (request["date"], listing_id) not in claimed_keys:
                    claimed_id = listing_id
            # Requeue only the anchor: other skipped listings are unavailable to later requests too.
            remaining_offers.extendleft(anchor_offers)
            claimed_keys.add((request["date"], claimed_id))
            allocated_ids.append(claimed_id)
        request_keys = requests.select(["block", "turn", "search", "date"])
        return request_keys.append_column("id", pa.array(allocated_ids, pa.int64()))

    offers = _offers(queue, candidates, claims, block_size)
    cogrouped = queue.groupBy("block").cogroup(offers.groupBy("offered_block"))
    return cogrouped.applyInArrow(allocate_block, _CLAIM_SCHEMA)


def _offers(
    queue: DataFrame, candidates: DataFrame, claims: DataFrame | None, block_size: int
) -> DataFrame:
    """Return the candidates each block may still need, once per search, with any ``holder``."""
    block_searches = queue.groupBy(
        F.col("block").alias("offered_block"), "search", "date"
    ).agg(F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"))
    offers = lookup_join(
        block_searches, candidates.select("search", "place", "id"), ["search"]
    )
    holder = F.col("holder")
    if claims is None:
        offers = offers.withColumn("holder", F.lit(None).cast("long"))
    else:
        winning_claims = (
            claims.where(holder == F.col("turn"))
            .select("date", "id", "holder")
            .dropna()
        )
        offers = lookup_join(offers, winning_claims, ["date", "id"], "left")

    # A block consumes at most one uncontested candidate per request, so prune the excess.
    rank_window = Window.partitionBy("offered_block", "search").orderBy("place")
    n_undisputed = F.count_if(holder.isNull() | (holder > F.col("last_turn"))).over(
        rank_window
    )
    return (
        offers.where(holder.isNull() | (holder >= F.col("first_turn")))
        .repartition("offered_block")
        .withColumn("n_undisputed", n_undisputed)
        .where(F.col("n_undisputed") <= block_size + 1)
        .selectExpr(
            "offered_block", "search AS offered_search", "place", "id", "holder"
        )
    )


def _build_allocation_results(
    queue: DataFrame, claims: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Build the result per ``turn``. Unlike ``place``, the ``choice`` rank excludes the anchor."""
    anchor_ranks = candidates.selectExpr(
        "search", "id AS listing_id", "place AS anchor_place"
    )
    candidate_counts = candidates.groupBy("search").agg(F.count("*").alias("n_found"))
    enriched_requests = lookup_join(
        queue, anchor_ranks, ["search", "listing_id"], "left"
    )
    enriched_requests = lookup_join(enriched_requests, candidate_counts, ["search"])
    allocations = (
        claims.select("turn", "search", "id")
        .join(candidates, ["search", "id"])
        .drop("search")
    )
    is_after_anchor = (F.col("anchor_place") < F.col("place")).eqNullSafe(True)
    return (
        enriched_requests.where(
            F.col("n_found") > F.col("anchor_place").isNotNull().cast("int")
        )
        .join(allocations, "turn", "left")
        .select(
            "turn",
            F.when(F.col("id").isNull(), "all_taken")
            .otherwise("placed")
            .alias("status"),
            F.col("id").alias("listing_id"),
            (F.col("place") - is_after_anchor.cast("int")).alias("choice"),
            "price",
            "distance",
        )
    )
