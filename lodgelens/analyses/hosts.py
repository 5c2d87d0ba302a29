"""Host analyses: portfolio size and income.

Hosts are identified by ``host_id``. If a host's name varies between listings, the
lexicographically smallest is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.analyses.calendar import BOOKED, with_night_counts
from lodgelens.operators.joins import equi_join
from lodgelens.operators.ranking import rank_all, top_k
from lodgelens.runtime.scratch import materialize


def listings_per_host(listings: DataFrame) -> DataFrame:
    """Return each host's name, listing count and distinct city count."""
    return listings.groupBy("host_id").agg(
        F.min("host_name").alias("host_name"),
        F.count("*").alias("n_listings"),
        F.count_distinct("city").alias("n_cities"),
    )


def compute_portfolio_statistics(listings: DataFrame) -> DataFrame:
    """Return one row with the mean listings per host and the share of multi-listing hosts."""
    return (
        listings.groupBy("host_id")
        .count()
        .agg(
            F.avg("count").alias("avg_listings_per_host"),
            F.avg((F.col("count") > 1).cast("int")).alias("multi_listing_share"),
        )
    )


def compute_listing_revenue(
    listings: DataFrame, calendar: DataFrame, flag: str = BOOKED
) -> DataFrame:
    """Return listings with booked ``nights`` and their ``revenue`` (null if the price is null)."""
    listing_nights = with_night_counts(listings, calendar, flag)
    return listing_nights.withColumn("revenue", F.col("price") * F.col("nights"))


def host_income(
    listings: DataFrame,
    calendar: DataFrame,
    market_keys: Sequence[str] = ("city",),
    flag: str = BOOKED,
) -> DataFrame:
    """Aggregate the count, nights and income of priced listings with nights, by market and host."""
    listing_revenue = compute_listing_revenue(listings, calendar, flag).where(
        F.col("price").isNotNull()
    )
    return listing_revenue.groupBy(*market_keys, "host_id").agg(
        F.min("host_name").alias("host_name"),
        F.count("*").alias("n_listings"),
        F.sum("nights").alias("nights"),
        F.sum("revenue").alias("income"),
    )


def rank_hosts_by_income(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the output of ``host_income`` with each host's ``rank`` within the city."""
    ranked = rank_all(host_income(listings, calendar), ["city"], _income_sort_order())
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def get_top_hosts_by_city(
    listings: DataFrame, calendar: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` hosts by income in each city."""
    top_hosts = top_k(
        host_income(listings, calendar), ["city"], _income_sort_order(), k
    )
    return top_hosts.select("city", "rank", "host_id", "host_name", "income")


def build_host_report(
    listings: DataFrame, calendar: DataFrame, k: int = 3
) -> DataFrame:
    """Add the ``compute_portfolio_statistics`` columns to each ``get_top_hosts_by_city`` row."""
    statistics = compute_portfolio_statistics(listings).select(F.struct("*")).scalar()
    report = get_top_hosts_by_city(listings, calendar, k).withColumn(
        "statistics", statistics
    )
    return report.select("*", "statistics.*").drop("statistics")


def get_top_hosts_with_share(
    listings: DataFrame, calendar: DataFrame, market_keys: Sequence[str], k: int = 3
) -> DataFrame:
    """Return the top ``k`` hosts by income in each market, with their share of the market total."""
    incomes = host_income(listings, calendar, market_keys).select(
        *market_keys, "host_id", "income"
    )
    incomes = materialize(incomes)
    totals = incomes.groupBy(*market_keys).agg(F.sum("income").alias("total"))
    top_hosts = equi_join(
        top_k(incomes, market_keys, _income_sort_order(), k),
        totals,
        market_keys,
        nulls_match=True,
    )
    share = F.try_divide("income", "total").alias("income_share")
    return top_hosts.select(*market_keys, "rank", "host_id", "income", share)


def compute_income_concentration(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute income concentration metrics per city, over hosts with positive income.

    ``multi_host_share`` is the income share of hosts with multiple listings across all cities. The
    Gini coefficient uses the rank-based formula: each income is added once per lower-ranked host
    and subtracted once per higher-ranked host.
    """
    incomes = host_income(listings, calendar).where(F.col("income") > 0)
    portfolios = listings.groupBy("host_id").agg(
        (F.count("*") > 1).alias("has_several")
    )
    incomes = incomes.select("city", "host_id", "income").join(portfolios, "host_id")

    def income_share(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("income")).otherwise(0)) / F.sum("income")

    n_hosts = F.count("*")
    income = F.col("income").cast("decimal(19,0)")
    pairwise_diff_sum = (n_hosts + 1) * F.sum(income) - 2 * F.sum(
        income * F.col("rank")
    )
    return (
        rank_all(incomes, ["city"], _income_sort_order())
        .groupBy("city")
        .agg(
            n_hosts.alias("n_hosts"),
            F.sum("income").alias("total_income"),
            income_share(F.col("rank") <= 3).alias("top3_share"),
            income_share(F.col("has_several")).alias("multi_host_share"),
            (pairwise_diff_sum.cast("double") / n_hosts / F.sum("income")).alias(
                "gini"
            ),
        )
    )


def _income_sort_order() -> list[Column]:
    return [F.desc("income"), F.asc("host_id")]
