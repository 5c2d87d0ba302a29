"""Incrementally updated listing store and the tables derived from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.analyses.keywords import select_described_listings
from lodgelens.functions.pricing import rate_units, round_half_up, round_nights_per_year
from lodgelens.operators import tfidf
from lodgelens.operators.ranking import top_k
from lodgelens.runtime.scratch import materialize
from lodgelens.sources.stored import StoredTable, sum_by

# Value columns of an incremental scrape and their types after parsing.
SCRAPED_COLUMN_TYPES = {
    "host_id": "long",
    "host_name": "string",
    "name": "string",
    "city": "string",
    "room_type": "string",
    "price": "long",
    "reviews_per_month": "double",
    "latitude": "double",
    "longitude": "double",
    "amenities": "string",
    "description": "string",
}


class ListingStore:
    """Listings table with upserts and deletes, tolerant of late and duplicate updates.

    For each listing, the update with the latest ``scraped_at`` wins, with ties broken by the
    highest ``update_id``. A merge writes only the listings it changes. Deletes are kept as
    tombstones so that an older, late-arriving update cannot restore a deleted listing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        value_cols: Sequence[str] = tuple(SCRAPED_COLUMN_TYPES),
    ):
        self._values = list(value_cols)
        fields = [
            "id long",
            "update_id long",
            "scraped_at timestamp",
            "removed boolean",
        ]
        fields += [f"{name} {SCRAPED_COLUMN_TYPES[name]}" for name in value_cols]
        self._table = StoredTable(
            spark, path, ", ".join(fields), fold=_get_latest_versions
        )

    def initialise(self, listings: DataFrame) -> None:
        """Write the initial snapshot, which any update supersedes. No-op if already initialised."""
        initial_metadata = {
            "update_id": F.lit(None).cast("long"),
            "scraped_at": F.lit(None).cast("timestamp"),
            "removed": F.lit(False),
        }
        self._table.commit(0, listings.withColumns(initial_metadata))

    def merge(self, updates: DataFrame) -> None:
        """Commit the ``updates`` that are newer than the stored versions as the next batch."""
        batch_ids = self.batches()
        if not batch_ids:
            raise ValueError("initialise the store before merging updates into it")
        incoming = materialize(
            _get_latest_versions(updates.select(*self._table.schema.names))
        )
        version = F.struct(F.col("scraped_at").cast("timestamp"), "update_id")
        stored = self._table.read(keys=incoming.select("id"))
        newer = incoming.join(
            stored.select("id", version.alias("stored")), "id", "left"
        ).where(F.col("stored").isNull() | (version > F.col("stored")))
        self._table.commit(batch_ids[-1] + 1, newer)

    def batches(self) -> list[int]:
        return self._table.batches()

    def current(self) -> DataFrame:
        """Return ``id``, the value columns and ``scraped_at`` for all non-deleted listings."""
        return (
            self._table.read()
            .where(~F.col("removed"))
            .select("id", *self._values, "scraped_at")
        )

    def changes(self, batch_id: int, *value_cols: str) -> DataFrame:
        """Return a batch's changelog: ``id``, ``value_cols`` and ``sign`` (-1 retracted, 1 added).

        Listings whose ``value_cols`` are unchanged are omitted.
        """

        def with_sign(df: DataFrame, sign: int) -> DataFrame:
            return df.where(~F.col("removed")).select(
                "id", *value_cols, F.lit(sign).alias("sign")
            )

        new_rows = self._table.latest(through=batch_id)
        if batch_id == 0:
            return with_sign(new_rows, 1)
        old_rows = self._table.read(through=batch_id - 1, keys=new_rows.select("id"))
        changelog = with_sign(new_rows, 1).union(with_sign(old_rows, -1))
        return sum_by("id", *value_cols)(changelog).where(F.col("sign") != 0)


class StoredVocabulary:
    """Document frequencies for a ``ListingStore``. Only changed descriptions are recounted."""

    def __init__(self, spark: SparkSession, path: str, listings: ListingStore):
        self._listings = listings
        self._table = StoredTable(
            spark, path, "term string, df long", fold=sum_by("term")
        )

    def catch_up(self) -> None:
        """Apply all pending batches from the listing store."""
        for batch_id in _get_pending_batches(self._listings, self._table):
            changed = select_described_listings(
                self._listings.changes(batch_id, "description"), "sign"
            )
            self._table.commit(
                batch_id, tfidf.count_documents(changed, "description", F.col("sign"))
            )

    def current(self) -> tfidf.Vocabulary:
        return tfidf.Vocabulary(self._table.read().where(F.col("df") > 0))

    def since(self, batch_id: int) -> DataFrame:
        """Return each term's ``df_before`` at ``batch_id`` and current ``df_after`` and ``idf``."""
        vocabulary = self.current()
        before = self._table.read(through=batch_id).where(
            (F.col("df") > 0) & (F.col("term") != "")
        )
        return (
            before.toDF("term", "df_before")
            .join(vocabulary.terms.toDF("term", "df_after"), "term", "full")
            .fillna(0)
            .withColumn("idf", F.try_divide(vocabulary.n_documents, "df_after"))
        )


class StoredCityReport:
    """City report for a ``ListingStore``. Each batch applies a delta to the previous totals."""

    # Decimal sums stay exact under repeated additions and retractions.
    _SCHEMA = (
        "city string, n_listings long, n_priced long, price_sum decimal(38,0), "
        "rate_units decimal(38,0), avg_price long, nights_per_year long"
    )
    VALUES = ("city", "price", "reviews_per_month")

    def __init__(self, spark: SparkSession, path: str, listings: ListingStore):
        self._listings = listings
        self._table = StoredTable(spark, path, self._SCHEMA)

    def catch_up(self) -> None:
        """Commit a report for each pending batch in the listing store."""
        sign = F.col("sign")
        mean_price = F.try_divide(F.col("price_sum").cast("double"), "n_priced")
        metrics = {
            "avg_price": round_half_up(mean_price),
            "nights_per_year": round_nights_per_year(F.col("rate_units")),
        }
        for batch_id in _get_pending_batches(self._listings, self._table):
            delta = self._listings.changes(batch_id, *self.VALUES).select(
                "city",
                sign,
                sign * F.col("price").isNotNull().cast("int"),
                sign * F.col("price"),
                rate_units(sign * F.col("reviews_per_month")),
            )
            totals = sum_by("city")(self._table.latest().drop(*metrics).union(delta))
            self._table.commit(
                batch_id, totals.where(F.col("n_listings") > 0).withColumns(metrics)
            )

    def current(self) -> DataFrame:
        return self._table.latest().select(
            "city", "n_listings", "avg_price", "nights_per_year"
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_first = [F.desc_nulls_last("scraped_at"), F.desc("update_id")]
    return top_k(versions, ["id"], latest_first, 1).drop("rank")


def _get_pending_batches(
    listings: ListingStore, derived_table: StoredTable
) -> list[int]:
    return sorted(set(listings.batches()) - set(derived_table.batches()))
