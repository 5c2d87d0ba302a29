"""Read the rental tables from a folder of Parquet tables or raw text files."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.functions import parsing
from lodgelens.runtime.folders import Folder
from lodgelens.runtime.scratch import materialize
from lodgelens.sources import geojson
from lodgelens.sources.tsv import read_tsv

TEXT_TABLES = ("listings", "calendar_days", "reviews", "neighbourhood_map")

ID_COLUMNS = ("id", "host_id", "listing_id", "reviewer_id")

LISTING_PARSERS = {
    "price": parsing.parse_currency,
    "reviews_per_month": parsing.parse_decimal,
    "latitude": parsing.parse_latitude,
    "longitude": parsing.parse_longitude,
}

# Fallback source file names, used when no file or folder is named after the table.
SOURCE_FILE_NAMES = {
    "listings": "listings_us.csv",
    "calendar_days": "calendar_us.csv",
    "reviews": "reviews_us.csv",
    "neighbourhood_map": "listings_ids_with_neighborhoods.tsv",
    "boundary_files": "neighbourhoods.geojson",
}


def typed_listings(raw_df: DataFrame) -> DataFrame:
    """Parse the price, review rate, latitude and longitude columns, where present."""
    columns = [name for name in LISTING_PARSERS if name in raw_df.columns]
    return raw_df.withColumns(
        {name: LISTING_PARSERS[name](F.col(name)) for name in columns}
    )


def blanks_as_null(df: DataFrame, *columns: str) -> DataFrame:
    """Convert empty strings in ``columns`` to null, matching how raw files are read."""
    return df.withColumns(
        {name: parsing.blank_to_null(F.col(name)) for name in columns}
    )


class ParquetTables:
    """Reader for a folder with one ``<name>.parquet`` per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def scraped(self, name: str) -> DataFrame:
        """Read a table as scraped, with numeric IDs and all other values as unparsed strings."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def has(self, name: str) -> bool:
        return Folder(self.spark, f"{self.folder}/{name}.parquet").exists()

    @cached_property
    def listings(self) -> DataFrame:
        """One row per listing ``id``, with price, review rate and coordinates parsed."""
        return typed_listings(self.scraped("listings"))

    @cached_property
    def listing_updates(self) -> DataFrame:
        """Updates from later scrapes of individual listings, parsed like ``listings``."""
        return typed_listings(self.scraped("listing_updates"))

    @cached_property
    def calendar(self) -> DataFrame:
        """Calendar rows with ``listing_id`` and the string columns ``date`` and ``available``."""
        return self.scraped("calendar_days")

    @cached_property
    def reviews(self) -> DataFrame:
        """One row per source review record, with ``date`` as a string."""
        return self.scraped("reviews")

    @cached_property
    def neighbourhood_map(self) -> DataFrame:
        """The ``neighbourhood`` names declared for each listing ``id``."""
        return self.scraped("neighbourhood_map")

    @cached_property
    def requests(self) -> DataFrame:
        """Requests for alternative listings. Rows with the same ``request_id`` are duplicates."""
        return self.scraped("alternative_requests")

    @cached_property
    def polygons(self) -> DataFrame:
        """One row per boundary polygon; see ``geojson.polygons``."""
        return geojson.polygons(self.scraped("boundary_files"))


@dataclass(frozen=True)
class Dialect:
    """Format options for raw text files; see ``read_tsv``.

    ``single_line`` lists the tables with no embedded line breaks, which use a faster read path.
    """

    escape: str = '"'
    single_line: tuple[str, ...] = ("calendar_days",)


# Backslash escapes within quotes, and one record per line in every table.
BACKSLASH_DIALECT = Dialect(escape="\\", single_line=TEXT_TABLES)


class RawTables(ParquetTables):
    """Reader for raw data with one file or folder per table: GeoJSON for boundaries, else TSV."""

    def __init__(self, spark: SparkSession, folder: str, dialect: Dialect = Dialect()):
        super().__init__(spark, folder)
        self.dialect = dialect

    def listings_with(self, *columns: str) -> DataFrame:
        """Materialize the listings' ``id`` and ``columns`` to avoid reparsing on every read."""
        return materialize(self.listings.select("id", *columns))

    def scraped(self, name: str) -> DataFrame:
        if name == "boundary_files":
            return geojson.read_documents(self.spark, self._path(name))
        df = self.text(name)
        id_columns = [column for column in ID_COLUMNS if column in df.columns]
        return df.withColumns(
            {column: F.col(column).try_cast("long") for column in id_columns}
        )

    def text(self, name: str) -> DataFrame:
        """Read a TSV table with all columns, including IDs, as strings."""
        multi_line = name not in self.dialect.single_line
        return read_tsv(self.spark, self._path(name), multi_line, self.dialect.escape)

    def has(self, name: str) -> bool:
        return self._entry(name) is not None

    def _entry(self, name: str) -> str | None:
        entries = Folder(self.spark, self.folder).names()
        candidates = (name, f"{name}.tsv", SOURCE_FILE_NAMES.get(name))
        return next(
            (candidate for candidate in candidates if candidate in entries), None
        )

    def _path(self, name: str) -> str:
        entry = self._entry(name)
        if entry is None:
            raise FileNotFoundError(f"{self.folder} has no table {name}")
        return f"{self.folder}/{entry}"
