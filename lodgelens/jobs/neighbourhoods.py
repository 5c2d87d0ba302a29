"""Build the listing-to-neighbourhood mapping from boundary polygons."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.analyses.neighbourhoods import assign_neighbourhoods
from lodgelens.operators.proximity import POSITION
from lodgelens.runtime.folders import Folder
from lodgelens.runtime.scratch import materialize
from lodgelens.sources.tables import RawTables, Dialect
from lodgelens.sources.tsv import write_tsv


def write_neighbourhood_mapping(
    spark: SparkSession,
    input_folder: str,
    output_path: str,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Write each listing's id and neighbourhood as TSV for the keyword jobs.

    Unreadable boundary files are skipped. The returned DataFrame also includes ``n_matches``, which
    shows where neighbourhoods overlap.
    """
    Folder(spark, output_path).require_unused()
    raw_tables = RawTables(spark, input_folder, dialect)
    listings = raw_tables.listings_with(*POSITION)
    assigned = materialize(assign_neighbourhoods(listings, raw_tables.polygons))
    write_tsv(assigned.select("id", "neighbourhood"), output_path)
    return assigned
