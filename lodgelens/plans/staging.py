"""Stage Parquet tables as text files for jobs that read raw input."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from lodgelens.runtime.scratch import scratch_path
from lodgelens.runtime.sizing import ensure_parallelism
from lodgelens.sources.documents import write_files
from lodgelens.sources.tables import RawTables, Dialect, ParquetTables
from lodgelens.sources.tsv import write_tsv


def stage_input_files(tables: ParquetTables, *table_names: str) -> RawTables:
    """Write all rows and columns of the named tables to a new scratch folder.

    A table that defaults to single-line keeps that setting only if no value contains a line break.
    """
    folder = scratch_path(tables.spark, "delivery")
    single_line_tables = []
    for name in table_names:
        df = ensure_parallelism(tables.scraped(name))
        path = f"{folder}/{name}"
        if name == "boundary_files":
            file_name = F.concat("city", F.lit(".geojson")).alias("file_name")
            write_files(df.select(file_name, F.col("geojson").alias("content")), path)
        elif name in Dialect().single_line:
            observation = Observation()
            n_multiline_rows = F.count_if(F.concat_ws("", *df.columns).rlike("[\r\n]"))
            write_tsv(df.observe(observation, n_multiline_rows.alias("breaks")), path)
            single_line_tables += [] if observation.get["breaks"] else [name]
        else:
            write_tsv(df, path)
    return RawTables(
        tables.spark, folder, Dialect(single_line=tuple(single_line_tables))
    )
