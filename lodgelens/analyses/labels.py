"""Format rankings as one-line summaries for printed reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Format strings for a single ranking entry; a null name is printed as "null".
HOST_LABEL_FORMAT = "%s ($%d)"
GUEST_LABEL_FORMAT = "%s (%d)"


def format_ranking_labels(top_hosts: DataFrame, top_guests: DataFrame) -> DataFrame:
    """Format top-k tables as ``kind``, ``city`` and ``label``, e.g. ``Ada ($1250), Bo ($900)``."""

    def build_labels(
        ranking: DataFrame, kind: str, entry_format: str, name_col: str, value_col: str
    ) -> DataFrame:
        text = F.format_string(entry_format, name_col, value_col).alias("text")
        entries = F.collect_list(F.struct("rank", text))
        label = F.array_join(F.sort_array(entries)["text"], ", ")
        city_labels = ranking.groupBy("city").agg(label.alias("label"))
        return city_labels.select(F.lit(kind).alias("kind"), "city", "label")

    return build_labels(
        top_hosts, "hosts", HOST_LABEL_FORMAT, "host_name", "income"
    ).union(
        build_labels(
            top_guests, "guests", GUEST_LABEL_FORMAT, "reviewer_name", "nights"
        )
    )
