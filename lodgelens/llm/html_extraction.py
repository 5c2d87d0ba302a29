"""Extract the main text of web pages by inferring each host's template.

A page is a sequence of tokens: elements and text blocks, each identified by its path. A token's
occurrence vector records its count on each of the host's pages. Tokens generated by the same part
of a template have equal vectors, so the frequent equivalence classes that are ordered and properly
nested form the template, and the remaining tokens fill its slots (Arasu and Garcia-Molina,
"Extracting Structured Data from Web Pages", 2003).

The article is the element whose slots contain the most unique, non-link text. Elements marked up as
boilerplate, such as menus and ads, are excluded on every page.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lodgelens.llm.arrays import split_batches
from lodgelens.llm.html_blocks import TEXT_BLOCK_TAGS, Element, parse
from lodgelens.llm.html_template import Node, Template
from lodgelens.llm.rows import null_to_empty, unwrap_doc
from lodgelens.llm.urls import host_of
from lodgelens.llm.workers import limit_arrow_batch_size
from lodgelens.operators.joins import lookup_join
from lodgelens.runtime.scratch import materialize, release
from lodgelens.runtime.sizing import ensure_parallelism

# Templates with more tokens than this are joined by layout instead of by host. This only affects
# performance, not results.
LARGE_HOST_THRESHOLD = 1024

_CHUNK_BYTES = 2**22
_TEMPLATE_CACHE_SIZE = 1024

_OCCURRENCE_SCHEMA = pa.schema(
    [("name", pa.string()), ("anchor", pa.int64())]
    + [
        (name, pa.int64())
        for name in "host page token holder position length n_linked n".split()
    ]
)


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    large_above: int = LARGE_HOST_THRESHOLD,
) -> DataFrame:
    """Extract the article from each page's full ``html`` into ``text``, one block per line.

    Templates are inferred from ``pages`` unless ``templates`` is provided. A page with a null
    ``url``, or whose host has no template, falls back to its own markup. Null ``html``, or HTML
    without an article, yields an empty string. All rows, including duplicates, and all other
    columns are preserved; an existing ``text`` column is overwritten. Ties between candidate
    article elements go to the first one.
    """
    if templates is None:
        templates = infer_templates(pages)
    wrapped = ensure_parallelism(pages.select(F.struct("*").alias("doc"), _hash_host()))
    joined = limit_arrow_batch_size(
        _with_equivalence_classes(wrapped, templates, large_above)
    )
    extract_udf = F.arrow_udf(_extract_text_batches, "string")
    return unwrap_doc(
        joined, text=extract_udf(null_to_empty("doc.html"), "template", "classes")
    )


def infer_templates(pages: DataFrame, min_pages: int = 4) -> DataFrame:
    """Return the frequent equivalence ``classes`` per hashed ``host``, with tokens in page order.

    A class is frequent if it occurs on at least ``min_pages`` pages, regardless of host size. Each
    row groups the classes that occur on exactly the same pages, so it is no larger than one page.
    These classes apply to pages containing any of the row's ``anchors`` (layout element tokens).

    Occurrence vectors are stored as sums of hashes, which allows partial aggregation and avoids
    collecting a host's pages in one task.
    """
    pages_with_host = pages.where(host_of(F.col("url")) != "")
    keyed_pages = pages_with_host.select(
        _hash_host(), F.xxhash64("url", "html").alias("page"), null_to_empty("html")
    )
    token_stats = materialize(
        limit_arrow_batch_size(
            ensure_parallelism(keyed_pages.withColumnRenamed("html", "text"))
        )
        .mapInArrow(_count_token_occurrences, from_arrow_schema(_OCCURRENCE_SCHEMA))
        .groupBy("host", "token", "holder", "name", "anchor")
        .agg(
            F.sum(F.xxhash64("page", "n").cast("decimal(20)")).alias("vector"),
            F.sum(F.col("page").cast("decimal(20)")).alias("page_set"),
            F.count("*").alias("n_pages"),
            F.sum("position").alias("position"),
            F.sum("n").alias("n_occurrences"),
            F.sum(F.col("n") * F.col("length")).alias("n_chars"),
            F.sum(F.col("n") * F.col("n_linked")).alias("n_linked"),
            F.max("length").alias("n_distinct_chars"),
        )
    )
    stat_columns = ["n_chars", "n_linked", "n_distinct_chars"]
    slot_stats = (
        token_stats.where(F.col("name").isNull())
        .groupBy("host", F.col("holder").alias("token"))
        .agg(
            F.struct(*(F.sum(name).alias(name) for name in stat_columns)).alias("slot")
        )
    )
    frequent_tokens = token_stats.where(F.col("n_pages") >= min_pages)
    parents = materialize(
        frequent_tokens.where(F.col("name").isNotNull())
        .select("host", "token", "anchor", "n_occurrences")
        .toDF("host", "holder", "holder_anchor", "n_holders")
    )
    # Treat a repeated element as a paragraph of its parent.
    is_repeated = F.col("name").isNotNull() & (
        F.col("n_occurrences") > F.col("n_holders")
    )
    token_anchors = F.array_compact(
        F.array("anchor", F.when(is_repeated, F.col("holder_anchor")))
    )
    all_anchors = F.array_distinct(F.flatten(F.collect_list("anchors"))).alias(
        "anchors"
    )
    node = F.struct(
        "token",
        "holder",
        "name",
        "n_occurrences",
        *(F.coalesce(f"slot.{name}", name).alias(name) for name in stat_columns),
    )
    ordered_nodes = F.sort_array(
        F.collect_list(F.struct("position", node.alias("node")))
    )["node"]
    templates = materialize(
        lookup_join(frequent_tokens, parents, ["host", "holder"], "left")
        .withColumn("anchors", token_anchors)
        .join(slot_stats, ["host", "token"], "left")
        .groupBy("host", "page_set", "vector")
        .agg(ordered_nodes.alias("tokens"), all_anchors)
        # A class without elements, such as a republished article, is never properly nested.
        .where(F.size("anchors") > 0)
        .groupBy("host", "page_set")
        .agg(F.sort_array(F.collect_list("tokens")).alias("classes"), all_anchors)
        .drop("page_set")
    )
    release(token_stats, parents)
    return templates


def _with_equivalence_classes(
    pages: DataFrame, templates: DataFrame, large_above: int
) -> DataFrame:
    """Join each ``doc`` to its applicable ``classes`` and a ``template`` key identifying them."""

    def join_classes(
        docs: DataFrame, template_rows: DataFrame, join_key: str
    ) -> DataFrame:
        classes = F.sort_array(F.flatten(F.collect_set("classes"))).alias("classes")
        joined = lookup_join(
            docs,
            materialize(template_rows.groupBy(join_key).agg(classes)),
            [join_key],
            "left",
        )
        return joined.select("doc", F.col(join_key).alias("template"), "classes")

    template_sizes = templates.groupBy("host").agg(
        F.sum(F.size(F.flatten("classes"))).alias("n_tokens")
    )
    large_hosts = materialize(template_sizes.where(F.col("n_tokens") > large_above))
    if large_hosts.isEmpty():
        return join_classes(pages, templates, "host")

    pages, templates = (
        lookup_join(df, large_hosts, ["host"], "left") for df in (pages, templates)
    )
    is_large = F.col("n_tokens").isNotNull()
    pages_with_layout = materialize(
        limit_arrow_batch_size(pages.where(is_large))
        .withColumn(
            "anchors",
            F.arrow_udf(_extract_layout_tokens, "array<long>")(
                null_to_empty("doc.html")
            ),
        )
        .withColumn("layout", F.xxhash64("host", "anchors"))
    )
    anchor = F.explode("anchors").alias("anchor")
    layouts = materialize(pages_with_layout.select("host", "layout", anchor).distinct())
    anchor_classes = materialize(
        templates.where(is_large).select("host", "classes", anchor)
    )
    joined_by_layout = join_classes(
        pages_with_layout,
        lookup_join(layouts, anchor_classes, ["host", "anchor"]),
        "layout",
    )
    release(layouts, anchor_classes)
    return join_classes(
        pages.where(~is_large), templates.where(~is_large), "host"
    ).union(joined_by_layout)


def _hash_host() -> Column:
    return F.xxhash64(host_of(F.col("url"))).alias("host")


def _count_token_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each page's distinct tokens with their first ``position`` and count ``n``."""
    for chunk in split_batches(batches, _CHUNK_BYTES):
        rows = []
        for host, page, html in zip(*chunk.to_pydict().values()):
            rows_by_token, anchors = {}, {}
            for position, item in enumerate(parse(html)):
                if item.token not in rows_by_token:
                    name = item.name if isinstance(item, Element) else None
                    is_content_text = not name and not item.holder.is_furniture
                    char_counts = (
                        (len(item.text), item.n_linked) if is_content_text else (0, 0)
                    )
                    parent_token = item.holder and item.holder.token
                    if name:
                        anchors[item.token] = (
                            anchors[parent_token]
                            if name in TEXT_BLOCK_TAGS
                            else item.token
                        )
                    location = (host, page, item.token, parent_token, position)
                    rows_by_token[item.token] = [
                        name,
                        anchors.get(item.token),
                        *location,
                        *char_counts,
                        0,
                    ]
                rows_by_token[item.token][-1] += 1
            rows += rows_by_token.values()
        yield pa.record_batch(list(zip(*rows)), schema=_OCCURRENCE_SCHEMA)


def _extract_layout_tokens(pages: pa.Array) -> pa.Array:
    """Return the sorted tokens of each page's layout elements."""
    layouts = []
    for html in pages:
        elements = (item for item in parse(html.as_py()) if isinstance(item, Element))
        layouts.append(
            sorted(
                {item.token for item in elements if item.name not in TEXT_BLOCK_TAGS}
            )
        )
    return pa.array(layouts, pa.list_(pa.int64()))


def _extract_text_batches(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    template_cache = {}
    for pages, keys, classes in batches:
        texts = []
        for i, key in enumerate(keys.to_pylist()):
            if key not in template_cache:
                if len(template_cache) == _TEMPLATE_CACHE_SIZE:
                    template_cache.clear()
                raw_classes = classes[i].as_py() or []
                template_cache[key] = Template(
                    [[Node(**node) for node in nodes] for nodes in raw_classes]
                )
            texts.append(template_cache[key].main_text(parse(pages[i].as_py())))
        yield pa.array(texts, pa.string())
