"""Main-content extraction from web pages, using the most common content paths of each host.

Each page scores its containers and votes for the path of the best one. The host-level vote corrects
pages where something else, such as a long comment thread, outscores the article.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)

from tallymill.llm.columns import unused_column_name
from tallymill.llm.page_outline import Outline
from tallymill.llm.workers import prepare_workers, make_text_udf, sanitize_text
from tallymill.operators.joins import join_lookup
from tallymill.storage.scratch import materialize

# A host may use several templates, so every path with at least this share of its votes is selected.
MIN_VOTE_SHARE = 0.05
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


def select_content_paths(
    pages: DataFrame,
    html: str = "html",
    url: str = "url",
    min_share: float = MIN_VOTE_SHARE,
) -> DataFrame:
    """Return ``(host, paths)`` with the paths that get at least ``min_share`` of a host's votes.

    Paths are sorted by descending vote count, with ties broken in code point order. Every row votes,
    including duplicates, unless it has no prose or its URL has no host.
    """

    def find_best_paths(markup: pa.Array) -> pa.Array:
        return pa.array(
            [Outline(page).best_path() for page in markup.to_pylist()], pa.string()
        )

    best_path_udf = make_text_udf(pages.sparkSession, find_best_paths, "string")
    pages_with_host = pages.select(
        _extract_host(col(url)).alias("host"), sanitize_text(html).alias("markup")
    ).filter("host IS NOT NULL")
    page_paths = pages_with_host.select("host", best_path_udf("markup").alias("path"))
    vote_counts = materialize(
        page_paths.groupBy("host", "path").count(), "path-votes"
    ).filter("path IS NOT NULL")
    host_totals = vote_counts.groupBy("host").agg(F.sum("count").alias("total"))
    ranked_paths = sort_array(collect_list(struct(-col("count"), "path")))["path"]
    selected_paths = join_lookup(vote_counts, host_totals, "host").filter(
        col("count") >= min_share * col("total")
    )
    return materialize(
        selected_paths.groupBy("host").agg(ranked_paths.alias("paths")), "winning-paths"
    )


def extract_main_text(
    pages: DataFrame,
    content_paths: DataFrame | None = None,
    html: str = "html",
    url: str = "url",
    output: str = "text",
) -> DataFrame:
    """Add or replace the ``output`` column with the article text, without boilerplate such as menus, ads and comments.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    trimmed and joined with newlines in page order. A line break ends a block. The text is empty if the
    markup is null or has no article. Duplicate rows get identical text, and empty input gives empty
    output. A page needs roughly 30 times its size in task memory.

    ``content_paths`` is the result of :func:`select_content_paths`, computed from ``pages`` by default.
    A page falls back to its own best container if it has no host or none of its host's paths. So does a
    page that marks its article with the element or a title, if those paths are empty on it or have no class.
    """
    prepare_workers(pages.sparkSession)
    temp_col = unused_column_name(pages)
    if content_paths is None:
        content_paths = select_content_paths(pages, html, url)
    lookup_df = content_paths.select(struct("host", "paths").alias(temp_col))

    def extract(markup: pa.Array, paths: pa.Array) -> pa.Array:
        texts = (
            Outline(page.as_py()).main_text(host_paths or ())
            for page, host_paths in zip(markup, paths.to_pylist())
        )
        return pa.array(texts, pa.string())

    # Give pages without a host a salted key that matches nothing, to avoid skewing them into one task.
    join_key = coalesce(
        _extract_host(pages[f"`{url}`"]),
        concat(lit("/"), xxhash64(pages[f"`{html}`"]).cast("string")),
    )
    joined_df = pages.join(lookup_df, join_key == lookup_df[temp_col]["host"], "left")
    text = arrow_udf(extract, "string")(
        sanitize_text(html), lookup_df[temp_col]["paths"]
    )
    return joined_df.withColumn(output, text).drop(temp_col)


def _extract_host(url: Column) -> Column:
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))
