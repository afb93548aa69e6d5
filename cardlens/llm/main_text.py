"""Main-content extraction from web pages using per-host path voting.

Pages on the same host share a few templates. The first pass scores each page's containers and counts the normalised
tag-and-class path of the top one as a vote for that host. The second pass extracts each page using its host's
top-voted paths, which corrects pages where another container, such as a long teaser, outscores a short article.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)

from cardlens.llm.page_outline import Outline
from cardlens.llm.workers import sanitize_utf8, ship_package_to_executors
from cardlens.operators.joins import skew_aware_join
from cardlens.sources.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"


def select_content_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.1
) -> DataFrame:
    """Return each ``host`` with the ``paths`` that received at least ``min_votes`` and ``min_share`` of its votes.

    Paths are sorted by descending vote count, then by name. ``min_share`` bounds the number of paths per host. Pages
    with no host or no text are not counted.
    """
    ship_package_to_executors(pages.sparkSession)

    @arrow_udf("string")
    def best_path_udf(html: pa.Array) -> pa.Array:
        per_page = (Outline(page.as_py()).containers() for page in html)
        return pa.array(
            [containers[0].path if containers else None for containers in per_page],
            pa.string(),
        )

    page_paths = pages.select(
        _extract_host().alias("host"),
        best_path_udf(sanitize_utf8(pages, "html")).alias("path"),
    )
    vote_counts = materialize(
        page_paths.groupBy("host", "path").agg(count("*").alias("votes"))
    ).dropna()
    host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
    candidates = skew_aware_join(
        vote_counts.filter(col("votes") >= min_votes), host_totals, "host"
    )
    selected = candidates.filter(col("votes") >= min_share * col("turnout"))
    ranked = sort_array(collect_list(struct(-col("votes"), "path")))
    return materialize(selected.groupBy("host").agg(ranked["path"].alias("paths")))


def extract_main_text(pages: DataFrame, paths: DataFrame) -> DataFrame:
    """Extract the article from ``html``, returning ``page_id``, ``url``, ``text`` and the container's ``path``.

    ``paths`` is the output of ``select_content_paths`` for these pages or an earlier crawl. Each page uses the first
    of its host's paths that contains text, falling back to its own top-scoring container. Nested boilerplate is
    removed, character references are decoded, whitespace within a block is collapsed to a single space, and blocks
    are separated by a blank line.

    Null, empty and boilerplate-only pages get empty text and a null path. Pages without a URL always use the
    fallback. Duplicate rows and rows with a null id each produce an output row, empty input returns no rows, and
    other columns are ignored.
    """
    ship_package_to_executors(pages.sparkSession)

    @arrow_udf("struct<text: string, path: string>")
    def extract_udf(html: pa.Array, host_paths: pa.Array) -> pa.Array:
        articles = [
            article(page.as_py(), prefs.as_py() or [])
            for page, prefs in zip(html, host_paths, strict=True)
        ]
        return pa.array(articles, pa.struct({"text": pa.string(), "path": pa.string()}))

    rows = pages.select(
        "page_id",
        "url",
        _extract_host().alias("host"),
        sanitize_utf8(pages, "html").alias("html"),
    )
    with_paths = skew_aware_join(rows, paths.select("host", "paths"), "host", "left")
    return with_paths.withColumn("found", extract_udf("html", "paths")).select(
        "page_id", "url", "found.*"
    )


def article(html: str, paths: list[str]) -> tuple[str, str | None]:
    """Return a page's article text and its container path, trying ``paths`` first, in order."""
    outline = Outline(html)
    by_path: dict[str, list] = {}
    for container in outline.containers():
        by_path.setdefault(container.path, []).append(container)
    path = next((path for path in [*paths, *by_path] if path in by_path), None)
    if path is None:
        return "", None
    best, *others = by_path[path]
    # An article may span several siblings with the same path, but a bare div or td is too generic to merge on.
    is_specific = best.traits.step not in ("div", "td")
    siblings = [
        other for other in others if is_specific and other.parent is best.parent
    ]
    return outline.text_in([best, *siblings]), path


def _extract_host() -> Column:
    return nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
