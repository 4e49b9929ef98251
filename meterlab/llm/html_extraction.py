"""Extract the main text of web pages using per-host template detection.

On a single page, a long comment thread or sidebar can outscore a short article. However, a host
renders its pages from a few templates, so the article is nearly always at the same DOM path. Each
page votes for the path of its top-scoring container, votes are aggregated by host, and a second
pass extracts the text at a top-ranked path. Votes are deduplicated by text, so neither duplicate
pages nor a site-wide notice can determine the template.
"""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.llm.batches import Columns, map_text_batches, measure_texts
from meterlab.llm.html_blocks import Container, Page
from meterlab.operators.joins import skew_aware_lookup
from meterlab.sources.scratch import store

MAX_PATHS_PER_HOST = 4
MIN_VOTES = 2
# Additional templates need at least this fraction of the votes for the host's top template.
MIN_TOP_VOTE_RATIO = 0.2

_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
)


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Extract the article from each row (``page_id``, ``url``, ``html``), one text block per line.

    ``paths`` is the output of :func:`find_template_paths`, computed from ``pages`` by default.
    Returns ``page_id``, ``url``, ``text``, the source ``path`` and ``by_consensus`` (whether it is
    a template path). Pages with no host or no matching template fall back to their top-scoring
    container. Null, empty or boilerplate-only HTML yields empty text and a null path. Pages are
    never truncated, ties go to the first container, duplicate rows are preserved, and ids pass
    through unchanged, including nulls. Empty input returns no rows.
    """
    paths = find_template_paths(pages) if paths is None else paths
    ranked = F.sort_array(
        F.collect_list(F.struct("rank", F.crc32("path").alias("checksum")))
    )
    by_host = paths.groupBy(F.xxhash64("host").alias("host_key"))
    host_templates = store(by_host.agg(ranked["checksum"].alias("winners")))

    keyed = pages.select(
        "page_id", "url", _markup(), F.xxhash64(_host()).alias("host_key")
    )
    joined = skew_aware_lookup(
        keyed, host_templates, ["host_key"], "left", ["page_id", "url"]
    )
    id_ddl = pages.select("page_id", "url").schema.toDDL()
    return map_text_batches(
        joined, _extract, f"{id_ddl}, text string, path string, by_consensus boolean"
    )


def find_template_paths(pages: DataFrame) -> DataFrame:
    """Return the ``path``, ``votes`` and ``rank`` of the top article templates per ``host``."""
    with_host = pages.select(_host().alias("host"), _markup()).filter(
        F.col("host").isNotNull()
    )
    votes = (
        measure_texts(with_host, _vote_for_paths, "path string, text_checksum long")
        .dropna()
        .distinct()
    )
    vote_counts = votes.groupBy("host", "path").agg(F.count("*").alias("votes"))
    rank_window = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    return (
        vote_counts.filter(F.col("votes") >= MIN_VOTES)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= MAX_PATHS_PER_HOST)
        .withColumn("most_votes", F.max("votes").over(Window.partitionBy("host")))
        .filter(F.col("votes") >= MIN_TOP_VOTE_RATIO * F.col("most_votes"))
        .drop("most_votes")
    )


def _host() -> Column:
    return F.nullif(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))


def _markup() -> Column:
    return F.coalesce(F.col("html").cast("string"), F.lit("")).alias("text")


def _parse_pages(markup: pa.Array) -> Iterator[Page]:
    for content in markup.cast(pa.large_binary()).to_pylist():
        yield Page(content.decode("utf-8-sig", errors="replace"))


def _best_container(containers: list[Container]) -> Container | None:
    return max(containers, key=lambda container: container.score, default=None)


def _vote_for_paths(markup: pa.Array) -> Columns:
    paths, checksums = [], []
    for page in _parse_pages(markup):
        best = _best_container(page.containers)
        paths.append(best and best.path)
        checksums.append(best and zlib.crc32(page.text_of(best).encode()))
    return {"path": paths, "text_checksum": checksums}


def _extract(batch: pa.RecordBatch) -> Columns:
    texts, paths, by_consensus = [], [], []
    for page, checksums in zip(
        _parse_pages(batch["text"]), batch["winners"].to_pylist()
    ):
        template_match = _find_template_container(page, checksums or [])
        container = template_match or _best_container(page.containers)
        texts.append(page.text_of(container) if container else "")
        paths.append(container and container.path)
        by_consensus.append(template_match is not None)
    extracted = {"text": texts, "path": paths, "by_consensus": by_consensus}
    return {"page_id": batch["page_id"], "url": batch["url"], **extracted}


def _find_template_container(page: Page, checksums: list[int]) -> Container | None:
    """Return the top-scoring container for the first path checksum found on the page, if any."""
    by_path: dict[int, list[Container]] = {}
    for container in page.containers:
        by_path.setdefault(zlib.crc32(container.path.encode()), []).append(container)
    return next(
        (_best_container(by_path[crc]) for crc in checksums if crc in by_path), None
    )
