"""Extract the main text of web pages by diffing each page against its nearest neighbors in URL order.

Adjacent pages on a host share a template. Their text lines are aligned by longest common subsequence (LCS), and the
lines that a page shares with its reference pages are removed.

Diffing alone has two failure modes, and markup resolves both. Ads, teasers and comments vary between pages, so lines
that the markup identifies as boilerplate are removed as well. Articles can also quote the same passages, so paragraphs
that the markup places inside the article are kept even if a neighbor contains them too.

Only line hashes are sorted by URL, and pages on a host with the same lines are deduplicated first, so duplicates never
separate a page from its reference pages. The sort uses range partitioning to spread a large host over many tasks; the
few pages at partition boundaries, whose neighbors are in another partition, are compared in a small second pass.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.llm.arrays import map_rows
from airtally.llm.html_lines import MAIN, UNMARKED, Line, extract_lines
from airtally.operators.joins import null_safe_join
from airtally.storage.scratch import materialize_with_cleanup

NUM_REFERENCE_PAGES = 3
NEIGHBOR_RADIUS = 4

_URL_PATTERN = (
    r"(?s)^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^?#]*)"
)
_COMPARED_PAGE_SCHEMA = "host string, path string, digest string, hashes array<long>, shared array<int>, pending boolean"
_SORT_COLUMNS = ("host", "path", "digest")
_BLOCK_SIZE_FACTOR = 32


class _Page(NamedTuple):
    host: str
    path: str
    digest: str
    hashes: list[int] | None
    shared: list[int] | None
    pending: bool


def with_main_text(
    pages: DataFrame,
    num_references: int = NUM_REFERENCE_PAGES,
    radius: int = NEIGHBOR_RADIUS,
) -> DataFrame:
    """Replace each page's `html` with its main `text`, and add `n_shared_lines`, the count of lines found by diffing.

    Among the `radius` pages on either side in `url` order, the `num_references` with the longest common path prefix
    are a page's reference pages; pages without text are ignored. A line is shared if all reference pages contain it in
    the same order. Pages on a host with the same set of lines are duplicates. They count as a single page, located at
    the first of their paths, and its shared lines are removed from all of them. Text blocks are joined by newlines.

    A null or empty page yields empty text. A page with no URL, or the only page on its host, has no reference pages
    and is cleaned using markup only. Duplicate rows get the same text. The result does not depend on partitioning.
    """
    digest = F.md5(F.concat_ws("\n", F.coalesce("url", F.lit("")), "html")).alias(
        "digest"
    )
    pages_with_host = pages.select(
        *_extract_host_and_path("url"), digest, "html"
    ).filter(F.col("host") != "")
    hashes = F.arrow_udf(_hash_page_lines, "array<long>")("html")
    hashed_pages = materialize_with_cleanup(
        pages_with_host.select("host", "path", "digest", hashes.alias("hashes"))
    )
    shared_lines = _find_shared_lines_deduplicated(
        hashed_pages.filter(F.size("hashes") > 0), num_references, radius
    )

    lines = F.arrow_udf(
        _extract_candidate_lines,
        "array<struct<place: int, text: string, vouched: boolean>>",
    )("html")
    parsed = pages.select(
        F.struct("*").dropFields("html").alias("page"), digest, lines.alias("lines")
    )
    shared_indices = F.coalesce("shared", F.array())
    main_lines = F.filter(
        "lines",
        lambda line: line.vouched | ~F.array_contains(shared_indices, line.place),
    )
    page = (
        F.col("page")
        .withField("text", F.array_join(main_lines.text, "\n"))
        .withField("n_shared_lines", F.size(shared_indices))
    )
    return (
        parsed.join(shared_lines, "digest", "left")
        .select(page.alias("page"))
        .select("page.*")
    )


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in `left` of a longest common subsequence of `left` and `right`."""
    common = set(left) & set(right)
    indices = [index for index, item in enumerate(left) if item in common]
    left, right = [left[index] for index in indices], [
        item for item in right if item in common
    ]
    if left == right:
        return indices
    return [
        indices[index]
        for index in _hirschberg_align(np.array(left), np.array(right), 0)
    ]


def _hirschberg_align(
    left: np.ndarray, right: np.ndarray, offset: int
) -> Iterator[int]:
    """Yield LCS indices using Hirschberg's algorithm, which needs memory for only one row of the DP table."""
    if len(right) == 0 or len(left) == 1:
        yield from [offset] if left[0] in right else []
    elif np.array_equal(left[: len(right)], right[: len(left)]):
        yield from range(offset, offset + min(len(left), len(right)))
    else:
        mid = len(left) // 2
        split = np.argmax(
            _lcs_prefix_lengths(left[:mid], right)
            + _lcs_prefix_lengths(left[: mid - 1 : -1], right[::-1])[::-1]
        )
        yield from _hirschberg_align(left[:mid], right[:split], offset)
        yield from _hirschberg_align(left[mid:], right[split:], offset + mid)


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == item))
        )
    return lengths


def _extract_host_and_path(url: str) -> tuple[Column, Column]:
    return F.lower(F.regexp_extract(url, _URL_PATTERN, 1)).alias(
        "host"
    ), F.regexp_extract(url, _URL_PATTERN, 2).alias("path")


def _hash_page_lines(pages: pa.Array) -> pa.Array:
    line_hashes = (
        [
            xxhash.xxh3_64_intdigest(line.text) >> 1
            for line in extract_lines(page.as_py())
        ]
        for page in pages
    )
    return pa.array(line_hashes, pa.list_(pa.int64()), size=len(pages))


def _extract_candidate_lines(pages: pa.Array) -> pa.Array:
    line_type = pa.struct(
        [("place", pa.int32()), ("text", pa.string()), ("vouched", pa.bool_())]
    )
    return pa.array(
        (_filter_candidate_lines(extract_lines(page.as_py())) for page in pages),
        pa.list_(line_type),
        size=len(pages),
    )


def _filter_candidate_lines(lines: Sequence[Line]) -> list[tuple[int, str, bool]]:
    """Return the index and text of each candidate line, and whether the markup identifies it as main content."""
    best_zone = max(
        (line.zone for line in lines if not line.furniture), default=UNMARKED
    )
    return [
        (index, line.text, is_main_content)
        for index, line in enumerate(lines)
        if not line.furniture and line.zone == best_zone
        if (is_main_content := line.prose and best_zone >= MAIN)
        or not line.mostly_links
    ]


def _find_shared_lines_deduplicated(
    hashed_pages: DataFrame, num_references: int, radius: int
) -> DataFrame:
    """Run `_find_shared_lines` on the first page of each duplicate group and propagate the result to the rest."""

    def realign_to_template(pages: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (digest, longest_common_subsequence(hashes, template))
            for digest, hashes, template in pages
        )

    line_set = F.array_sort(F.array_distinct("hashes"))
    hashed_pages = hashed_pages.withColumns(
        {
            "group": _host_content_key(line_set),
            "layout": _host_content_key(F.col("hashes")),
        }
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy("group").orderBy(*_SORT_COLUMNS)
    )
    deduplicated = materialize_with_cleanup(
        hashed_pages.withColumn("copy", duplicate_rank).filter(F.col("copy") == 1)
    )
    shared_by_group = deduplicated.join(
        _find_shared_lines(
            deduplicated.select(*_SORT_COLUMNS, "hashes"), num_references, radius
        ),
        "digest",
    )
    template = F.transform("shared", lambda index: F.get("hashes", index)).alias(
        "template"
    )
    shared_by_group = shared_by_group.select(
        "group", F.col("layout").alias("first_layout"), "shared", template
    )

    group_members = null_safe_join(
        hashed_pages.drop("host", "path").distinct(), shared_by_group, ["group"]
    )
    has_same_layout = F.col("layout") == F.col("first_layout")
    reordered = group_members.filter(~has_same_layout).select(
        "digest", "hashes", "template"
    )
    reordered = map_rows(
        reordered, realign_to_template, "digest string, shared array<int>"
    )
    return materialize_with_cleanup(
        group_members.filter(has_same_layout)
        .select("digest", "shared")
        .union(reordered)
    )


def _host_content_key(hashes: Column) -> Column:
    return F.md5(F.concat_ws("/", "host", hashes.cast("array<string>")))


def _find_shared_lines(
    hashed_pages: DataFrame, num_references: int, radius: int
) -> DataFrame:
    """Return the `digest` of each page that shares lines with its reference pages, and their indices as `shared`."""

    def compare_within_partition(pages: Iterator[tuple]) -> Iterator[_Page]:
        for page, before, after in _iter_with_neighbors(pages, 2 * radius):
            boundary_distance = min(len(before), len(after))
            if boundary_distance >= radius:
                page = page._replace(
                    shared=_match_shared_lines(
                        page, before[:radius], after[:radius], num_references
                    ),
                    pending=False,
                )
            yield page if boundary_distance < 2 * radius else page._replace(hashes=None)

    def compare_across_partitions(rows: Iterator[tuple]) -> Iterator[_Page]:
        for _, block in groupby(rows, itemgetter(0)):
            for page, before, after in _iter_with_neighbors(
                (row[1:] for row in block), radius
            ):
                if page.pending:
                    yield page._replace(
                        shared=_match_shared_lines(page, before, after, num_references),
                        hashes=None,
                    )

    hashed_pages = hashed_pages.withColumns(
        {"shared": F.lit(None).cast("array<int>"), "pending": F.lit(True)}
    )
    sorted_pages = hashed_pages.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
        *_SORT_COLUMNS
    )
    first_pass = materialize_with_cleanup(
        map_rows(
            sorted_pages, compare_within_partition, _COMPARED_PAGE_SCHEMA
        ).withColumn("range_no", F.spark_partition_id())
    )
    boundary_blocks = _build_overlapping_blocks(
        first_pass.filter(F.col("hashes").isNotNull()), radius
    )
    combined = first_pass.drop("range_no").unionByName(
        map_rows(boundary_blocks, compare_across_partitions, _COMPARED_PAGE_SCHEMA)
    )
    return materialize_with_cleanup(
        combined.filter(F.size("shared") > 0).select("digest", "shared")
    )


def _build_overlapping_blocks(boundary_pages: DataFrame, radius: int) -> DataFrame:
    """Group partition boundary pages into sorted blocks, each padded with `radius` context-only pages on both sides."""
    pages_before = F.sum("count").over(Window.orderBy("range_no")) - F.col("count")
    partition_offsets = (
        boundary_pages.groupBy("range_no")
        .count()
        .select("range_no", pages_before.alias("start"))
    )
    position = F.col("start") + F.row_number().over(
        Window.partitionBy("range_no").orderBy(*_SORT_COLUMNS)
    )
    first_block, own_block, last_block = (
        F.floor((F.col("place") + offset) / (radius * _BLOCK_SIZE_FACTOR))
        for offset in (-radius, 0, radius)
    )
    return (
        boundary_pages.join(partition_offsets, "range_no")
        .withColumn("place", position)
        .withColumn("block", F.explode(F.sequence(first_block, last_block)))
        .withColumn("pending", F.col("pending") & (F.col("block") == own_block))
        .select("block", *_Page._fields)
        .repartition("block")
        .sortWithinPartitions("block", *_SORT_COLUMNS)
    )


def _iter_with_neighbors(
    rows: Iterable[tuple], radius: int
) -> Iterator[tuple[_Page, list[_Page], list[_Page]]]:
    """Yield each page with up to `radius` preceding and `radius` following pages, nearest first."""
    window = deque([None] * 2 * radius, maxlen=2 * radius + 1)
    for page in chain(map(_Page._make, rows), [None] * radius):
        window.append(page)
        if window[radius]:
            pages = list(window)
            yield pages[radius], list(filter(None, pages[:radius]))[::-1], list(
                filter(None, pages[radius + 1 :])
            )


def _match_shared_lines(
    page: _Page, before: Sequence[_Page], after: Sequence[_Page], num_references: int
) -> list[int]:
    ranked_neighbors = sorted(
        (
            -len(commonprefix([page.path, neighbor.path])),
            distance,
            neighbor.digest,
            neighbor.hashes,
        )
        for distance, neighbor in chain(enumerate(before), enumerate(after))
        if neighbor.host == page.host
    )
    alignments = [
        set(longest_common_subsequence(page.hashes, hashes))
        for *_, hashes in ranked_neighbors[:num_references]
    ]
    return sorted(set.intersection(*alignments)) if alignments else []
