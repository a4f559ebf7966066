"""Extract the main text of web pages by diffing each page against the one with the nearest URL.

Pages on the same host with similar paths usually share a template. Each page is paired with its neighbour in
URL order, their lines are aligned by a longest common subsequence, and the shared lines are removed.

Diffing alone makes two kinds of error, which are corrected using the markup. Articles can quote the same passage, so
a shared line is kept if it is within the article body. Ads and comments vary from page to page, so the remaining
lines are dropped if they are marked as page chrome or fall outside the article.

Pages are parsed once and shuffled once, as compressed lines, into URL range partitions whose boundaries are computed
from the URL column alone. A large host spans many partitions. Each boundary page is replicated to the adjacent
partition, so pairing does not depend on the partitioning. A task holds three deserialized pages at a time.
"""

import json
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise
from os.path import commonprefix
from typing import Any, NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lower,
    regexp_extract,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowsteward.llm.alignment import longest_common_subsequence
from rowsteward.llm.expressions import text_or_empty
from rowsteward.llm.html_lines import ARTICLE, CHROME, MAIN, PAGE, Line, extract_lines
from rowsteward.llm.words import BATCH_BYTES, map_text_batches
from rowsteward.settings import shuffle_partitions

# Captures a URL's host (without userinfo, "www." or port), then its path and query string.
_URL_PATTERN = r"(?i)^\s*+(?:[a-z][a-z0-9+.-]*+://|//)?(?:[^/?#@]*+@)?(?:www\.)?([^/?#:\x00]*+)[^/?#]*+([^#]*+)"

# Per-character weights for locating the body: one per zone, and a penalty for headings, links and shared lines.
_ZONE_WEIGHTS = {PAGE: 1, MAIN: 4, ARTICLE: 16}
_SUSPECTED_BOILERPLATE_WEIGHT = 0.03

# Two pages are near-duplicates if each shares this fraction of its prose, or the lower fraction and all its headings.
_COPY_SHARE, _COPY_SHARE_WITH_HEADINGS = 0.97, 0.8

_RESULT_SCHEMA = "url string, text string, n_chars bigint, partner_url string, n_lines bigint, n_template_lines bigint"
_ROW_BYTES = 512


class _Page(NamedTuple):
    page_id: Any
    url: str | None
    address: bytes
    is_visitor: bool
    lines: list[Line]

    @property
    def host(self) -> bytes:
        return self.address.partition(b"\0")[0]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article ``text``, one block per line, from each row of ``pages`` (page_id, url, html).

    ``n_chars`` is the text length in code points, and ``partner_url`` identifies the page used for comparison.
    Of the page's ``n_lines`` visible lines, ``n_template_lines`` were removed because the partner shares them.

    The partner is the adjacent page on the same host with the longer common path prefix, the earlier on a tie; equal
    URLs are ordered by page_id. Copies of the same article, such as duplicate rows, are skipped as partners. A page
    without a partner, such as one with a null url, is extracted using only its markup. Null or empty html produces
    empty text, and empty input returns no rows. Memory and time are linear in page size, except that shared lines
    that appear in a different order cost one step per 64 pairs.
    """
    spark = pages.sparkSession
    id_type = pages.schema["page_id"].dataType.simpleString()
    keyed = pages.select(
        "page_id", "url", _page_sort_key().alias("address"), col("html").cast("binary")
    )
    partitioned_keys = keyed.select("address").repartitionByRange(
        shuffle_partitions(spark), "address"
    )
    # Only two sort keys per shuffle partition are collected to the driver.
    key_ranges = (
        partitioned_keys.groupBy(spark_partition_id())
        .agg(F.min("address"), F.max("address"))
        .collect()
    )
    borders = sorted(
        (bytes(min_key), bytes(max_key)) for _, min_key, max_key in key_ranges
    )

    shuffle_schema = f"page_id {id_type}, url string, address binary, lines binary, url_range int, is_visitor boolean"
    partitioned = map_text_batches(
        keyed, partial(_serialize_pages, borders), shuffle_schema
    ).repartitionById(len(borders) or 1, "url_range")
    schema = StructType.fromDDL(f"page_id {id_type}, {_RESULT_SCHEMA}")
    return map_text_batches(
        partitioned.sortWithinPartitions("address", "lines"),
        partial(_extract_partition, to_arrow_schema(schema)),
        schema,
    )


def select_main_lines(
    lines: Sequence[Line], shared_indices: set[int] | None
) -> list[int]:
    """Return the indices of the article's lines, given those shared with the partner (None if there is no partner)."""
    link_indices = (
        index
        for index, line in enumerate(lines)
        if 2 * line.prose < len(line.text) and not line.heading
    )
    suspected_boilerplate = {*link_indices, *(shared_indices or ())}
    # The body is the container with the most prose of its own.
    weights, extents = Counter(), {}
    for index, line in enumerate(lines):
        if line.zone == ARTICLE or (
            line.zone != CHROME and index not in suspected_boilerplate
        ):
            line_weight = (
                _SUSPECTED_BOILERPLATE_WEIGHT
                if line.heading or index in suspected_boilerplate
                else 1
            )
            weights[line.box] += line.prose * _ZONE_WEIGHTS[line.zone] * line_weight
            extents.setdefault(line.box, [index, index])[1] = index
    if not weights:
        return []
    first, last = extents[max(weights, key=weights.get)]
    body = lines[first]

    def is_in_body(index: int, line: Line) -> bool:
        if line.zone == ARTICLE:
            return line.slot == body.slot or line.heading == 1
        return line.box == body.box and first <= index <= last

    candidates = [
        index
        for index, line in enumerate(lines)
        if index not in suspected_boilerplate or is_in_body(index, line)
    ]
    candidates = [index for index in candidates if lines[index].zone >= body.zone]
    headings = [
        index for index in candidates if index <= first and lines[index].heading
    ]
    if shared_indices and not headings and body.zone == PAGE:
        return candidates
    headline = max(
        headings, key=lambda index: (lines[index].heading == 1, index), default=first
    )
    body_indices = [index for index in candidates if lines[index].slot == body.slot]
    article_range = _expand_to_container(
        lines, min(headline, body_indices[0]), body_indices[-1]
    )
    return [index for index in candidates if index in article_range]


def _expand_to_container(lines: Sequence[Line], first: int, last: int) -> range:
    """Return the line range of the innermost container enclosing lines ``first`` through ``last``."""
    depth = min(
        [
            lines[first].depth,
            *(line.joint_depth for line in lines[first + 1 : last + 1]),
        ]
    )
    while first > 0 and lines[first].joint_depth >= depth:
        first -= 1
    while last + 1 < len(lines) and lines[last + 1].joint_depth >= depth:
        last += 1
    return range(first, last + 1)


def _page_sort_key() -> Column:
    """Build a binary key from host, path and id that sorts identically in Spark and Python."""
    host, path = (
        regexp_extract(text_or_empty("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    return concat_ws("\0", lower(host), path, col("page_id").cast("string")).cast(
        "binary"
    )


def _serialize_pages(
    borders: list[tuple[bytes, bytes]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each page's html with its compressed lines, and emit one row per target partition."""
    compress = zstandard.ZstdCompressor(level=1).compress
    lower_bounds = [min_key for min_key, _ in borders[1:]]
    for batch in batches:
        records = []
        for row_index, (sort_key, html) in enumerate(
            zip(batch["address"].to_pylist(), batch["html"].to_pylist())
        ):
            lines = compress(
                json.dumps(
                    extract_lines((html or b"").decode(errors="replace")),
                    ensure_ascii=False,
                ).encode()
            )
            partition_id = bisect_right(lower_bounds, sort_key)
            replica_ids = (
                partition_id + offset
                for offset, boundary in zip((-1, 1), borders[partition_id])
                if sort_key == boundary
            )
            records += (
                (row_index, lines, target, target != partition_id)
                for target in (partition_id, *replica_ids)
                if 0 <= target < len(borders)
            )
        if records:
            row_indices, lines, partition_ids, is_replica = map(pa.array, zip(*records))
            pages = (
                batch.drop_columns(["html"])
                .take(row_indices)
                .append_column("lines", lines)
            )
            yield pages.append_column(
                "url_range", partition_ids.cast(pa.int32())
            ).append_column("is_visitor", is_replica)


def _deserialize_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[_Page]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for *fields, lines in zip(*(batch[name].to_pylist() for name in _Page._fields)):
            yield _Page(*fields, list(map(Line._make, json.loads(decompress(lines)))))


def _extract_partition(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, estimated_bytes = [], 0
    for (prev_page, page), (_, next_page) in pairwise(
        pairwise(chain([None], _deserialize_pages(batches), [None]))
    ):
        if not page.is_visitor:
            partner_url, shared_indices = _find_template_lines(
                page, (prev_page, next_page)
            )
            main_indices = select_main_lines(page.lines, shared_indices)
            text = "\n".join(page.lines[index].text for index in main_indices)
            n_template_lines = (
                len(shared_indices.difference(main_indices)) if shared_indices else 0
            )
            rows.append(
                (
                    page.page_id,
                    page.url,
                    text,
                    len(text),
                    partner_url,
                    len(page.lines),
                    n_template_lines,
                )
            )
            estimated_bytes += len(text) + _ROW_BYTES
        if rows and (next_page is None or estimated_bytes >= BATCH_BYTES):
            yield pa.record_batch(list(map(list, zip(*rows))), schema)
            rows, estimated_bytes = [], 0


def _find_template_lines(
    page: _Page, adjacent_pages: Iterable[_Page | None]
) -> tuple[str | None, set[int] | None]:
    """Return the partner's URL and the indices of the lines shared with it, or ``(None, None)`` without a partner."""
    neighbours = [
        other
        for other in adjacent_pages
        if other and page.host and other.host == page.host
    ]
    for other in sorted(
        neighbours, key=lambda other: -len(commonprefix([page.address, other.address]))
    ):
        shared_indices = longest_common_subsequence(
            [line.text for line in page.lines], [line.text for line in other.lines]
        )
        shared_texts = {page.lines[index].text for index in shared_indices}
        if not (
            _is_near_duplicate(page.lines, shared_texts)
            and _is_near_duplicate(other.lines, shared_texts)
        ):
            return other.url, set(shared_indices)
    return None, None


def _is_near_duplicate(lines: Sequence[Line], shared_texts: set[str]) -> bool:
    """Return whether ``shared_texts`` covers enough of a page's prose to make it a near-duplicate."""
    content = [line for line in lines if line.zone != CHROME]
    headings = {line.text for line in content if line.heading}
    threshold = (
        _COPY_SHARE_WITH_HEADINGS
        if headings and headings <= shared_texts
        else _COPY_SHARE
    )
    return sum(
        line.prose for line in content if line.text in shared_texts
    ) >= threshold * sum(line.prose for line in content)
