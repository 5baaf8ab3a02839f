"""Extract the main text of web pages by removing boilerplate repeated across each host.

The tags and words of a host's pages are concatenated, and a suffix array finds long substrings
shared by distinct pages. Blocks covered by those substrings are removed as site template, and
unique text is kept.

Repetition alone is not enough: articles quote each other, while a reader's comment is unique, as is
the menu of a single-page host. Markup that identifies an article or its surrounding boilerplate is
therefore used as a second signal.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import compress, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from gaugemill.llm.arrays import chunk_by_weight, find_run_starts, mix64
from gaugemill.llm.frames import sanitize_text, materialize
from gaugemill.llm.html_blocks import FURNITURE, UNMARKED, Block, parse_blocks
from gaugemill.llm.run_counts import (
    NUM_BUCKETS,
    HOST_PROFILE_TOTALS_SCHEMA,
    HOST_PROFILE_SCHEMA,
    PACKS_SCHEMA,
    TOTALS_SCHEMA,
    assign_buckets,
    flatten_column,
    hash_shingles,
    in_buckets,
    outline_totals,
    pack_host_profile,
    packed_runs,
    run_totals,
    lookup_totals,
)
from gaugemill.llm.suffix_array import max_covering_counts, count_sharing_pages
from gaugemill.llm.texts import TextBlock, iter_text_blocks
from gaugemill.operators.partitions import broadcast_if_small
from gaugemill.session import get_shuffle_partition_count

_HOST_PATTERN = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Shingle hashes take more space than the HTML, so count them in passes to limit disk usage.
_WAVES = 2
_ROUTE_BYTES = 4 << 20
# Each page row carries its host's list of heavy buckets. Above this limit, count all its shingles.
_MAX_LISTED_BUCKETS = NUM_BUCKETS // 8


@dataclass(frozen=True)
class TemplateRule:
    """Criteria for classifying a block as part of its site's template."""

    min_tokens: int = 8
    """Minimum length of a repeated sequence, in tokens (tags and words)."""
    covered_share: float = 0.75
    """Minimum fraction of a block's words that repeats must cover."""
    site_share: float = 0.8
    """Minimum fraction of a host's pages that must contain a repeat for it to be site-wide."""
    article_pages: int = 8
    """Inside a marked-up article, only site-wide repeats on at least this many pages are removed."""
    heed_markup: bool = True
    """Whether to use tags and classes that identify an article or its surrounding boilerplate."""


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule(), batch_bytes: int = 2 << 20
) -> DataFrame:
    """Extract each row's main ``text`` and ``n_chars`` from ``html``, keeping ``page_id`` and ``url``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. A block covered by repeats is removed if they are site-wide, or if most of the
    host's text in the same layout slot is also covered.

    A host with more than ``batch_bytes`` of HTML is hash-partitioned into batches of about that
    size, each with its own suffix array. Page, shingle and slot counts are aggregated across all of
    its batches, so the result does not depend on ``batch_bytes``.

    Null or empty HTML yields empty text, and pages are never truncated. Pages whose URL has no host
    are grouped as one host. Duplicate pages count once, so they do not mark each other as template,
    and duplicate rows each get a result. Other columns are ignored. Empty input gives empty output.
    """
    host_hash = F.xxhash64(
        F.lower(F.regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1))
    )
    rows = pages.select(
        "page_id", "url", host_hash.alias("host"), sanitize_text("html").alias("html")
    )
    sizes = materialize(
        rows.groupBy("host").agg(F.sum(F.octet_length("html") + 1).alias("size"))
    )
    total_bytes, max_host_bytes = (
        size or 0 for size in sizes.agg(F.sum("size"), F.max("size")).first()
    )
    num_partitions = max(
        get_shuffle_partition_count(pages.sparkSession), total_bytes // batch_bytes
    )
    large_hosts = _profile_large_hosts(
        rows, sizes.filter(F.col("size") > batch_bytes), rule, batch_bytes
    )
    num_batches = F.coalesce(F.ceil(F.col("size") / batch_bytes), F.lit(1))
    batch_id = F.xxhash64(
        "host", F.pmod(F.xxhash64("page_id", "url", "html"), num_batches)
    )
    schema = StructType(rows.schema.fields[:2]).add("text", "string")

    def assign_batches(how: str, *profile_cols: str) -> DataFrame:
        hosts = broadcast_if_small(large_hosts.select("host", "size", *profile_cols))
        return rows.join(hosts, "host", how).withColumn("batch", batch_id)

    def apply_per_batch(
        df: DataFrame, known: DataFrame, func: Callable, output_schema: StructType | str
    ) -> DataFrame:
        left, right = (
            side.repartition(num_partitions, "batch").groupBy("batch")
            for side in (df, known)
        )
        return left.cogroup(right).applyInArrow(
            lambda table, stats: func(table, stats, rule), output_schema
        )

    host_stats = pages.sparkSession.createDataFrame(
        [], f"{TOTALS_SCHEMA}, slots array<long>"
    ).limit(0)
    if max_host_bytes > batch_bytes:
        candidate_ratio = (
            large_hosts.agg(F.try_divide(F.sum("due"), F.sum("runs"))).first()[0] or 0
        )
        num_passes = max(1, ceil(candidate_ratio * _WAVES))
        routes = max(
            get_shuffle_partition_count(pages.sparkSession),
            int(candidate_ratio * total_bytes) // (num_passes * _ROUTE_BYTES),
        )
        large_host_pages = assign_batches("inner", "least", "buckets")
        shingle_counts = _count_shared_shingles(
            large_host_pages, rule, batch_bytes, routes, num_passes
        )
        host_stats = host_stats.unionByName(shingle_counts, allowMissingColumns=True)
    batched = assign_batches("left", "pages", "unmarked")
    if not large_hosts.filter("unmarked").isEmpty():
        margins = apply_per_batch(
            batched.filter("unmarked"),
            host_stats,
            _compute_slot_margins,
            "batch long, slot long, margin long",
        )
        host_stats = host_stats.unionByName(
            _find_template_slots(materialize(margins)), allowMissingColumns=True
        )
    texts = apply_per_batch(batched, host_stats, _extract_batch, schema)
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _profile_large_hosts(
    rows: DataFrame, sizes: DataFrame, rule: TemplateRule, batch_bytes: int
) -> DataFrame:
    """Add page and shingle statistics to each host in ``sizes``.

    - ``pages``: the number of distinct pages.
    - ``unmarked``: whether any page's main text is not identified by markup.
    - ``least``: the minimum page count at which a shingle can affect the result. If markup
      identifies every main text, the shingle must be site-wide.
    - ``buckets``: the hash buckets that may hold such shingles, or null if too many to list.
    - ``due`` and ``runs``: the number of candidate shingles and of all shingles, respectively.
    """

    def profile_host(host_rows: pa.RecordBatch) -> pa.RecordBatch:
        content_hashes = []
        zones = set()
        counts = np.zeros(NUM_BUCKETS, np.int64)
        for _, pages, shingles, _ in _parse_pages(host_rows, rule, batch_bytes):
            content_hashes += map(_hash_content, pages)
            zones |= {
                max((block.zone for block in page), default=FURNITURE) for page in pages
            }
            counts += np.bincount(assign_buckets(shingles), minlength=NUM_BUCKETS)
        host = host_rows["host"][0].as_py()
        return pack_host_profile(
            host, UNMARKED in zones, np.array(content_hashes, np.int64), counts
        )

    def profile_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("host")
            for start, end in pairwise(
                [*find_run_starts(batch["host"].to_numpy()), len(batch)]
            ):
                yield profile_host(batch[start:end])

    def sum_array(counts: Column) -> Column:
        return F.aggregate(
            counts, F.lit(0).cast("long"), lambda acc, count: acc + count
        )

    counts = F.col("counts")
    min_pages = F.col("least")
    ordered_counts = F.flatten(
        F.sort_array(F.collect_list(F.struct("part", "counts")))["counts"]
    )
    site_threshold = F.greatest(
        rule.site_share * F.col("pages"), F.lit(rule.article_pages)
    )
    heavy_buckets = F.array_compact(
        F.transform(counts, lambda count, i: F.when(count >= min_pages, i))
    )
    candidate_counts = F.filter(
        counts, lambda count: F.isnull("buckets") | (count >= min_pages)
    )
    sizes = broadcast_if_small(sizes)
    return materialize(
        rows.join(sizes, "host")
        .select("host", "html")
        .mapInArrow(profile_partition, HOST_PROFILE_SCHEMA)
        .groupBy("host", "part")
        .applyInArrow(outline_totals, HOST_PROFILE_TOTALS_SCHEMA)
        .groupBy("host")
        .agg(
            F.sum("pages").alias("pages"),
            F.bool_or("unmarked").alias("unmarked"),
            ordered_counts.alias("counts"),
        )
        .withColumn("least", F.when(F.col("unmarked"), 2.0).otherwise(site_threshold))
        .withColumn(
            "buckets",
            F.when(F.size(heavy_buckets) <= _MAX_LISTED_BUCKETS, heavy_buckets),
        )
        .withColumns({"due": sum_array(candidate_counts), "runs": sum_array(counts)})
        .drop("counts")
        .join(sizes, "host")
    )


def _count_shared_shingles(
    rows: DataFrame, rule: TemplateRule, batch_bytes: int, routes: int, num_passes: int
) -> DataFrame:
    """Return the shingles (``runs``) each ``batch`` shares with others, and their page ``totals``.

    Only shingles in their host's ``buckets`` are counted, and only those found on ``least`` or
    more pages are returned.
    """

    def pack_shingles(
        batches: Iterable[pa.RecordBatch], wave: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, pages, shingles, page_ids in _parse_pages(
                batch, rule, batch_bytes
            ):
                metadata = {
                    "content": np.array(
                        [_hash_content(page) for page in pages], np.int64
                    )
                }
                metadata |= {
                    name: chunk[name].to_numpy() for name in ("batch", "least")
                }
                is_candidate = (shingles % num_passes == wave) & in_buckets(
                    shingles, page_ids, chunk["buckets"]
                )
                yield packed_runs(
                    shingles[is_candidate], page_ids[is_candidate], metadata, routes
                )

    def run_pass(wave: int) -> DataFrame:
        packed = rows.mapInArrow(partial(pack_shingles, wave=wave), PACKS_SCHEMA)
        return materialize(
            packed.groupBy("route").applyInArrow(run_totals, TOTALS_SCHEMA)
        )

    rows = rows.select("host", "batch", "html", "least", "buckets")
    return reduce(DataFrame.union, map(run_pass, range(num_passes)))


def _parse_pages(
    rows: pa.RecordBatch, rule: TemplateRule, batch_bytes: int
) -> Iterator[tuple[pa.RecordBatch, list[list[Block]], np.ndarray, np.ndarray]]:
    """Yield chunks of ``rows`` with parsed pages, shingle hashes and each shingle's page index."""
    lengths = pc.binary_length(rows["html"]).to_numpy().astype(np.int64)
    for chunk in (
        rows[row_slice] for row_slice in chunk_by_weight(lengths, batch_bytes)
    ):
        pages = [_parse_page(html, {}, rule) for html in chunk["html"].to_pylist()]
        tokens, page_ids, _ = _build_token_stream(pages)
        starts, shingles = hash_shingles(
            tokens, page_ids, chunk["host"].to_numpy(), rule.min_tokens
        )
        yield chunk, pages, shingles, page_ids[starts]


def _find_template_slots(margins: DataFrame) -> DataFrame:
    """Return, per ``batch``, the ``slots`` in which most words across the host are repeated."""
    totals = margins.groupBy("slot").agg(F.sum("margin").alias("margin"))
    template_slots = materialize(totals.filter(F.col("margin") > 0).select("slot"))
    slots = F.collect_list("slot").alias("slots")
    return materialize(margins.join(template_slots, "slot").groupBy("batch").agg(slots))


class _PageBatch:
    """A parsed batch of one host's pages, with the number of host pages that share each word."""

    def __init__(self, table: pa.Table, known: pa.Table, rule: TemplateRule):
        self._rule, slot_ids = rule, {}
        self.sources = table["html"].combine_chunks().dictionary_encode()
        self.pages = [
            _parse_page(html, slot_ids, rule)
            for html in self.sources.dictionary.to_pylist()
        ]
        blocks = [block for page in self.pages for block in page]
        content_hashes, content_ids = np.unique(
            [_hash_content(page) for page in self.pages], return_inverse=True
        )
        self.site = rule.site_share * (table["pages"][0].as_py() or len(content_hashes))
        self.declared = np.array([block.zone > UNMARKED for block in blocks], bool)

        hosts = table["host"].to_numpy()
        tokens, page_ids, block_ids = _build_token_stream(self.pages)
        page_counts = count_sharing_pages(
            tokens, content_ids[page_ids], rule.min_tokens
        )
        if len(known):
            starts, shingles = hash_shingles(tokens, page_ids, hosts, rule.min_tokens)
            totals = np.ones(len(tokens), np.int64)
            totals[starts] = lookup_totals(shingles, known)
            page_counts = np.maximum(
                page_counts, max_covering_counts(totals, rule.min_tokens)
            )
        self._sharing = page_counts[block_ids >= 0]
        self._block_of = block_ids[block_ids >= 0]
        self._words = np.bincount(self._block_of, minlength=len(blocks))

        # Slot ids depend on parse order, so hash the host and nesting path for a cross-batch key.
        slot_hashes = [int(hosts.view(np.uint64)[0])]
        for parent, token in slot_ids:
            slot_hashes.append(xxh64_intdigest(token.encode(), slot_hashes[parent]))
        self.slot_names = np.array(slot_hashes, np.uint64).view(np.int64)
        self.slot_of = np.array([block.slot for block in blocks], np.int64)

    def on_pages(self, min_pages: float) -> np.ndarray:
        """Return a mask of the blocks covered by repeats found on at least ``min_pages`` pages."""
        covered_words = np.bincount(
            self._block_of, self._sharing >= min_pages, len(self._words)
        )
        return covered_words >= self._rule.covered_share * self._words

    def margins(self) -> np.ndarray:
        """Return each slot's word count in repeated blocks minus its word count in other blocks."""
        signed_counts = np.where(self.on_pages(2), self._words, -self._words)
        return np.bincount(self.slot_of, signed_counts, len(self.slot_names)).astype(
            np.int64
        )


def _compute_slot_margins(
    table: pa.Table, known: pa.Table, rule: TemplateRule
) -> pa.Table:
    batch = _PageBatch(table, known, rule)
    batch_ids = pa.repeat(table["batch"][0], len(batch.slot_names))
    return pa.table(
        {"batch": batch_ids, "slot": batch.slot_names, "margin": batch.margins()}
    )


def _extract_batch(table: pa.Table, known: pa.Table, rule: TemplateRule) -> pa.Table:
    """Extract the main text of one batch of pages, using the host-wide statistics in ``known``."""
    batch = _PageBatch(table, known, rule)
    if table["pages"][0].is_valid:
        is_template_slot = np.isin(batch.slot_names, flatten_column(known, "slots"))
    else:
        is_template_slot = batch.margins() > 0
    is_template = np.where(
        batch.declared,
        batch.on_pages(max(batch.site, rule.article_pages)),
        batch.on_pages(max(batch.site, 2))
        | (batch.on_pages(2) & is_template_slot[batch.slot_of]),
    )
    page_masks = np.split(is_template, np.cumsum([len(page) for page in batch.pages]))
    texts = pa.array(map(_extract_page_text, batch.pages, page_masks), pa.string())
    return table.select(["page_id", "url"]).append_column(
        "text", texts.take(batch.sources.indices)
    )


def _parse_page(
    html: str, slot_ids: dict[tuple[int, str], int], rule: TemplateRule
) -> list[Block]:
    blocks = parse_blocks(html, slot_ids)
    return (
        blocks
        if rule.heed_markup
        else [block._replace(zone=UNMARKED) for block in blocks]
    )


def _hash_content(page: list[Block]) -> int:
    """Return a signed hash of the text in the page's highest-ranked zone, for deduplication."""
    text = "\n".join(block.text for block in compress(page, _in_best_zone(page)))
    return xxh64_intdigest(text.encode()) - (1 << 63)


def _build_token_stream(
    pages: list[list[Block]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, page index and block index (-1 for non-words) of every token."""
    segments = []
    page_ids = []
    block_ids = []
    block_id = 0
    for page_index, page in enumerate(pages):
        for block in page:
            segments += block.markup, block.text
            block_ids += -1, block_id
            block_id += 1
        segments += "</>", "end"
        block_ids += -1, -1
        page_ids += [page_index] * (len(segments) - len(page_ids))

    tokens, counts = [], []
    for _, texts in iter_text_blocks(pa.array(segments, pa.large_string())):
        text_block = TextBlock(texts)
        starts, ends = text_block.runs(
            (text_block.codes != ord(" ")) & (text_block.codes != ord("\n"))
        )
        tokens.append(text_block.hashes(starts, ends))
        counts.append(text_block.counts(starts))
    tokens = np.concatenate(tokens)
    counts = np.concatenate(counts)
    page_ids = np.repeat(page_ids, counts)
    ends = np.flatnonzero(np.diff(page_ids, append=len(pages)))
    tokens[ends] = mix64(ends.astype(np.uint64))
    return tokens, page_ids, np.repeat(block_ids, counts)


def _in_best_zone(page: list[Block]) -> np.ndarray:
    zones = np.array([block.zone for block in page], np.int64)
    return zones >= zones.max(initial=FURNITURE + 1)


def _extract_page_text(page: list[Block], template: np.ndarray) -> str:
    """Join the non-template blocks in the page's highest-ranked zone.

    If nothing but headings would remain, treat the page as a near-duplicate and keep the whole zone.
    """
    is_eligible = _in_best_zone(page)
    content_blocks = list(compress(page, is_eligible & ~template))
    if all(block.tag in _HEADINGS for block in content_blocks):
        content_blocks = compress(page, is_eligible)
    return "\n".join(block.text for block in content_blocks)
