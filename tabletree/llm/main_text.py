"""Extract the main text of web pages, using suffix arrays to detect boilerplate shared by a host's pages.

The words of a host's pages are concatenated, and a suffix array finds the long substrings that occur on several
distinct pages. Blocks covered by these passages form the host's template and are removed; unique text is kept.

Repetition alone gives both false negatives and false positives: ads and comments vary between pages, and articles
quote each other. Markup is therefore used as well. Blocks marked up as boilerplate are always removed, while inside a
marked-up article a passage is removed only if it occurs on most of the host's pages.

Pages are partitioned into groups of bounded size. Small hosts share a group, and a large host is split across many.
Each of those reports the passages that reach half the template's frequency threshold locally, which cannot miss a
passage that reaches the full threshold across the host. These few candidates are then counted in every group, so the
result does not depend on how a host is partitioned. All passes reuse a single shuffle of the parsed pages.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    lower,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)

from tabletree.llm.arrays import (
    combine_hashes,
    window_coverage_mask,
    from_binary,
    sizes_to_offsets,
    offsets_to_row_indices,
    row_sums,
    to_lists,
    to_contiguous_array,
)
from tabletree.llm.html_blocks import Zone, extract_text_blocks
from tabletree.llm.parcels import lookup_values
from tabletree.llm.suffix_array import find_repeated_substrings
from tabletree.llm.texts import Words, sliced_udf, sanitize_text
from tabletree.operators.joins import lookup_join
from tabletree.sources.tables import materialize, ensure_min_partitions

GROUP_BYTES = 4 * 2**20

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_PAGE_BYTES = 256
_PASSAGE_SCHEMA = "host long, parts long, host_pages long, passage long, n_pages long"
_RESULT_SCHEMA = "page_id long, url string, text string, n_template_words long"


@dataclass(frozen=True)
class Template:
    """Thresholds for template detection.

    A passage of `words` words must occur on a minimum number (`pages`) and fraction (`share`) of a host's pages.
    """

    words: int = 8
    pages: int = 2
    share: float = 0.2
    pages_in_article: int = 8
    share_in_article: float = 0.7


def extract_main_text(pages: DataFrame, template: Template = Template()) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and `n_template_words` for each row of `page_id`, `url` and `html`.

    `text` contains the retained blocks in document order, one per line. `n_template_words` counts the page's words
    covered by template passages, including those in blocks marked up as boilerplate.

    Null HTML produces empty text. A page without a host is not compared with other pages. Duplicate rows each get their
    own result. A page that would lose all its text is treated as a duplicate and keeps its least repeated blocks. Pages
    are never split or truncated.
    """
    hostname = nullif(
        regexp_extract(lower(sanitize_text("url")), _HOST_PATTERN, 1), lit("")
    )
    rows = pages.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        sanitize_text("html").alias("html"),
        xxhash64(hostname).alias("host"),
        hostname.isNotNull().alias("has_host"),
    )
    relative_size = (octet_length("html") + _PAGE_BYTES) / GROUP_BYTES
    host_stats = materialize(
        rows.groupBy("host").agg(
            F.sum(relative_size).alias("size"), count("*").alias("host_pages")
        )
    )
    n_groups = int(host_stats.agg(F.sum("size")).first()[0] or 0) + 1
    large_hosts = host_stats.where("size > 1").selectExpr(
        "host", "least(ceil(size), host_pages) AS parts", "host_pages"
    )

    joined_df = ensure_min_partitions(lookup_join(rows, large_hosts, ["host"])).fillna(
        {"parts": 1, "host_pages": 0}
    )
    parsed_df = joined_df.withColumn(
        "parsed", sliced_udf(_parse_pages, "text string, zones binary")("html")
    )
    grouped = _assign_groups(
        parsed_df.withColumn("part", pmod(xxhash64("page_id", "url"), "parts")),
        n_groups,
    )
    grouped = (
        grouped.select("*", "parsed.*").drop("html", "parsed", "part").groupBy("group")
    )

    local_counts = grouped.applyInArrow(
        lambda group: _find_frequent_passages(template, group), _PASSAGE_SCHEMA
    )
    candidates = _assign_groups(
        _common(local_counts, template, unreported_share=template.share / 2), n_groups
    )
    counts = grouped.cogroup(candidates.groupBy("group")).applyInArrow(
        partial(_count_pages, template), _PASSAGE_SCHEMA
    )
    template_passages = _assign_groups(_common(counts, template), n_groups)
    return grouped.cogroup(template_passages.groupBy("group")).applyInArrow(
        partial(_remove_boilerplate, template), _RESULT_SCHEMA
    )


def _common(
    counts: DataFrame, template: Template, unreported_share: float = 0.0
) -> DataFrame:
    """Return the passages that could meet the template thresholds, replicated to each `part` of their host.

    `counts` may undercount a passage by less than `unreported_share` of the host's pages.
    """
    totals = counts.groupBy("host", "parts", "host_pages", "passage").agg(
        F.sum("n_pages").alias("n_pages")
    )
    max_undercount = f"greatest(ceil({unreported_share}D * host_pages) - 1, 0)"
    frequent_df = totals.where(
        f"n_pages + {max_undercount} >= greatest({template.pages}, {template.share}D * host_pages)"
    )
    return frequent_df.selectExpr("*", "explode(sequence(0L, parts - 1)) AS part")


def _assign_groups(rows: DataFrame, n_groups: int) -> DataFrame:
    return rows.withColumn(
        "group", expr(f"(pmod(host, {n_groups}) + part) % {n_groups}")
    )


def _parse_pages(pages: pa.Array) -> pa.StructArray:
    parsed = [extract_text_blocks(page) for page in pages.to_pylist()]
    texts = pa.array(
        ["\n".join(text for text, _ in blocks) for blocks in parsed], pa.string()
    )
    zones = pa.array(
        [
            bytes(zone for _, zone in blocks) or bytes([Zone.HIDDEN])
            for blocks in parsed
        ],
        pa.binary(),
    )
    return pa.StructArray.from_arrays([texts, zones], ["text", "zones"])


def _hash_passages(words: Words, group: pa.Table, length: int) -> np.ndarray:
    """Hash the passage starting at each word. Hashes are host-specific and consistent across groups."""
    hosts = np.repeat(group["host"].to_numpy().view(np.uint64), words.counts)
    return combine_hashes(words.window_hashes(length), hosts).view(np.int64)


def _find_frequent_passages(template: Template, group: pa.Table) -> pa.Table:
    """Return the passages that are frequent among each host's pages in this group, with their page counts."""
    group = group.filter(group["has_host"])
    words = Words.of(to_contiguous_array(group["text"]))
    host_codes, _ = pd.factorize(group["host"].to_numpy())
    # Use separate token ids per host and a unique separator per page, so matches cannot cross hosts or page boundaries.
    tokens = np.repeat(host_codes, words.counts) * len(words.vocabulary) + words.codes
    token_stream = np.insert(tokens, words.offsets[1:], -1 - np.arange(len(group)))
    local_host_pages = np.bincount(host_codes)[host_codes]
    is_split = group["parts"].to_numpy() > 1
    min_pages = np.where(
        is_split,
        template.share / 2 * local_host_pages,
        np.maximum(template.share * local_host_pages, template.pages),
    )
    starts, offsets = find_repeated_substrings(
        token_stream, template.words, min_pages.min(initial=np.inf)
    )

    pages = (
        np.searchsorted(words.offsets + np.arange(len(group) + 1), starts, "right") - 1
    )
    n_pages = row_sums(
        ~pd.Index(
            offsets_to_row_indices(offsets).astype(np.int64) << 32 | pages
        ).duplicated(),
        offsets,
    )
    word_indices = (starts - pages)[offsets[:-1]]
    page_indices = pages[offsets[:-1]]
    is_frequent = (n_pages >= min_pages[page_indices]) & (
        word_indices + template.words <= words.offsets[page_indices + 1]
    )
    word_indices = word_indices[is_frequent]
    page_indices = page_indices[is_frequent]
    return pa.table(
        {
            "host": group["host"].take(page_indices),
            "parts": group["parts"].take(page_indices),
            "host_pages": np.maximum(group["host_pages"].to_numpy(), local_host_pages)[
                page_indices
            ],
            "passage": _hash_passages(words, group, template.words)[word_indices],
            "n_pages": n_pages[is_frequent],
        }
    )


def _count_pages(template: Template, group: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return each candidate passage with the exact number of pages in this group that contain it."""
    words = Words.of(to_contiguous_array(group["text"]))
    codes, passage_hashes = pd.factorize(candidates["passage"].to_numpy())
    match_indices = pd.Index(passage_hashes).get_indexer(
        _hash_passages(words, group, template.words)
    )
    starts = np.flatnonzero(
        (match_indices >= 0) & (words.remaining() >= template.words)
    )
    passage_page_pairs = pd.unique(
        match_indices[starts] << 32 | offsets_to_row_indices(words.offsets)[starts]
    )
    n_pages = pa.array(
        np.bincount(passage_page_pairs >> 32, minlength=len(passage_hashes))[codes]
    )
    return candidates.select(["host", "parts", "host_pages", "passage"]).append_column(
        "n_pages", n_pages
    )


def _remove_boilerplate(
    template: Template, group: pa.Table, verdicts: pa.Table
) -> pa.Table:
    lines = pc.split_pattern(to_contiguous_array(group["text"]), "\n").flatten()
    zones, block_offsets = from_binary(group["zones"], np.uint8)
    block_words = Words.of(lines)
    page_words = Words(
        block_words.vocabulary, block_words.codes, block_words.offsets[block_offsets]
    )
    block_to_page = offsets_to_row_indices(block_offsets)

    passage_hashes, first_indices = np.unique(
        verdicts["passage"].to_numpy(), return_index=True
    )
    n_pages, host_pages = (
        verdicts[name].to_numpy()[first_indices] for name in ("n_pages", "host_pages")
    )
    is_site_wide = (n_pages >= template.pages_in_article) & (
        n_pages >= template.share_in_article * host_pages
    )
    # Level 1 marks a template passage; level 2 marks a site-wide one, which is removed even inside an article.
    levels = lookup_values(
        _hash_passages(page_words, group, template.words),
        passage_hashes,
        1 + is_site_wide.astype(np.int8),
    )
    levels[page_words.remaining() < template.words] = 0
    coverage = [
        window_coverage_mask(
            np.flatnonzero(levels >= level), template.words, len(levels)
        )
        for level in (1, 2)
    ]
    block_levels = sum(
        4 * row_sums(mask, block_words.offsets) >= 3 * block_words.counts
        for mask in coverage
    )

    def any_on_page(block_mask: np.ndarray) -> np.ndarray:
        return (row_sums(block_mask, block_offsets) > 0)[block_to_page]

    preferred_zones = [Zone.ARTICLE, Zone.MAIN]
    content_zone = np.select(
        [any_on_page(zones == zone) for zone in preferred_zones],
        preferred_zones,
        Zone.UNMARKED,
    )
    is_eligible = zones == content_zone
    keep_mask = is_eligible & (
        block_levels < np.where(content_zone == Zone.UNMARKED, 1, 2)
    )
    for level in (1, 2):
        keep_mask |= is_eligible & (block_levels == level) & ~any_on_page(keep_mask)

    texts = pc.binary_join(
        to_lists(
            lines.filter(keep_mask),
            sizes_to_offsets(row_sums(keep_mask, block_offsets)),
        ),
        "\n",
    )
    columns = {
        "text": texts,
        "n_template_words": row_sums(coverage[0], page_words.offsets),
    }
    return pa.table({"page_id": group["page_id"], "url": group["url"], **columns})
