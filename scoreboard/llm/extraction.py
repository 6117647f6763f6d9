"""Extract the main text of web pages by labeling their blocks with a minimum cut.

A classifier gives each block its log-odds of being content. Positive log-odds become the block's
capacity from the source, and negative ones its capacity to the sink. Smoothness edges connect
adjacent and sibling blocks, so a short line among paragraphs is kept and an isolated sentence among
links is dropped. Solving for the maximum flow separates content from boilerplate.

The classifier uses a block's text features and its surrounding markup. Text feature weights are
fitted on blocks that the markup labels clearly, so they generalize to pages without such markup.
Each page is an independent graph, so extraction needs no shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.llm.batches import Columns, map_slices
from scoreboard.llm.html_blocks import (
    ARTICLE,
    BOILERPLATE,
    HEADING_TAGS,
    MAIN,
    UNMARKED,
    Page,
)
from scoreboard.llm.logistic import fit_logistic
from scoreboard.llm.min_cut import solve_min_cut

# Block text features and their prior weights.
PRIOR_WEIGHTS = {
    "constant": -3.0,
    "log_length": 0.7,
    "link_share": -4.0,
    "ends_sentence": 0.7,
    "is_paragraph": 0.7,
    "is_heading": 1.0,
    "sibling_share": 2.5,
    "outside_story": -3.0,
    "sounds_like_notice": -4.0,
}
_PRIOR = np.array(list(PRIOR_WEIGHTS.values()))
_MAX_TEXT_LOG_ODDS = 4.0
_MARKUP_LOG_ODDS = 6.0
# Penalties, in log-odds, for assigning different labels to adjacent blocks and to sibling blocks.
_ADJACENT_COST = 0.3
_SIBLING_COST = 1.0
_CAPACITY_SCALE = 100
_BLOCKS_PER_SAMPLED_PAGE = 64
# Common phrases in consent banners, legal notices and calls to action.
_NOTICE_PATTERN = re.compile(
    "©|advertisement|all rights reserved|newsletter|privacy policy|sign in|sign up|sponsored"
    "|subscribe|terms of (service|use)|uses? cookies"
)
_MAX_NOTICE_LENGTH = 300
# Elements that structure text rather than define a region of the page.
_TEXT_STRUCTURE_TAGS = {
    *"blockquote dd dl dt figcaption figure li ol p pre table tbody thead tr ul".split()
}


def fit_block_weights(pages_df: DataFrame, sample_size: int = 1_000) -> np.ndarray:
    """Fit text feature weights on the markup-labeled blocks of about `sample_size` pages."""

    def generate_examples(batch: pa.RecordBatch) -> Iterator[Columns]:
        for html in batch["html"].to_pylist():
            page = Page(html.decode(errors="replace"))
            labels = _label_blocks_from_markup(page)
            labeled_idx = np.flatnonzero(labels)
            labeled_idx = labeled_idx[
                :: len(labeled_idx) // _BLOCKS_PER_SAMPLED_PAGE + 1
            ]
            yield {
                "features": list(_extract_features(page)[labeled_idx]),
                "is_content": labels[labeled_idx] > 0,
            }

    html = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html")
    hashed_df = pages_df.select(html, F.xxhash64("page_id", "url").alias("draw"))
    is_sampled = F.pmod("draw", F.lit(max(pages_df.count(), 1))) < sample_size
    sample_df = (
        hashed_df.filter(is_sampled).groupBy("draw").agg(F.min("html").alias("html"))
    )
    schema = "features array<double>, is_content boolean"
    examples_df = map_slices(sample_df, generate_examples, schema, sized_by="html")
    rows = sorted(zip(*examples_df.toArrow().to_pydict().values()))
    features = np.array([row[0] for row in rows]).reshape(-1, len(_PRIOR))
    # Labeled pages differ from unlabeled ones, so scale the prior's strength with the example count.
    return fit_logistic(
        features, np.array([row[1] for row in rows]), _PRIOR, 1 + len(rows) / 20
    )


def extract_main_text(
    pages_df: DataFrame, weights: np.ndarray | None = None
) -> DataFrame:
    """Return each page's `page_id`, `url`, and the main `text` extracted from its full `html`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Null pages and pages without content yield an empty string; blocks with even
    odds are dropped. Malformed or truncated HTML is parsed on a best-effort basis. Duplicate rows
    are preserved, other columns are ignored, and empty input produces empty output.
    """
    weights = fit_block_weights(pages_df) if weights is None else weights

    def extract_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        decoded_pages = (
            (html or b"").decode(errors="replace") for html in batch["html"].to_pylist()
        )
        texts = [extract_page_text(html, weights) for html in decoded_pages]
        yield {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    input_df = pages_df.selectExpr(
        "bigint(page_id) page_id", "string(url) url", "binary(html) html"
    )
    return map_slices(
        input_df,
        extract_batch,
        "page_id long, url string, text string",
        sized_by="html",
    )


def extract_page_text(html: str, weights: np.ndarray = _PRIOR) -> str:
    """Return the text of the blocks on the content side of the page's minimum cut."""
    page = Page(html)
    labels = _label_blocks_from_markup(page)
    # Discount content labels by link density so that a bare link's label depends on its neighbors.
    confidence = np.where(
        labels > 0, [1 - 0.6 * block.link_share for block in page.blocks], 1.25
    )
    text_log_odds = np.clip(
        _extract_features(page) @ weights, -_MAX_TEXT_LOG_ODDS, _MAX_TEXT_LOG_ODDS
    )
    scores = np.rint(
        _CAPACITY_SCALE * (text_log_odds + _MARKUP_LOG_ODDS * confidence * labels)
    ).astype(int)
    is_content = solve_min_cut(scores.tolist(), _build_smoothness_edges(page))
    return "\n\n".join(
        block.text for block, keep in zip(page.blocks, is_content) if keep
    )


def _label_blocks_from_markup(page: Page) -> np.ndarray:
    """Label each block from its markup: 1 for content, -1 for boilerplate, 0 for unknown.

    The strongest markup label covering a headline or over a third of the text excludes weaker ones.
    """
    elements = [page.elements[block.box] for block in page.blocks]
    markup_labels = np.array([element.claim for element in elements], int)
    lengths = np.array([len(block.text) for block in page.blocks]) * (
        markup_labels != BOILERPLATE
    )
    is_headline = np.array([element.tag == "h1" for element in elements], bool)
    for min_label in (ARTICLE, MAIN):
        in_region = markup_labels >= min_label
        if is_headline[in_region].any() or 3 * lengths[in_region].sum() > lengths.sum():
            return np.where(
                in_region | (is_headline & (markup_labels > UNMARKED)), 1, -1
            )
    return -(markup_labels == BOILERPLATE).astype(int)


def _extract_features(page: Page) -> np.ndarray:
    """Build a feature matrix with one row per block and columns in `PRIOR_WEIGHTS` order."""
    containers = _find_block_containers(page)
    non_link_chars = Counter()
    for container, block in zip(containers, page.blocks):
        non_link_chars[container] += len(block.text) * (1 - block.link_share)
    max_non_link_chars = max(non_link_chars.values(), default=0) or 1
    in_article = _mark_article_elements(
        page, containers, max(non_link_chars, key=non_link_chars.get, default=0)
    )
    rows = [
        (
            1.0,
            math.log1p(len(block.text) / 6),
            block.link_share,
            block.text.rstrip("\"')»”").endswith((".", "!", "?", "…", "。")),
            page.elements[block.box].tag in ("p", "pre", "blockquote"),
            page.elements[block.box].tag in HEADING_TAGS,
            non_link_chars[container] / max_non_link_chars,
            not in_article[block.box],
            len(block.text) <= _MAX_NOTICE_LENGTH
            and bool(_NOTICE_PATTERN.search(block.text.lower())),
        )
        for container, block in zip(containers, page.blocks)
    ]
    return np.array(rows, float).reshape(-1, len(PRIOR_WEIGHTS))


def _mark_article_elements(
    page: Page, containers: list[int], main_container: int
) -> list[bool]:
    """Flag the subtree rooted at the lowest common ancestor of `main_container` and its headline."""
    first_block_idx = containers.index(main_container) if containers else 0
    element_indices = [block.box for block in page.blocks[: first_block_idx + 1]]
    root = main_container
    other = next(
        (idx for idx in reversed(element_indices) if page.elements[idx].tag == "h1"),
        root,
    )
    while root != other:
        root, other = min(root, other), page.elements[max(root, other)].parent
    in_article = [root == 0]
    for idx, element in enumerate(page.elements[1:], 1):
        in_article.append(idx == root or in_article[element.parent])
    return in_article


def _find_block_containers(page: Page) -> list[int]:
    """Return each block's container: its nearest ancestor above paragraphs, lists and tables."""
    containers = [0]
    for idx, element in enumerate(page.elements[1:], 1):
        is_text = (
            element.tag in HEADING_TAGS
            or element.tag in _TEXT_STRUCTURE_TAGS
            or element.box != idx
        )
        containers.append(containers[element.parent] if is_text else idx)
    block_containers = [containers[block.box] for block in page.blocks]
    # Treat a single-block container as a paragraph and use its parent's container instead.
    block_counts = Counter(block_containers)
    return [
        containers[page.elements[c].parent] if block_counts[c] == 1 else c
        for c in block_containers
    ]


def _build_smoothness_edges(page: Page) -> Iterator[tuple[int, int, int]]:
    last_block_by_container: dict[int, int] = {}
    for block_idx, container in enumerate(_find_block_containers(page)):
        if block_idx:
            yield block_idx - 1, block_idx, round(_CAPACITY_SCALE * _ADJACENT_COST)
        if container in last_block_by_container:
            yield last_block_by_container[container], block_idx, round(
                _CAPACITY_SCALE * _SIBLING_COST
            )
        last_block_by_container[container] = block_idx
