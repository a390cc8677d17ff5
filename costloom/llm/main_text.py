"""Main text extraction from web pages, using a tree-structured graphical model over the DOM.

Each node is classified as boilerplate, content, or a wrapper containing both. Its features define a
unary potential for each state, and a learned pairwise potential links it to its parent. Belief
propagation gives each text block's probability of being content. This takes context into account:
a short line between paragraphs is kept, while a long comment in a comments section is dropped.

Class names contribute a single feature, computed from learned token weights. If they would exclude
all article content on a page, the model learns to rely more on the prose instead.
"""

from collections.abc import Callable
from functools import cache
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, xxhash64

from costloom.llm.arrays import (
    as_bytes,
    to_list_array,
    sizes_to_offsets,
    mark_run_starts,
)
from costloom.llm.dom import (
    BLOCK_TAGS,
    BREAKS,
    NEW_BLOCK,
    NO_BREAK,
    TEXT,
    Node,
    parse_html,
)
from costloom.llm.element_names import NameWeights
from costloom.llm.steps import (
    bounded_sample,
    apply_text_udf,
    restore_input_columns,
    nest_input_columns,
)
from costloom.llm.tree_model import Forest, TreeModel

BOILERPLATE, WRAPPER, CONTENT = range(3)

_TAGS = (TEXT, "body", *BLOCK_TAGS)
_SLOTS, _VALUES_PER_SLOT = 15, 64

# Tags that indicate boilerplate around an article.
_ASIDE_TAGS = ("nav", "aside", "footer", "menu", "dialog")
# Minimum log odds at which an element's names also flag it as boilerplate.
_ASIDE_ODDS = 2.0
_HEADER_NAMES = r"(?i)header|(?:^|[^a-z])(?:head|hdr|top)(?:$|[^a-z])"
_CONTENT_NAMES = r"(?i)article|content|entry|post|story|main|prose"

# Headings that identify their section as boilerplate.
_ASIDE_HEADINGS = (
    r"(?i)^\W*(?:\d+ |reader'?s?'? )?(?:comments?|responses|replies|leave a (?:comment|reply)"
    r"|related(?: articles| posts| stories)?|advertisement|sponsored|share(?: this)?)[\W\d]*$"
)

# Phrases common in notices and teasers.
_NOTICE_PHRASES = (
    r"(?i)©|copyright|rights reserved|cookie|privacy|subscribe|newsletter|sign (?:in|up)|log in"
    r"|advertisement|sponsored|share (?:this|on)|read more|related|comments?\b|reply|powered by"
)


class Extractor(NamedTuple):
    """A main text extractor that combines element name weights with a DOM tree model."""

    names: NameWeights
    tree: TreeModel

    def main_texts(self, html: pa.Array) -> pa.Array:
        """Return each page's text from the nodes with a content probability above 0.5."""
        batch = _PageBatch.by_names(html, self.names)
        marginals = self.tree.infer(batch.forest, batch.features()).marginals
        return batch.joined(marginals[:, CONTENT] > 0.5)

    @classmethod
    def fit(cls, html: pa.Array, main_texts: list[str]) -> Self:
        """Fit the element name weights, then use them to fit the tree model."""
        name_weights = _fit_names(html, main_texts)
        batch = _PageBatch.by_names(html, name_weights)
        shape = (_SLOTS * _VALUES_PER_SLOT, 3)
        tree_model = TreeModel.fit(
            batch.forest, batch.features(), batch.states(main_texts), shape
        )
        return cls(name_weights, tree_model)


def extract_main_text(
    pages: DataFrame, model: Extractor, *, html_col: str = "html"
) -> DataFrame:
    """Add ``text`` (predicted content blocks joined by newlines) and its length, ``n_chars``.

    Character references are decoded, and whitespace and ``<br>`` within a block collapse to one
    space. Pages are parsed in full, even if malformed, without a shuffle. Null pages and pages with
    no content produce an empty string. Duplicate rows are kept, empty input gives empty output, and
    existing columns with the same names are overwritten.
    """
    text = apply_text_udf(model.main_texts, "html", "string")
    extracted_df = nest_input_columns(pages, html=html_col).withColumn("text", text)
    return restore_input_columns(
        extracted_df.withColumn("n_chars", length("text").cast("long")),
        "text",
        "n_chars",
    )


def label_by_markup(
    pages: DataFrame,
    name_weights: NameWeights = NameWeights({}),
    *,
    max_pages: int = 100,
    html_col: str = "html",
) -> DataFrame:
    """Build labelled ``(html, main_text)`` rows from sampled pages with ``<article>`` markup.

    Parts of the article flagged as boilerplate by their tags or ``name_weights`` are excluded.
    """

    def extract_article_text(html: pa.Array) -> pa.Array:
        batch = _PageBatch.by_names(html, name_weights)
        return batch.joined(batch.forest.within(batch.is_article) & ~batch.in_aside)

    sample_df = bounded_sample(
        pages.select(col(html_col).alias("html")), max_pages, "html"
    )
    labelled_df = sample_df.withColumn(
        "main_text", apply_text_udf(extract_article_text, "html", "string")
    )
    return labelled_df.where("main_text != ''")


def fit_names(labelled_df: DataFrame, *, max_pages: int = 1000) -> NameWeights:
    """Fit only the element name weights, using the same sample as ``fit_extractor``."""
    return _fit_names(*_sample(labelled_df, max_pages))


def fit_extractor(labelled_df: DataFrame, *, max_pages: int = 1000) -> Extractor:
    """Fit on at most ``max_pages`` rows of ``html`` and ``main_text`` (one block per line)."""
    return Extractor.fit(*_sample(labelled_df, max_pages))


def _sample(labelled_df: DataFrame, max_pages: int) -> tuple[pa.Array, list[str]]:
    non_null_df = labelled_df.select("html", "main_text").dropna()
    sample = (
        non_null_df.orderBy(xxhash64("html", "main_text")).limit(max_pages).toArrow()
    )
    if not len(sample):
        raise ValueError("there is no labelled page to learn from")
    return sample["html"].combine_chunks(), sample["main_text"].to_pylist()


def _fit_names(html: pa.Array, main_texts: list[str]) -> NameWeights:
    """Fit name weights, skipping elements nested in boilerplate as their names carry no signal."""
    batch = _PageBatch(html, lambda names: 0.0, set_apart=bool)
    is_boilerplate = batch.states(main_texts) == BOILERPLATE
    train_indices = np.flatnonzero(
        ~is_boilerplate[batch.forest.parents] & ~batch.is_text
    )
    return NameWeights.fit(
        batch.names.take(train_indices).to_pylist(), is_boilerplate[train_indices]
    )


class _PageBatch:
    """The DOM nodes of a batch of pages, stored as columnar arrays."""

    @classmethod
    def by_names(cls, html: pa.Array, name_weights: NameWeights) -> Self:
        """Parse pages, creating a node for each inline element whose names suggest boilerplate."""
        get_log_odds = cache(name_weights.odds)
        return cls(html, get_log_odds, lambda names: get_log_odds(names) >= _ASIDE_ODDS)

    def __init__(
        self,
        html: pa.Array,
        get_log_odds: Callable[[str], float],
        set_apart: Callable[[str], bool],
    ) -> None:
        trees = [
            parse_html(page.decode(errors="replace"), set_apart)
            for page in as_bytes(html)
        ]
        self.starts = sizes_to_offsets(np.fromiter(map(len, trees), int))
        self.pages = np.repeat(np.arange(len(trees)), np.diff(self.starts))
        self.roots = self.starts[self.pages]
        nodes = Node(*zip(*chain.from_iterable(trees)))
        self.forest = Forest(
            np.maximum(nodes.parent, 0) + self.roots, np.array(nodes.depth)
        )
        tag_indices = pc.index_in(pa.array(nodes.tag), pa.array(_TAGS))
        self.tags = tag_indices.fill_null(len(_TAGS)).to_numpy()
        self.names = pa.array(nodes.names)
        self.texts = pa.array(nodes.text)
        self.own_chars = pc.utf8_length(self.texts).to_numpy()
        self.link_chars = np.minimum(nodes.link_chars, self.own_chars)

        self.breaks = np.array(nodes.opens_with)
        self.odds = np.fromiter(map(get_log_odds, nodes.names), np.float64)

        self.is_text = self._has_tag(TEXT)
        # A wrapper can contain the whole article even if it is a form or has a sidebar-like name.
        has_title = self.forest.below(self._has_tag("h1")) > 0
        has_prose = self.forest.below(self._has_tag("p")) > 1
        is_wrapper = (has_title & has_prose) | (
            self.forest.below(self._has_tag("main")) > 0
        )
        self.is_main = self._has_tag("main") | _matches_regex(
            self.names, _CONTENT_NAMES
        )
        in_content = self.forest.within(self.is_main | self._has_tag("article"))
        is_banner = self._has_tag("header") & ~in_content
        is_explicit_aside = (
            self._has_tag(*_ASIDE_TAGS) | is_banner | self._opens_with(_ASIDE_HEADINGS)
        )
        is_content_header = in_content & _matches_regex(self.names, _HEADER_NAMES)
        is_likely_aside = (
            self._has_tag("form") | (self.odds >= _ASIDE_ODDS) & ~is_content_header
        )
        self.is_spared = self._last_resorts(
            is_explicit_aside & ~is_wrapper, is_likely_aside & ~is_wrapper
        )
        self.is_aside = (
            (is_explicit_aside | is_likely_aside) & ~is_wrapper & ~self.is_spared
        )
        self.in_aside = self.forest.within(self.is_aside)
        self.is_article = self._has_tag("article") & ~self.in_aside

    def features(self) -> np.ndarray:
        """Return a categorical feature index for each feature slot and node."""
        forest = self.forest
        is_text = self.is_text
        is_aside = self.is_aside
        n_chars = forest.below(self.own_chars)
        link_density_bin = np.digitize(
            forest.below(self.link_chars) / np.maximum(n_chars, 1), [0.01, 0.4, 0.7]
        )
        length_bin = np.digitize(n_chars, [15, 40, 100, 250, 1000])
        prose_chars = (self.own_chars - self.link_chars) * ~self.in_aside
        subtree_prose = forest.below(prose_chars)
        prose_ratio_bin = np.digitize(
            subtree_prose / (subtree_prose[self.roots] + 1), [0.001, 0.1, 0.5, 0.9]
        )

        is_title = self._has_tag("h1") & ~self.in_aside
        article_rel = self._relation(self.is_article)
        main_rel = self._relation(self.is_main & ~self.in_aside)
        densest_rel = self._relation(self._densest(prose_chars))
        title_rel = self._relation(is_title)
        titles_seen = np.cumsum(is_title)
        is_header = self._has_tag("header") | _matches_regex(self.names, _HEADER_NAMES)
        is_notice = _matches_regex(
            pc.if_else(self.own_chars < 200, self.texts, ""), _NOTICE_PHRASES
        )
        ends_sentence = _matches_regex(
            pc.utf8_slice_codeunits(self.texts, -1), "[.!?…。]"
        )
        in_article = article_rel == 1
        log_odds_bin = np.digitize(self.odds, [-1, 1, _ASIDE_ODDS])
        slots = [
            (self.tags, len(_TAGS) + 1),
            (self.tags[forest.parents] * is_text, len(_TAGS) + 1),
            (is_aside, 2, self.in_aside, 2, is_text, 2, article_rel, 4),
            (article_rel, 4, main_rel, 4, is_text, 2),
            (densest_rel, 4, article_rel, 4, is_text, 2),
            (densest_rel, 4, main_rel, 4, is_text, 2, article_rel > 0, 2),
            (
                link_density_bin,
                4,
                is_text,
                2,
                in_article,
                2,
                self._has_tag("p")[forest.parents],
                2,
            ),
            (length_bin, 6, is_text, 2, in_article, 2),
            (prose_ratio_bin, 5, is_text, 2, article_rel > 0, 2),
            (
                title_rel,
                4,
                titles_seen > titles_seen[self.roots],
                2,
                in_article,
                2,
                is_text,
                2,
            ),
            (is_header, 2, title_rel, 4, in_article, 2, main_rel == 1, 2),
            (is_notice, 2, ends_sentence, 2, in_article, 2, densest_rel == 1, 2),
            (log_odds_bin, 4, self.is_spared, 2, in_article, 2, densest_rel, 4),
            (
                forest.within(self.is_spared),
                2,
                is_text,
                2,
                length_bin,
                6,
                densest_rel == 1,
                2,
            ),
            (
                self.in_aside,
                2,
                forest.within(self._has_tag("h1")),
                2,
                article_rel == 3,
                2,
                is_text,
                2,
            ),
        ]
        values = np.stack(
            [np.ravel_multi_index(slot[::2], slot[1::2]) for slot in slots]
        )
        return values + _VALUES_PER_SLOT * np.arange(_SLOTS)[:, None]

    def states(self, main_texts: list[str]) -> np.ndarray:
        """Derive ground-truth node states by matching blocks to each page's main text in order."""
        texts = self.texts.to_pylist()
        is_content = np.zeros(len(self.texts), bool)
        nodes, page = np.flatnonzero(self.is_text), None
        for block in np.split(nodes, np.flatnonzero(self.breaks[nodes] == NEW_BLOCK))[
            1:
        ]:
            if page != (page := self.pages[block[0]]):
                lines = iter(main_texts[page].split("\n"))
                expected_line = next(lines)
            remaining, matched_nodes = expected_line, []
            for node in block:
                if remaining.startswith(texts[node]):
                    remaining = remaining[len(texts[node]) :].lstrip()
                    matched_nodes.append(node)
            if matched_nodes and not remaining:
                is_content[matched_nodes], expected_line = True, next(lines, "")
        n_content = self.forest.below(is_content)
        n_text = self.forest.below(self.is_text)
        return np.select(
            [n_content == 0, n_content < n_text], [BOILERPLATE, WRAPPER], CONTENT
        )

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join each page's selected text nodes, using the strongest break between each pair."""
        nodes = np.flatnonzero(mask & self.is_text)
        max_breaks = np.maximum.reduceat(
            np.append(self.breaks, NO_BREAK), np.append(0, nodes + 1)
        )
        breaks = np.where(mark_run_starts(self.pages[nodes]), NO_BREAK, max_breaks[:-1])
        prefixed_texts = pc.binary_join_element_wise(
            pa.array(BREAKS).take(breaks), self.texts.take(nodes), ""
        )
        sizes = np.bincount(self.pages[nodes], minlength=len(self.starts) - 1)
        return pc.binary_join(to_list_array(prefixed_texts, sizes), "")

    def _last_resorts(
        self, is_explicit_aside: np.ndarray, is_likely_aside: np.ndarray
    ) -> np.ndarray:
        """Flag a fallback content element on pages with no paragraphs outside their asides.

        The fallback is the outermost likely aside with the most prose, excluding nested asides. It
        must contain sibling paragraphs.
        """
        forest, parents = self.forest, self.forest.parents
        prose_chars = (self.own_chars - self.link_chars) * ~forest.within(
            is_explicit_aside
        )
        in_likely_aside = forest.within(is_likely_aside)
        candidate_chars = (
            prose_chars
            * in_likely_aside
            * ~forest.within(is_likely_aside & in_likely_aside[parents])
        )
        is_paragraph = self._has_tag("p") & (forest.below(candidate_chars) > 0)
        has_sibling_paragraphs = (
            forest.below(np.bincount(parents, is_paragraph, len(candidate_chars)) > 1)
            > 0
        )
        scores = forest.below(candidate_chars) * (
            is_likely_aside & ~in_likely_aside[parents] & has_sibling_paragraphs
        )
        non_aside_chars = forest.below(
            prose_chars * ~in_likely_aside * self._has_tag("p", "div", "td")[parents]
        )
        is_largest = scores == forest.below(scores, np.maximum)[self.roots]
        has_paragraph = (
            forest.below(prose_chars * ~in_likely_aside * self._has_tag("p")[parents])
            > 0
        )
        return (
            is_largest
            & (scores > 3 * non_aside_chars[self.roots])
            & ~has_paragraph[self.roots]
        )

    def _has_tag(self, *tags: str) -> np.ndarray:
        return np.isin(self.tags, [_TAGS.index(tag) for tag in tags])

    def _opens_with(self, pattern: str) -> np.ndarray:
        """Flag divs and sections whose first child is text or a heading matching ``pattern``."""
        parents = self.forest.parents
        is_first_child = parents == np.arange(len(parents)) - 1
        mask = np.zeros(len(parents), bool)
        mask[parents[is_first_child & _matches_regex(self.texts, pattern)]] = True
        mask[
            parents[is_first_child & mask & self._has_tag("h2", "h3", "h4", "h5", "h6")]
        ] = True
        return mask & self._has_tag("div", "section")

    def _relation(self, mask: np.ndarray) -> np.ndarray:
        """Encode each node's position relative to the nodes flagged in ``mask``.

        Return 1 for a flagged node or its descendant, 2 for an ancestor, 3 for any other node on
        the same page, and 0 if the page has no flagged nodes.
        """
        has_match = self.forest.below(mask) > 0
        return np.select(
            [self.forest.within(mask), has_match, has_match[self.roots]], [1, 2, 3], 0
        )

    def _densest(self, prose_chars: np.ndarray) -> np.ndarray:
        """Flag the element on each page with the most prose in its children and grandchildren."""
        parents = self.forest.parents
        scores = np.bincount(parents, prose_chars * 0.7, len(prose_chars))
        scores += np.bincount(parents[parents], prose_chars, len(prose_chars))
        return (scores > 0) & (
            scores == self.forest.below(scores, np.maximum)[self.roots]
        )


def _matches_regex(values: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(values, pattern).to_numpy(zero_copy_only=False)
