"""Main-text extraction from web pages, using the graphical model in ``tree_model``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, octet_length, xxhash64

from spendcurve.llm.dom import DomTree, parse_html
from spendcurve.llm.sampling import sanitize_text
from spendcurve.llm.tree_model import (
    Forest,
    content_marginals,
    fit_weights,
    name_hint_flags,
)
from spendcurve.llm.words import text_slices

BLOCK_BYTES = 2 << 20
BLOCK_SEPARATOR = "\n\n"
# Elements that are semantically not part of an article's text.
_BOILERPLATE_TAGS = frozenset(["aside", "dialog", "footer", "form", "menu", "nav"])


@dataclass(frozen=True)
class Extractor:
    """A fitted model that keeps blocks whose content probability exceeds ``threshold``."""

    weights: np.ndarray
    threshold: float = 0.5

    def extract(self, pages: Sequence[str]) -> list[str]:
        """Return the main text of each page."""
        forest = Forest([parse_html(page) for page in pages])
        content_nodes = np.flatnonzero(
            content_marginals(forest, self.weights) > self.threshold
        )
        blocks = [forest.texts[node] for node in content_nodes.tolist()]
        offsets = np.searchsorted(content_nodes, forest.offsets).tolist()
        return [
            BLOCK_SEPARATOR.join(filter(None, blocks[start:end]))
            for start, end in pairwise(offsets)
        ]


def sample_pages(
    pages: DataFrame, max_pages: int, max_page_bytes: int, seed: int = 0
) -> DataFrame:
    """Return a seeded sample of distinct pages whose ``html`` is at most ``max_page_bytes`` long.

    The hash cutoff is computed first, so only the sampled pages are shuffled.
    """
    eligible = pages.filter(octet_length("html") <= max_page_bytes)
    sample_hash = xxhash64(lit(seed), "page_id", "html")
    lowest_hashes = (
        eligible.select(sample_hash.alias("lot"))
        .distinct()
        .orderBy("lot")
        .limit(max_pages)
        .collect()
    )
    sampled = eligible.filter(
        sample_hash <= (lowest_hashes[-1].lot if lowest_hashes else None)
    )
    return (
        sampled.dropDuplicates(["page_id", "html"])
        .orderBy(sample_hash)
        .limit(max_pages)
    )


def train_extractor(
    labelled_pages: DataFrame,
    max_pages: int = 1500,
    max_page_bytes: int = 64 << 10,
    seed: int = 0,
) -> Extractor:
    """Fit an extractor on rows of ``page_id``, ``html`` and the expected main ``text``.

    Blocks of ``text`` are separated by a blank line. Training uses at most ``max_pages`` pages of
    at most ``max_page_bytes`` each. Rows with a null html or text are ignored, and an extractor
    fitted without training data keeps no blocks.
    """
    eligible = labelled_pages.select("page_id", "html", "text").filter(
        octet_length("text") <= max_page_bytes
    )
    rows = sample_pages(eligible, max_pages, max_page_bytes, seed).collect()
    return Extractor(
        fit_weights([parse_html(row.html) for row in rows], [row.text for row in rows])
    )


def main_text(extractor: Extractor, column: str = "html") -> Column:
    """Extract the main text, dropping menus, headers, footers, sidebars, ads, forms and comments.

    The whole page is parsed, however long, deep or badly nested. Blocks are trimmed, have single
    spaces and decoded character references, and are joined in page order by a blank line. A null
    or empty page, or one without an article, gives the empty string. The result is deterministic.
    """

    def extract_main_text(pages: pa.Array) -> pa.Array:
        blocks = (pages[block].to_pylist() for block in text_slices(pages, BLOCK_BYTES))
        return pa.concat_arrays(
            [pa.array(extractor.extract(block), pa.string()) for block in blocks]
        )

    return arrow_udf(extract_main_text, "STRING")(sanitize_text(column))


def _extract_article_text(tree: DomTree) -> str | None:
    is_boilerplate = [False]
    in_article = [False]
    n_articles = 0
    for parent, tag, name in zip(tree.parents[1:], tree.tags[1:], tree.names[1:]):
        is_boilerplate.append(
            is_boilerplate[parent]
            or tag in _BOILERPLATE_TAGS
            or name_hint_flags(name) % 2 == 1
        )
        in_article.append(
            not is_boilerplate[-1] and (in_article[parent] or tag == "article")
        )
        n_articles += in_article[-1] and tag == "article"
    blocks = [
        text for text, is_content in zip(tree.texts, in_article) if is_content and text
    ]
    return BLOCK_SEPARATOR.join(blocks) if n_articles == 1 else None


def extract_article_text(column: str = "html") -> Column:
    """Extract a page's ``<article>`` text without boilerplate; null unless it has exactly one.

    This generates labels for ``train_extractor`` from any crawl, without manual annotation.
    """

    def extract_articles(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_article_text(parse_html(page)) for page in pages.to_pylist()],
            pa.string(),
        )

    return arrow_udf(extract_articles, "STRING")(sanitize_text(column))
