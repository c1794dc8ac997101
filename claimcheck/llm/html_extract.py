"""The main text of web pages, chosen element by element with boosted trees."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimcheck.llm.boosting import Trees, fit
from claimcheck.llm.html_layouts import MARK, Layout
from claimcheck.llm.html_nodes import Page
from claimcheck.llm.words import slices

PRACTICE_PAGES = 1500


def practice(first: int, pages: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the marked elements of practice pages ``first`` and following."""
    rows, labels = [], []
    for seed in range(first, first + pages):
        page = Page(Layout(seed).page())
        marked = [(i, MARK.format(1) in a) for i, a in enumerate(page.attributes) if MARK[:9] in a]
        rows.append(page.features()[[i for i, _ in marked]])
        labels += [yes for _, yes in marked]
    return np.concatenate(rows), np.array(labels, float)


@cache
def element_trees(pages: int = PRACTICE_PAGES) -> Trees:
    """Trees that tell elements of the main text from all others, fitted to ``pages`` practice pages."""
    return fit(*practice(0, pages))


def main_texts(pages: list[str | None], trees: Trees) -> list[str]:
    """The main text of each page; all elements of all pages are scored at once."""
    read = [Page(p or "") for p in pages]
    features = [p.features() for p in read]
    odds = trees.score(np.concatenate(features)) if features else np.zeros(0)
    ends = np.cumsum([len(f) for f in features])
    return [p.text(p.keep(odds[end - len(f):end])) for p, f, end in zip(read, features, ends)]


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      practice_pages: int = PRACTICE_PAGES) -> DataFrame:
    """Return id, url, ``text`` and ``n_chars`` (code points) of every page.

    Gradient-boosted trees give each element the odds that it belongs to the main text, from its
    kind, the words in its class and id, text and link density of its subtree, depth, siblings and
    what stands above it. The elements kept are the best set in which no element is kept under
    a dropped one. Blocks become lines; white space inside a block becomes one space.

    The trees are fitted on ``practice_pages`` generated pages of known layout before the job starts
    and are the same for any input. Null and empty pages give an empty text, repeated rows each
    their own, and other columns are ignored. Each page is read whole, without a shuffle.
    """
    kinds = dict(pages.dtypes)
    trees = element_trees(practice_pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = main_texts(part.column("html").to_pylist(), trees)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    names=[id_col, url_col, "text", "n_chars"])

    schema = f"`{id_col}` {kinds[id_col]}, `{url_col}` {kinds[url_col]}, text string, n_chars bigint"
    return pages.select(pages[id_col], pages[url_col], pages[html_col].alias("html")).mapInArrow(run, schema)
