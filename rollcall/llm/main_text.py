"""Extract the main text of web pages using text-to-tag ratios.

Prose has many characters per tag and menus have few. The ratios of a page's lines are smoothed with
a Gaussian kernel and clustered into a low and a high group, and the high lines mark the content
region (Weninger, Hsu and Han, "CETR: content extraction via tag ratios", 2010). Links, and text
explicitly marked as navigation, adverts or comments, count as markup. Any other tag or name only
weights a line's ratio. The region is then expanded within its container, so that a title or a short
last paragraph is not lost.
"""

from collections import Counter
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.page_lines import Element, Line, read_lines

# Ratio multipliers for lines outside any article, and in elements whose name suggests boilerplate.
_OUTSIDE_WEIGHT = 0.5
_DOUBTFUL_WEIGHT = 0.25


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth ``values`` with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum in the optimal 2-means split of ``values`` and 0."""
    sorted_values = np.sort(np.append(values, 0.0))
    n_low = np.arange(1, len(sorted_values))
    low_sums = np.cumsum(sorted_values[:-1])
    separation = (
        low_sums**2 / n_low + (sorted_values.sum() - low_sums) ** 2 / n_low[::-1]
    )
    return sorted_values[separation.argmax() + 1]


def _weighted_chars(line: Line) -> float:
    weight = 1 if line.article else _OUTSIDE_WEIGHT
    weight *= _DOUBTFUL_WEIGHT if line.is_doubtful else 1
    return 0 if line.is_furniture else weight * line.n_own


def _find_dense_lines(lines: list[Line], sigma: float) -> list[int]:
    """Return the indices of the lines in the upper cluster of smoothed text-to-tag ratios."""
    ratios = np.log1p([_weighted_chars(line) / max(line.n_tags, 1) for line in lines])
    if not ratios.any():
        return []
    # Smoothing should suppress isolated dense lines without boosting a menu adjacent to prose.
    density = np.expm1(np.minimum(gaussian_smooth(ratios, sigma), ratios))
    return np.flatnonzero(density >= two_means_threshold(density)).tolist()


def _select_main_article(lines: list[Line], dense_indices: list[int]) -> list[int]:
    """Return the dense line indices of the article with the most dense text.

    Lines outside all articles count as one more candidate. If an article is selected, other
    articles with at least half as much dense text are also kept.
    """
    sizes = Counter()
    for index in dense_indices:
        sizes[lines[index].article] += _weighted_chars(lines[index])
    largest = max(sizes, key=lambda article: (sizes[article], article), default=0)
    selected = {
        article
        for article, size in sizes.items()
        if largest and article and 2 * size >= sizes[largest]
    }
    return [
        index
        for index in dense_indices
        if lines[index].article in (selected or {largest})
    ]


def _is_prose(line: Line) -> bool:
    return not line.is_furniture and (
        line.is_heading or 2 * line.n_own >= len(line.text)
    )


def _drop_navigation_lines(lines: list[Line]) -> list[Line]:
    """Keep headings, lines with non-link text, and link-only paragraphs between two such lines."""
    has_text = [False, *(line.n_own > 0 or line.is_heading for line in lines), False]
    windows = zip(lines, has_text, has_text[1:], has_text[2:])
    return [
        line
        for line, above, current, below in windows
        if current or (line.is_paragraph and above and below)
    ]


def _extract_content_region(
    lines: list[Line], containers: list[Element], start: int, stop: int
) -> list[Line]:
    """Return the content lines in and around the dense range ``[start, stop)``."""
    ancestors = [
        elem for elem in containers if elem.start <= start and stop <= elem.stop
    ]
    if articles := [elem for elem in ancestors if elem.role == "article"]:
        article_lines = lines[articles[-1].start : articles[-1].stop]
        return _drop_navigation_lines(
            [line for line in article_lines if not line.is_furniture]
        )
    candidates = (
        elem
        for elem in ancestors
        if elem.stop - elem.start > 1 and elem.tag != "section"
    )
    container = next(candidates, Element("html", None, 0, len(lines)))
    article = lines[start].article

    def is_content(index: int) -> bool:
        line = lines[index]
        is_body_text = article and (line.is_heading or line.is_paragraph)
        in_scope = container.start <= index < container.stop or is_body_text
        return (
            in_scope
            and _is_prose(line)
            and line.article in (article, lines[stop - 1].article)
        )

    def expand_region(indices: range) -> list[Line]:
        eligible = (
            index for index in indices if not (article and lines[index].is_furniture)
        )
        return [lines[index] for index in takewhile(is_content, eligible)]

    core_lines = [
        line
        for line in lines[start:stop]
        if not line.is_furniture and (line.n_own or line.is_heading)
    ]
    return [
        *expand_region(range(start)[::-1])[::-1],
        *core_lines,
        *expand_region(range(stop, len(lines))),
    ]


def extract_page_text(html: str | None, sigma: float = 1.0) -> str:
    """Return the content lines of one page, joined by blank lines."""
    lines, containers = read_lines(html or "")
    dense_indices = _select_main_article(lines, _find_dense_lines(lines, sigma))
    content = (
        _extract_content_region(
            lines, containers, dense_indices[0], dense_indices[-1] + 1
        )
        if dense_indices
        else []
    )
    return "\n\n".join(line.text for line in content)


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Replace each page's ``html`` with its main ``text`` and the text length ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in page order by a blank line. ``sigma`` is the smoothing width in lines. Pages that are null,
    empty or have no content yield an empty string. Pages are parsed in full at any length, even with
    malformed markup. Equally dense articles are all returned, and take precedence over equally dense
    text outside them. Rows, including duplicates, are processed independently without a shuffle.
    Other columns pass through, except that ``text`` and ``n_chars`` are replaced.
    """

    @F.arrow_udf("string")
    def extract_texts(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), sigma) for html in html_batch], pa.string()
        )

    extracted = pages.withColumn("text", extract_texts("html")).drop("html")
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
