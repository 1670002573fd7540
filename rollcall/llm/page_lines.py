"""Parse an HTML page into text lines with tag counts, using ``html.parser`` events.

A *line* is the text between two block boundaries. No DOM tree is built: each open element only
records the index of its first line.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that can contain a whole article, and the other elements that start a new line.
_CONTAINER_TAGS = frozenset("article body center div html main section td".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer"
        " form header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead tr"
        " ul".split()
    )
)
_PARAGRAPH_TAGS = frozenset("blockquote dd dt li p pre".split())
# Elements without an end tag, and those whose end tag may be omitted before a sibling.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li option td th tr".split())
# Elements whose text is not rendered as prose.
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
# Tags, roles, and class name or id tokens that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ADVERT_NAMES = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
_BOILERPLATE_NAMES = _ADVERT_NAMES | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup related replies reply search share sidebar social subscribe widget".split()
)
# Tokens that do not change a name's meaning: "posts" in "related-posts", unlike "related-work".
_NEUTRAL_NAMES = frozenset(
    "area article articles bar block body bottom box buttons container content form icons inner"
    " item items left links list main page panel post posts primary reader right section signup"
    " site slot stories text thread top unit user wrap wrapper".split()
)
# Class names such as "has-sidebar" describe a layout or a topic, not the element.
_DESCRIPTIVE_NAME_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Minimum number of prose characters outside boilerplate that counts as main content.
_MIN_ARTICLE_CHARS = 200


@dataclass(slots=True)
class Line:
    """A line of visible text and the features used for content extraction.

    ``n_own`` counts non-link characters, and ``n_tags`` the tags since the previous line.
    ``n_furniture`` counts enclosing boilerplate elements, and ``is_doubtful`` is set if an
    enclosing element's name is an ambiguous boilerplate match. ``article`` identifies the outermost
    enclosing ``article``, falling back to the page's ``main``; it is 0 outside both.
    """

    text: str
    n_own: int
    n_tags: int
    is_heading: bool
    is_title: bool
    is_paragraph: bool
    n_furniture: int
    is_doubtful: bool
    article: int

    @property
    def is_furniture(self) -> bool:
        return self.n_furniture > 0


@dataclass(slots=True)
class Element:
    """An element spanning the lines from ``start`` (inclusive) to ``stop`` (exclusive)."""

    tag: str
    role: str | None
    start: int
    stop: int = 0


def _match_boilerplate_name(name: str, is_class: bool) -> tuple[set[str], bool]:
    """Return the boilerplate keywords in a name and whether the match is unambiguous."""
    tokens = [
        token
        for token in map(str.lower, _NAME_PART_PATTERN.findall(name))
        if token not in _NEUTRAL_NAMES
    ]
    keywords = _BOILERPLATE_NAMES.intersection(tokens)
    # A class's last token gives the element type, as in "fancy-menu". An id may be a heading slug.
    return keywords, keywords.issuperset(tokens[-1:] if is_class else tokens)


def _classify_element(tag: str, attributes: dict[str, str | None]) -> str | None:
    """Return the element's role, or None if no role applies.

    The roles are ``unseen`` (hidden), ``furniture`` (boilerplate), ``header``, ``article``,
    ``main`` and ``doubtful`` (possible boilerplate).
    """
    if tag in _HIDDEN_TAGS:
        return "unseen"
    keywords = {tag} & _BOILERPLATE_TAGS
    is_ambiguous = False
    if attributes and tag not in ("html", "body", "main"):
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        ):
            return "unseen"
        for attribute in ("class", "id", "role"):
            for name in _DESCRIPTIVE_NAME_PATTERN.sub(
                "", attributes.get(attribute) or ""
            ).split():
                matches, is_certain = _match_boilerplate_name(
                    name, attribute == "class"
                )
                keywords |= matches if is_certain else set()
                is_ambiguous |= bool(matches)
    if tag not in _BLOCK_TAGS:
        return "unseen" if keywords & _ADVERT_NAMES else None
    if tag in HEADING_TAGS:
        return None
    if keywords:
        return "header" if keywords == {"header"} else "furniture"
    if tag == "article" or "main" in (tag, attributes.get("role")):
        return "article" if tag == "article" else "main"
    return "doubtful" if is_ambiguous else None


def _count_prose_chars(lines: list[Line]) -> int:
    return sum(line.n_own for line in lines if not line.is_heading)


class _LineReader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.containers: list[Element] = []
        self._open: list[Element] = []
        self._open_tags = Counter()
        self._open_roles = Counter()
        self._pieces, self._n_own, self._n_tags = [], 0, 0
        self._awaited = {"main", "h1"}
        self._n_articles = 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS and not self._open_roles["unseen"]:
            self._end_line()
            self._close("p")
        if tag in _CLOSED_BY_SIBLING and self._open and self._open[-1].tag == tag:
            self._close(tag)
        self._n_tags += 1
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._reconsider_wrappers(tag)
            element = Element(tag, _classify_element(tag, dict(attrs)), len(self.lines))
            self._open.append(element)
            self._open_tags[tag] += 1
            self._open_roles[element.role] += 1
            self._n_articles += (
                element.role == "article" and self._open_roles["article"] == 1
            )

    def handle_endtag(self, tag):
        self._n_tags += 1
        self._close(tag)

    def handle_data(self, data):
        if not self._open_roles["unseen"]:
            self._pieces.append(data)
            self._n_own += 0 if self._open_tags["a"] else len(data.strip())

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do; the base class rejects unknown ones."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._end_line()
        while self._open:
            self._close(self._open[-1].tag)
        self._release_wrappers()

    def _release_wrappers(self) -> None:
        """Reclassify multi-line boilerplate containers with most of the prose as layout wrappers.

        If the page has main content elsewhere, the container must also include a title. If that
        content is explicitly marked up as an article, nothing is reclassified.
        """
        candidates = [
            elem
            for elem in self.containers
            if elem.role == "furniture" and elem.stop - elem.start > 1
        ]
        content_lines = [line for line in self.lines if not line.is_furniture]
        article_lines = [line for line in content_lines if line.article]
        has_article = _count_prose_chars(article_lines) >= _MIN_ARTICLE_CHARS or any(
            line.is_title for line in article_lines
        )
        if has_article or not candidates:
            return
        has_content = _count_prose_chars(content_lines) >= _MIN_ARTICLE_CHARS
        cum_chars = [0, *accumulate(_count_prose_chars([line]) for line in self.lines)]
        cum_titles = [0, *accumulate(line.is_title for line in self.lines)]
        deltas = [0] * len(cum_chars)
        for element in candidates:
            is_eligible = (
                not has_content or cum_titles[element.stop] > cum_titles[element.start]
            )
            if (
                is_eligible
                and 2 * (cum_chars[element.stop] - cum_chars[element.start])
                > cum_chars[-1]
            ):
                deltas[element.start] += 1
                deltas[element.stop] -= 1
        for line, n_wrappers in zip(self.lines, accumulate(deltas)):
            line.n_furniture -= n_wrappers

    def _reconsider_wrappers(self, tag: str) -> None:
        """Clear the boilerplate role of ancestors of ``main`` and forms around the first title."""
        if tag in self._awaited:
            self._awaited.remove(tag)
            for element in self._open:
                if element.role == "furniture" and (
                    tag == "main" or element.tag == "form"
                ):
                    element.role = None
                    self._open_roles["furniture"] -= 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its open descendants."""
        while self._open_tags[tag]:
            element = self._open[-1]
            if element.tag in _BLOCK_TAGS and not self._open_roles["unseen"]:
                self._end_line()
            self._open.pop()
            self._open_tags[element.tag] -= 1
            self._open_roles[element.role] -= 1
            if element.tag in _CONTAINER_TAGS:
                element.stop = len(self.lines)
                self.containers.append(element)
            if element.tag == tag:
                break

    def _end_line(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            tags, roles = self._open_tags, self._open_roles
            article_id = (
                self._n_articles + 1 if roles["article"] else min(roles["main"], 1)
            )
            is_heading = any(map(tags.get, HEADING_TAGS))
            # An article's own header contains its title, which is content rather than boilerplate.
            in_header = roles["header"] > 0 and not (article_id and is_heading)
            line = Line(
                text,
                self._n_own,
                self._n_tags,
                is_heading,
                is_title=tags["h1"] > 0,
                is_paragraph=any(map(tags.get, _PARAGRAPH_TAGS)),
                n_furniture=in_header + roles["furniture"],
                is_doubtful=roles["doubtful"] > 0,
                article=article_id,
            )
            self.lines.append(line)
            self._n_tags = 0
        self._pieces, self._n_own = [], 0


def read_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines in document order and its containers, inner before outer."""
    reader = _LineReader()
    # Python limits the digits in an int conversion; references this long are not valid characters.
    reader.feed(re.sub(r"&#\d{4000,};?", "�", html))
    reader.close()
    return reader.lines, reader.containers
