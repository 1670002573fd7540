"""Lightweight HTML parsing and element lookup.

A single regular expression tokenizes a page into a flat list of tags, and an element is a range in
that list. Skipping tree construction makes this several times faster than ``html.parser``, which
matters because page parsing is the only step that runs in Python for every input row.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from html import unescape
from typing import NamedTuple

_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | script(?=[\s/>]).*?(?:</script\s*>|\Z)
            | style(?=[\s/>]).*?(?:</style\s*>|\Z)
            | (/?[a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>
            | [a-z]{_TAG_BODY_PATTERN}\Z
            | [!?/][^>]*+>?
         )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_PATTERN = re.compile(r"&#?\w+;")
_SELF_CLOSING_SUFFIXES = ("/", " /", '"/', "'/")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Unicode whitespace, excluding the four extra control characters that str.isspace() accepts.
_WHITE_SPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
)


class _Tags(NamedTuple):
    """Parallel lists of each tag's name, raw attributes, trailing text and end index."""

    names: list[str | None]
    attributes: list[str | None]
    texts: list[str]
    ends: list[int]


class Element:
    """An HTML element. A lookup with no match returns a falsy element whose text is None."""

    __slots__ = ("_tags", "_at")

    def __init__(self, tags: _Tags | None = None, index: int = 0) -> None:
        self._tags = tags
        self._at = index

    def __bool__(self) -> bool:
        return self._tags is not None

    def _between(self, tag: str, start: int, stop: int) -> Iterator[Element]:
        tags = self._tags
        return (Element(tags, i) for i in range(start, stop) if tags.names[i] == tag)

    def all(self, tag: str) -> Iterator[Element]:
        """Iterate over descendants with the given tag, in document order."""
        return self._between(
            tag, self._at + 1, self._tags.ends[self._at] if self._tags else 0
        )

    def first(
        self, tag: str, predicate: Callable[[Element], bool] | None = None
    ) -> Element:
        """Return the first descendant with the given tag that matches ``predicate``."""
        return next(filter(predicate, self.all(tag)), None) or Element()

    def following(self, tag: str) -> Element:
        """Return the next element with the given tag in document order, at any depth."""
        stop = len(self._tags.names) if self._tags else 0
        return next(self._between(tag, self._at + 1, stop), Element())

    def next_sibling(self, tag: str) -> Element:
        """Return the next sibling with the given tag."""
        if self._tags:
            names, ends = self._tags.names, self._tags.ends
            parent = next(i for i in reversed(range(self._at)) if ends[i] > self._at)
            index = self._at
            while (index := max(ends[index], index + 1)) < ends[parent]:
                if names[index] == tag:
                    return Element(self._tags, index)
        return Element()

    def attribute(self, name: str) -> str | None:
        """Return an attribute's value. As in browsers, ``&copy=1`` in a URL is not an entity."""
        raw_attrs = self._tags and self._tags.attributes[self._at]
        for key, double_quoted, single_quoted, bare in _ATTRIBUTE_PATTERN.findall(
            raw_attrs or ""
        ):
            if key.lower() == name:
                value = double_quoted or single_quoted or bare
                if value.count("&") == value.count("&amp;"):
                    return value.replace("&amp;", "&")
                return _ENTITY_PATTERN.sub(lambda entity: unescape(entity[0]), value)
        return None

    def classes(self) -> list[str]:
        """Return the CSS classes in source order."""
        return (self.attribute("class") or "").split()

    def _fragments(self) -> Iterator[str]:
        return map(unescape, self._tags.texts[self._at : self._tags.ends[self._at]])

    def text(self) -> str | None:
        """Return the text content with entities decoded and surrounding whitespace stripped."""
        return "".join(self._fragments()).strip(_WHITE_SPACE) if self._tags else None

    def compact_text(self) -> str | None:
        """Like :meth:`text`, but strip each text fragment before concatenating."""
        if not self._tags:
            return None
        return "".join(fragment.strip(_WHITE_SPACE) for fragment in self._fragments())

    def labelled(self, *labels: str) -> list[Element]:
        """Return the ``span`` after the first ``strong`` descendant matching each label exactly."""
        reversed_elements = reversed(list(self.all("strong")))
        by_label = {
            "".join(element._fragments()): element for element in reversed_elements
        }
        return [by_label.get(label, Element()).following("span") for label in labels]


def with_class(class_name: str) -> Callable[[Element], bool]:
    """Return a predicate matching elements whose classes include ``class_name``."""
    return lambda element: class_name in element.classes()


def with_classes(class_names: str) -> Callable[[Element], bool]:
    """Return a predicate matching elements with exactly these classes, in this order."""
    return lambda element: element.classes() == class_names.split()


def with_id(element_id: str) -> Callable[[Element], bool]:
    """Return a predicate matching elements with the given ID."""
    return lambda element: element.attribute("id") == element_id


def with_id_ending(suffix: str) -> Callable[[Element], bool]:
    """Return a predicate matching elements whose ID ends with ``suffix``."""
    return lambda element: (element.attribute("id") or "").endswith(suffix)


def parse(html: str) -> Element:
    """Parse an HTML page and return its root element.

    The contents of comments, scripts and styles are skipped. An end tag closes the nearest
    matching open element and its descendants. Unmatched end tags are ignored, and unclosed
    elements extend to the end of the page.
    """
    tokens = ["page", "", *_MARKUP_PATTERN.split(html)]
    names = [name and name.lower() for name in tokens[0::3]]
    attributes = tokens[1::3]
    ends = list(range(len(names)))
    open_stack, open_counts = [0], defaultdict(int)
    for index, name in enumerate(names[1:], start=1):
        if not name or name in _VOID_TAGS:
            continue
        if name[0] != "/":
            if attributes[index][-2:] not in _SELF_CLOSING_SUFFIXES:
                open_stack.append(index)
                open_counts[name] += 1
        elif open_counts[closing_tag := name[1:]]:
            popped_tag = None
            while popped_tag != closing_tag:
                start_index = open_stack.pop()
                ends[start_index], popped_tag = index, names[start_index]
                open_counts[popped_tag] -= 1
    for index in open_stack:
        ends[index] = len(names)
    return Element(_Tags(names, attributes, tokens[2::3], ends))
