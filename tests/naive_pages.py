"""Slow, simple reference parsers for single pages, built on html.parser and ElementTree."""

import re
from datetime import datetime
from html.parser import HTMLParser
from itertools import takewhile
from xml.etree.ElementTree import TreeBuilder

from rollcall import schemas

# Field labels for each page type, in the order of the corresponding columns.
_TALLY_LABELS = [
    "Prítomní",
    "Hlasujúcich",
    "[Z] Za hlasovalo",
    "[P] Proti hlasovalo",
    "[?] Zdržalo sa hlasovania",
    "[N] Nehlasovalo",
    "[0] Neprítomní",
    "[X] Neplatných hlasov",
]
_BIO_LABELS = [
    "Meno",
    "Priezvisko",
    "Titul",
    "Kandidoval(a) za",
    "Narodený(á)",
    "Národnosť",
    "Bydlisko",
    "Kraj",
    "E-mail",
    "WWW",
]
_PRINT_LABELS = ["Číslo", "Typ", "Dátum doručenia", "Názov", "Dokumenty"]


class _Parser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.builder, self.open = TreeBuilder(), []

    def handle_starttag(self, tag, attrs):
        self.builder.start(tag, {name: value or "" for name, value in reversed(attrs)})
        self.open.append(tag)
        if tag in ("br", "img", "input", "meta"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in self.open:
            for _ in range(self.open[::-1].index(tag) + 1):
                self.builder.end(self.open.pop())
        else:
            self._end_text()

    def _end_text(self, *_):
        """Insert a placeholder so that markup without an element still splits text nodes."""
        self.builder.start("gap", {})
        self.builder.end("gap")

    handle_comment = handle_decl = _end_text

    def handle_data(self, data):
        if self.open[-1] not in ("script", "style"):
            self.builder.data(data)


def parse_html(html):
    parser = _Parser()
    parser.feed(f"<root>{html}</root>")
    return parser.builder.close()


def find_descendants(node, tag):
    return [] if node is None else node.findall(f".//{tag}")


def first(node, tag, attribute="id", pattern=".*"):
    matches = (
        elem
        for elem in find_descendants(node, tag)
        if re.fullmatch(pattern, elem.get(attribute, ""))
    )
    return next(matches, None)


def find_by_class(node, tag, class_name):
    return first(node, tag, "class", rf"(.*\s)?{class_name}(\s.*)?")


def text(node):
    return None if node is None else "".join(node.itertext()).strip()


def squeezed(node):
    return "".join(fragment.strip() for fragment in node.itertext())


def find_labeled_fields(page, panel, labels):
    elements = list(page.iter())

    def find_value_span(label):
        matches = [
            elem
            for elem in find_descendants(panel, "strong")
            if "".join(elem.itertext()) == label
        ]
        following = elements[elements.index(matches[0]) :] if matches else []
        return next((elem for elem in following if elem.tag == "span"), None)

    return [find_value_span(label) for label in labels]


def whole(value, bits=64):
    if isinstance(value, str) and re.fullmatch("-?[0-9]+", value):
        return int(value) if int(value).bit_length() < bits else None
    return None


def moment(value, fmt="%d. %m. %Y %H:%M"):
    try:
        return datetime.strptime(value, fmt)
    except (TypeError, ValueError):
        return None


def parse_date(value):
    parsed = moment(value, "%d. %m. %Y")
    return parsed and parsed.date()


def summary(page):
    panel = find_by_class(page, "div", "voting_stats_summary_panel")
    siblings = (parent.findall("div") for parent in page.iter())
    next_div = {
        div: sibling for divs in siblings for div, sibling in zip(divs, divs[1:])
    }
    field_divs = [
        next_div.get(find_by_class(panel, "div", "grid_4")),
        first(panel, "div", "class", "grid_4 omega"),
        first(panel, "div", "class", "grid_12 alpha omega"),
        first(panel, "div", "id", ".*__votingResultCell"),
    ]
    label = text(first(panel, "a", "id", ".*__schodzaLink"))
    voted_at, vote_no, title, result = (text(first(div, "span")) for div in field_divs)
    if None in (label, voted_at, vote_no, title, result):
        return None
    values = (
        moment(voted_at),
        label,
        whole("".join(label.split()[-1:])),
        whole(vote_no),
        title,
        result,
    )
    return dict(zip(schemas.SUMMARY.names, values))


def parse_tallies(page):
    panel = first(
        page, "div", "id", "_sectionLayoutContainer_ctl01_ctl00__resultsTablePanel"
    )
    *required, invalid = map(text, find_labeled_fields(page, panel, _TALLY_LABELS))
    counts = (
        whole(value, 32) for value in (*required, "0" if invalid is None else invalid)
    )
    return None if None in required else dict(zip(schemas.TALLIES.names, counts))


def parse_ballots(page):
    def get_vote_code(cell):
        return text(cell).partition(" ")[0]

    def parse_ballot(cell, headings):
        link = first(cell, "a")
        id_match = link is not None and re.search(
            "PoslanecID=([^&]*)", link.get("href", "")
        )
        clubs = [None, *(heading for heading in headings if heading is not None)]
        values = id_match and (get_vote_code(cell), id_match[1], text(link), clubs[-1])
        return values and dict(zip(schemas.BALLOT.names, values))

    rows = find_descendants(
        first(page, "table", "id", "_sectionLayoutContainer_ctl01__resultsTable"), "tr"
    )
    headings = [
        text(find_by_class(row, "td", "hpo_result_block_title")) for row in rows
    ]
    ballots = [
        parse_ballot(cell, headings[:i])
        for i, row in enumerate(rows)
        if headings[i] is None
        for cell in takewhile(
            lambda td: set("[]") <= set(get_vote_code(td)), find_descendants(row, "td")
        )
    ]
    return ballots if all(ballots) else []


def parse_biography(page):
    spans = find_labeled_fields(
        page, find_by_class(page, "div", "mp_personal_data"), _BIO_LABELS
    )
    bio = dict(zip(schemas.BIO.names, map(text, spans))) | {
        "email": text(first(spans[8], "a"))
    }
    photo_div = find_by_class(page, "div", "mp_foto")
    photo = next(
        (image.get("src") for image in find_descendants(photo_div, "img")), None
    )
    if None in bio.values() or (photo_div is not None and photo is None):
        return None
    memberships = [
        text(item) for item in find_descendants(find_by_class(page, "div", "box"), "li")
    ]
    return bio | {
        "birth_date": parse_date(bio["birth_date"]),
        "photo": photo,
        "memberships": memberships,
    }


def parse_search_results(page):
    if (table := find_by_class(page, "table", "tab_zoznam")) is None:
        return None
    results = [
        list(map(squeezed, find_descendants(row, "td")))
        for row in find_descendants(table, "tr")
        if re.search(r"\btab_zoznam_(non)?alt\b", row.get("class", ""))
        and find_descendants(row, "td")[5:]
    ]
    return [
        {
            "row_pos": i,
            "session_no": whole(cells[0]),
            "vote_no": whole(cells[2]),
            "print_no": cells[3],
        }
        for i, cells in enumerate(results)
    ]


def parse_print_details(page):
    spans = find_labeled_fields(
        page, find_by_class(page, "div", "parliamentary_press_details"), _PRINT_LABELS
    )
    if None in spans:
        return None
    links = [
        {"link": link.get("href"), "description": squeezed(link)}
        for link in find_descendants(spans[-1], "a[@href]")
    ]
    return dict(
        zip(["print_no", *schemas.PRINT_DETAILS.names], [*map(text, spans[:-1]), links])
    )
