"""Extract biographies and memberships from member pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rollcall import schemas
from rollcall.extract.markup import Element, with_class
from rollcall.extract.pages import (
    PageExtractor,
    any_null,
    deduplicate_fetches,
    extract_page_parts,
    reject_reason,
)
from rollcall.functions.dates import parse_date
from rollcall.schemas import TEXT

# Maps each field to its label on a member page.
_BIO_LABELS = {
    "first_name": "Meno",
    "last_name": "Priezvisko",
    "titles": "Titul",
    "party": "Kandidoval(a) za",
    "birth_date": "Narodený(á)",
    "nationality": "Národnosť",
    "residence": "Bydlisko",
    "region": "Kraj",
    "email": "E-mail",
    "www": "WWW",
}


def _find_bio(page: Element) -> dict[str, str | None]:
    panel = page.first("div", with_class("mp_personal_data"))
    elements = dict(zip(_BIO_LABELS, panel.labelled(*_BIO_LABELS.values())))
    elements["email"] = elements["email"].first("a")
    return {name: element.text() for name, element in elements.items()}


def _find_portrait(page: Element) -> dict[str, str | None] | None:
    container = page.first("div", with_class("mp_foto"))
    return {"source": container.first("img").attribute("src")} if container else None


def _find_memberships(page: Element) -> list[str]:
    return [item.text() for item in page.first("div", with_class("box")).all("li")]


def parse_members(pages: DataFrame, filter_keys: DataFrame | None = None) -> DataFrame:
    """Return one row per requested member, with the members schema plus ``reject_reason``.

    Every field must be on the page, though it may be empty, and the email must be a link. The
    photo container is optional, but the page is rejected if the container has no image. If
    ``filter_keys`` is given, only pages matching its ``member_id`` values are parsed.
    """
    extracted = extract_page_parts(
        deduplicate_fetches(pages.drop("url"), "member_id", filter_keys),
        bio=PageExtractor(
            _find_bio, schemas.struct(**dict.fromkeys(_BIO_LABELS, TEXT))
        ),
        portrait=PageExtractor(_find_portrait, schemas.struct(source=TEXT)),
        memberships=PageExtractor(_find_memberships, ArrayType(TEXT)),
    )
    raw_columns = {name: F.col(f"bio.{name}") for name in _BIO_LABELS}
    typed_columns = raw_columns | {
        "scraped_at": F.col("fetched_at"),
        "birth_date": parse_date(raw_columns["birth_date"]),
        "photo": F.col("portrait.source"),
    }
    missing_image = F.isnotnull("portrait") & F.isnull("portrait.source")
    return extracted.withColumns(typed_columns).select(
        *schemas.MEMBERS.names,
        reject_reason(bio=any_null(*raw_columns.values()) | missing_image),
    )
