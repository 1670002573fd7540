"""String expressions. Whitespace follows the Unicode definition, including the no-break space."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def last_token(text: Column) -> Column:
    """Return the last whitespace-delimited token, or null for a blank string."""
    return blank_to_null(F.regexp_extract(text, r"(?U)(?<!\S)(\S++)\s*+\z", 1))


def words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving order."""
    # Tokenize first, because lowercasing can produce characters that are not letters.
    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.transform(tokens, lambda token: F.lower(token))


def fold_name(text: Column) -> Column:
    """Lowercase text and strip accents for name matching."""

    @F.arrow_udf("string")
    def strip_accents(values: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(values, "NFD"), r"\p{M}", ""
        )

    return strip_accents(F.lower(text))
