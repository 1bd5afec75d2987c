"""String trimming, truncation and normalisation."""

from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    rlike,
    substring,
    try_element_at,
)


def padded_pattern(pattern: str) -> str:
    """Return an anchored Java regex that matches `pattern` with optional surrounding whitespace."""
    return rf"^(?U:\s*+)(?:{pattern})(?U:\s*+)\z"


def strip(text: Column | str) -> Column:
    """Remove surrounding Unicode whitespace. Nulls propagate. Spark's built-in `trim` only removes ASCII spaces."""
    return regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def is_blank(text: Column | str) -> Column:
    """Return whether a string is empty or contains only whitespace. Nulls propagate."""
    return rlike(text, lit(padded_pattern("")))


def cut(text: Column | str, max_length: int) -> Column:
    """Truncate a string to `max_length` characters."""
    return substring(text, 1, max_length)


def map_values(text: Column | str, mapping: Mapping[str, str | float]) -> Column:
    """Look up a string in a small, non-empty mapping, returning null for missing keys."""
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), text
    )


def fold_case(text: Column | str) -> Column:
    """Trim and lowercase a string so that comparisons ignore case and surrounding whitespace."""
    return lower(strip(text))


def fold_accents(text: Column | str) -> Column:
    """Remove accents and lowercase, preserving whitespace, to mimic a relational database's default key collation.

    Spark has no Unicode normalisation, so this uses an Arrow UDF. Apply it to distinct values where possible.
    """

    @arrow_udf("string")
    def strip_accents(values: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(values, "NFD"), r"\p{M}", ""
        )

    return lower(strip_accents(text))
