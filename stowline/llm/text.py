"""Column expressions for text processing. Null text is treated as the empty string."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def null_as_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str, separator: str = WHITESPACE_PATTERN) -> Column:
    """Split text on the regex character class ``separator`` and drop empty tokens."""
    return F.array_remove(F.split(null_as_empty(text), f"{separator}+"), "")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only. ``lower`` is much faster, but only safe on pure ASCII text."""
    text = null_as_empty(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimizer inlines a column into any lambda that uses it, which would recompute it for every
    array element. Binding it to a lambda variable prevents this, as those are never inlined.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
