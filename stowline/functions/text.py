"""String formatting expressions for staff-facing output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowline.config import Edition

# The catalogue uses the HTML non-breaking space entity (named or numeric) to mean "no color".
BLANK_COLOR_PATTERN = "(?i)nbsp|#160"


def format_yes_no(condition: Column) -> Column:
    """Return ``Yes`` if the condition is true and ``No`` if it is false or null."""
    return F.when(condition, "Yes").otherwise("No")


def is_blank_color() -> Column:
    """Match ``sku_master`` rows whose color is a placeholder."""
    return F.col("color").rlike(BLANK_COLOR_PATTERN)


def format_sku_description(edition: Edition) -> Column:
    """Concatenate the ``sku_master`` name and color. The original edition propagates nulls."""
    if edition == Edition.ORIGINAL:
        name_with_color = F.concat("sze", F.lit(" "), "color")
    else:
        name_with_color = F.concat_ws(" ", "sze", "color")
    return F.when(is_blank_color(), F.col("sze")).otherwise(name_with_color)
