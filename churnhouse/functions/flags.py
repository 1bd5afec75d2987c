"""Parsing of churn and demographic flags. Accepted values differ on purpose: `Y` is a demographic yes but not churn."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from churnhouse.functions.text import padded_pattern

# Labels that mark a subscriber as churned.
CHURN_VALUES = ("yes", "true", "churned", "1")
# Accepted values for the demographic yes/no fields.
YES_VALUES = ("yes", "y", "true", "1")
NO_VALUES = ("no", "n", "false", "0")


def churn_flag(label: Column) -> Column:
    """Return 1 for a churn label, ignoring case and surrounding whitespace, and 0 otherwise. Never returns null."""
    return (
        when(label.rlike(padded_pattern(_case_insensitive_pattern(CHURN_VALUES))), 1)
        .otherwise(0)
        .cast("tinyint")
    )


def yes_no_code(answer: Column) -> Column:
    """Encode yes as 1 and no as 0, ignoring case. Other values, including whitespace-padded ones, become null."""
    is_yes, is_no = (
        answer.rlike(rf"^{_case_insensitive_pattern(values)}\z")
        for values in (YES_VALUES, NO_VALUES)
    )
    return when(is_yes, 1).when(is_no, 0).cast("tinyint")


def _case_insensitive_pattern(words: tuple[str, ...]) -> str:
    return f"(?i:{'|'.join(words)})"
