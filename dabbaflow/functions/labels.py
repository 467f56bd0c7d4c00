"""Business labels: delivery outcome, star rating, season, spend segment."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_delivered(status: Column) -> Column:
    """True when the status reads 'Delivered' in any letter case.

    Trailing spaces, other words and NULL are not delivered; never NULL.
    """
    return F.coalesce(F.lower(status) == F.lit("delivered"), F.lit(False))


def rating(minutes: Column, fast: int = 15, slow: int = 20) -> Column:
    """'5-star' under `fast` minutes, '4-star' from `fast` to `slow` inclusive,
    '3-star' for anything else, unknown durations included."""
    return (F.when(minutes < fast, F.lit("5-star"))
            .when(minutes.between(fast, slow), F.lit("4-star"))
            .otherwise(F.lit("3-star")))


def season(day: Column) -> Column:
    """February to May is 'Summer', June to September 'Rainy', the rest 'Winter'."""
    month = F.month(day)
    return (F.when(month.between(2, 5), F.lit("Summer"))
            .when(month.between(6, 9), F.lit("Rainy"))
            .otherwise(F.lit("Winter")))


def segment(is_gold: Column) -> Column:
    return F.when(is_gold, F.lit("Gold")).otherwise(F.lit("Silver"))


def normal_text(text: Column) -> Column:
    """Trimmed, inner white-space runs collapsed to one space, lower-cased.

    Accents are kept, so only spacing and letter case are ignored.
    """
    return F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))
