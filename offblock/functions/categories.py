"""Binning and one-hot encoding of categorical columns using fixed vocabularies."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column

from offblock.functions.conditions import first_matching_name


def map_to_tier(category: Column, tiers: Mapping[str, Sequence[str]]) -> Column:
    """Return the name of the first tier containing an exact match for the category, or null."""
    return first_matching_name(
        {tier: category.isin(*members) for tier, members in tiers.items()}
    )


def one_hot_encode(
    prefix: str, category: Column, levels: Iterable[str]
) -> dict[str, Column]:
    """Return a 0/1 column ``<prefix>_<level>`` per level; null and unknown values give all zeros.

    The levels are fixed, so every batch has the same schema regardless of its values.
    """
    return {
        f"{prefix}_{level}": category.eqNullSafe(level).cast("int") for level in levels
    }
