"""Deterministic train/test split of items."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"

# Item ids are UUIDs, so these final hex digits deterministically select 3 in 16 items.
TEST_ID_SUFFIXES = ("0", "1", "2")


def held_out(id_column: str = "item_id") -> Column:
    """Return true for items whose labels are held out from training for evaluation."""
    return F.right(id_column, F.lit(1)).isin(*TEST_ID_SUFFIXES)


def assign_split(is_labeled: Column, unlabeled_split: str) -> Column:
    """Build the ``split`` column: train or test for labeled items, and ``unlabeled_split`` for the rest."""
    return (
        F.when(~is_labeled, unlabeled_split)
        .when(held_out(), TEST)
        .otherwise(TRAIN)
        .alias("split")
    )
