"""Deterministic train/test split with exact stratification by class."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from almoner.operators.numbering import POSITION, number_rows
from almoner.risk.features import LABEL, SPLIT

SEED = 42
TEST_FRACTION = 0.25
TRAIN, TEST = "train", "test"


def stratified_split(
    labelled_df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    folder: str | None = None,
) -> DataFrame:
    """Add a ``split`` column that assigns ``test_fraction`` of each class to ``test`` and the rest to ``train``.

    ``sampleBy`` only approximates the fractions and depends on partitioning. Instead, each class is sorted by a seeded
    hash of the student ID and its first rows are held out. The result is materialized in ``folder`` for repeated reads.
    """
    numbered_df = number_rows(
        labelled_df.orderBy(LABEL, xxhash64(lit(seed), "student_id"), "student_id"),
        folder,
    )
    is_test, offset = lit(False), 0
    for label, class_size in sorted(numbered_df.groupBy(LABEL).count().collect()):
        is_test |= (col(LABEL) == label) & (
            col(POSITION) <= offset + int(class_size * test_fraction + 0.5)
        )
        offset += class_size
    return numbered_df.select(
        *labelled_df.columns, when(is_test, TEST).otherwise(TRAIN).alias(SPLIT)
    )
