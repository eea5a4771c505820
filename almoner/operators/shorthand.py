"""Dictionary encoding of repetitive descriptive columns to reduce shuffle size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    isnull,
    monotonically_increasing_id,
    octet_length,
    struct,
    to_json,
    when,
)

# Limit the number of dictionary entries and the size of each, so that the dictionary can be broadcast.
MAX_CODES, MAX_CODED_BYTES = 20_000, 512

_SAMPLE_FRACTION = 0.01


def apply_with_dictionary_encoding(
    rows: DataFrame,
    columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    profile: DataFrame,
) -> DataFrame:
    """Return ``transform(rows)``, with ``columns`` dictionary-encoded during the transform's shuffle.

    ``transform`` must pass ``columns`` through without reading them. The most frequent value combinations in a sample
    of ``profile`` are encoded as integers. The rest are shuffled unencoded, so the sample only affects performance.
    """
    values = struct(*columns)
    sample = profile.select(*columns).sample(_SAMPLE_FRACTION, seed=0)
    counts = (
        sample.where(octet_length(to_json(values)) <= MAX_CODED_BYTES)
        .groupBy(*columns)
        .count()
    )
    frequent_values = counts.where("count > 1").orderBy(desc("count")).limit(MAX_CODES)
    # Collect the dictionary once, because encoding and decoding must use the same codes.
    numbered = frequent_values.select(
        *columns, monotonically_increasing_id().alias("_code")
    )
    dictionary = rows.sparkSession.createDataFrame(numbered.toArrow(), numbered.schema)
    codes = broadcast(dictionary.select("_code", values.alias("_common")))

    joined = rows.join(codes, values == col("_common"), "left")
    encoded = joined.withColumn("_rare", when(isnull("_code"), values)).drop(
        "_common", *columns
    )
    decoded_columns = {
        column: coalesce("_common", "_rare")[column] for column in columns
    }
    return (
        transform(encoded)
        .join(codes, "_code", "left")
        .withColumns(decoded_columns)
        .drop("_code", "_common", "_rare")
    )
