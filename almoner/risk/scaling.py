"""Feature standardization (z-scores).

MLlib's scaler divides by the sample standard deviation and maps a constant feature to 0 for every row, so the
statistics are computed here instead.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from almoner.risk.features import feature_names


@dataclass(frozen=True)
class Scaling:
    """Each feature's mean and population standard deviation, or ``None`` if it had no training values."""

    statistics: Mapping[str, tuple[float, float] | None]

    @classmethod
    def fit(cls, training_df: DataFrame) -> "Scaling":
        """Compute the statistics in a single pass. A constant feature is centred on its value and divided by 1."""
        names = feature_names(training_df)
        cast_exprs = map(_as_double, names)
        agg_exprs = (
            f"array(min({value}), max({value}), avg({value}), stddev_pop({value}))"
            for value in cast_exprs
        )
        summaries = training_df.selectExpr(*agg_exprs).first()
        statistics = dict.fromkeys(names)
        for name, (min_value, max_value, mean, stddev) in zip(names, summaries):
            if min_value is not None:
                statistics[name] = (
                    (min_value, 1.0) if min_value == max_value else (mean, stddev)
                )
        return cls(statistics)

    def sql(self, feature: str) -> str:
        """Return a SQL expression for the feature's z-score, which is null if the feature has no statistics."""
        if self.statistics[feature] is None:
            return "CAST(NULL AS double)"
        mean, stddev = self.statistics[feature]
        return f"({_as_double(feature)} - ({mean!r}D)) / {stddev!r}D"

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace every feature in ``df`` with its z-score."""
        return df.withColumns({name: expr(self.sql(name)) for name in self.statistics})


def _as_double(feature: str) -> str:
    return f"CAST(`{feature}` AS double)"
