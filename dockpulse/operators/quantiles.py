"""Exact weighted quantiles over pre-aggregated counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.operators.series import Series, sum_before
from dockpulse.session import materialize


def weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
    *extra_aggs: Column
) -> DataFrame:
    """Return the total weight, any ``extra_aggs`` and the nearest-rank quantiles for each key.

    ``percentile_approx`` does not support weights, so every snapshot would have to go through the join that assigns
    its key. Ranking pre-aggregated values needs only a histogram, and is exact.
    """
    histogram = materialize(
        df.groupBy(*keys, value_col).agg(F.sum(weight_col).alias(weight_col))
    )
    totals = histogram.groupBy(*keys).agg(F.sum(weight_col).alias("_total"))
    ranked = (
        Series.of(histogram, keys, [value_col])
        .look_up(_below=sum_before(weight_col))
        .join(totals)
        .rows
    )
    quantile_aggs = [
        F.max(
            F.when(F.col("_below") / F.col("_total") < quantile, F.col(value_col))
        ).alias(name)
        for name, quantile in quantiles.items()
    ]
    return ranked.groupBy(*keys).agg(
        F.sum(weight_col).alias(weight_col), *extra_aggs, *quantile_aggs
    )
