"""Greedy one-to-one matching of sources and targets, nearest first.

The result is equivalent to scanning all pairs ordered by distance, source and target, and selecting each pair whose
endpoints are both unmatched. A pair can be confirmed as soon as all better-ranked pairs of both endpoints are
eliminated, so the matching runs in a few parallel passes over each unmatched point's nearest candidates. Unresolved
points carry over to the next pass.
"""

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions import geo
from dockpulse.operators.proximity import find_nearest_neighbours
from dockpulse.operators.series import Series, sum_before
from dockpulse.operators.skew import salted_join
from dockpulse.session import materialize, runs_on_executors

PARTNERS_PER_PASS = 32

_PAIR_COLUMNS = ("from_id", "to_id", "distance_m")


def match_nearest_first(points: DataFrame, radius_m: int) -> DataFrame:
    """Match sources to targets within the radius, returning ``from_id``, ``to_id`` and ``distance_m``.

    ``points`` has ``id``, ``place`` and the boolean ``gives`` (true for sources), and should be materialized.
    """
    unmatched = points.select("id", "place", "gives")
    matched = []
    while True:
        if (
            not unmatched.groupBy("gives", "place")
            .count()
            .where(F.col("count") > PARTNERS_PER_PASS)
            .isEmpty()
        ):
            matched.append(
                materialize(_match_mutual_nearest_places(unmatched, radius_m))
            )
            unmatched = materialize(_exclude_matched(unmatched, matched[-1]))

        candidates = materialize(
            _find_candidates(unmatched, PARTNERS_PER_PASS, radius_m)
        )
        if matched and candidates.isEmpty():
            return reduce(DataFrame.unionByName, matched)
        matched.append(materialize(_find_confirmed_pairs(candidates, radius_m)))
        unmatched = materialize(
            _exclude_matched(
                candidates.where(F.col("rank") == 1).select(*unmatched.columns),
                matched[-1],
            )
        )


def _find_candidates(points: DataFrame, k: int, radius_m: int) -> DataFrame:
    """Join each source to its ``k`` nearest targets, and each target to its ``k`` nearest sources."""
    query_points = points.withColumn("kind", ~F.col("gives"))
    neighbours = find_nearest_neighbours(
        query_points, points.withColumn("kind", F.col("gives")), k, radius_m
    )
    return salted_join(query_points, neighbours, ["kind", "place"], spread_by="id")


def _exclude_matched(points: DataFrame, pairs: DataFrame) -> DataFrame:
    return points.join(
        pairs.select(F.explode(F.array("from_id", "to_id")).alias("id")),
        "id",
        "left_anti",
    )


def _pair_id_columns() -> tuple[Column, Column]:
    """Return the ``from_id`` and ``to_id`` expressions for a candidate row."""
    is_source = F.col("gives")
    own = F.col("id")
    other = F.col("neighbour_id")
    return F.when(is_source, own).otherwise(other).alias("from_id"), F.when(
        is_source, other
    ).otherwise(own).alias("to_id")


def _find_confirmed_pairs(candidates: DataFrame, radius_m: int) -> DataFrame:
    """Return the confirmed pairs. Range partitioning balances tasks and co-locates nearby pairs where possible."""
    pairs = candidates.groupBy(*_pair_id_columns(), "distance_m").agg(
        F.max(F.when(F.col("gives"), F.col("rank")).otherwise(0)).alias("from_rank"),
        F.max(F.when(~F.col("gives"), F.col("rank")).otherwise(0)).alias("to_rank"),
        F.max_by("place", "gives").alias("place"),
    )
    partitioned = pairs.repartitionByRange(
        geo.grid_cell("place", 16 * (radius_m + 1)), "place", "from_id", "to_id"
    )
    ordered = partitioned.select(
        *_PAIR_COLUMNS, "from_rank", "to_rank"
    ).sortWithinPartitions("distance_m", "from_id", "to_id")
    return ordered.mapInPandas(
        _match_partition, "from_id bigint, to_id bigint, distance_m int"
    )


@runs_on_executors
def _match_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield pairs whose better-ranked alternatives were all eliminated in this partition. Rank 0 (unknown) never qualifies."""
    matched_ids: set[int] = set()
    eliminated: Counter[int] = Counter()
    for batch in batches:
        selected_indices = []
        for row_index, (from_id, to_id, _, from_rank, to_rank) in enumerate(
            batch.itertuples(index=False)
        ):
            if from_id in matched_ids or to_id in matched_ids:
                eliminated[from_id] += 1
                eliminated[to_id] += 1
            elif (
                eliminated[from_id] == from_rank - 1
                and eliminated[to_id] == to_rank - 1
            ):
                matched_ids.update((from_id, to_id))
                selected_indices.append(row_index)
        yield batch.iloc[selected_indices, : len(_PAIR_COLUMNS)]


def _match_mutual_nearest_places(points: DataFrame, radius_m: int) -> DataFrame:
    """Match points at places that are mutual nearest neighbours in one step, regardless of the number of points.

    Points at each place are ordered by id, and the n-th source is matched to the n-th target, stopping at the lowest id
    of any other equidistant place. Each place is identified by its lowest point id.
    """
    places = materialize(points.groupBy("gives", "place").agg(F.min("id").alias("id")))
    is_tied = F.min("distance_m") == F.max("distance_m")
    nearest_places = (
        _find_candidates(places, 2, radius_m)
        .groupBy("id", "gives")
        .agg(
            F.min_by("neighbour_id", "rank").alias("neighbour_id"),
            F.min("distance_m").alias("distance_m"),
            F.when(
                is_tied, F.max(F.when(F.col("rank") == 2, F.col("neighbour_id")))
            ).alias("rival_id"),
        )
    )
    members = salted_join(
        points.withColumnRenamed("id", "member"),
        places,
        ["gives", "place"],
        spread_by="member",
    )
    members = materialize(members.select("id", "member"))
    ranked = (
        Series.of(members, ["id"], ["member"])
        .look_up(turn=sum_before(F.lit(1)))
        .join(nearest_places)
        .rows
    )

    def side(is_source: bool) -> Column:
        return F.max(
            F.when(F.col("gives") == is_source, F.struct("member", "rival_id"))
        )

    def is_best_match(point: Column, candidate: Column) -> Column:
        return candidate.isNotNull() & (
            point.rival_id.isNull() | (candidate.member < point.rival_id)
        )

    pairs = ranked.groupBy(*_pair_id_columns(), "distance_m", "turn").agg(
        side(True).alias("giver"), side(False).alias("taker")
    )
    source, target = F.col("giver"), F.col("taker")
    mutual_pairs = pairs.where(
        is_best_match(source, target) & is_best_match(target, source)
    )
    return mutual_pairs.select(source.member, target.member, "distance_m").toDF(
        *_PAIR_COLUMNS
    )
