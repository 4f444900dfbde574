"""Skew-resistant window operations over each key's ordered rows.

``Window.partitionBy("station_id")`` sends all rows of a station to one task, and a depot listed by every network can
account for a third of the history. A ``Series`` splits such hot keys into consecutive *slices* of similar size. Window
functions run within each slice; one summary row per slice then propagates results across slice boundaries. Other keys
are not split and cost the same as with a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dockpulse.functions import ColumnOrName, as_column, clock
from dockpulse.operators.skew import sample_hot_keys
from dockpulse.session import materialize

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowLookup:
    """A window computation over a key's other rows that can be evaluated per slice.

    ``scan`` applies the window function, either over a slice's rows or over a key's slices. ``summarise`` aggregates a
    slice to the value passed to other slices. ``combine`` merges the within-slice and cross-slice results.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous_row(*columns: ColumnOrName) -> WindowLookup:
    """Look up the previous row's columns as a struct; null on a key's first row."""
    return WindowLookup(
        F.struct(*columns),
        lambda value, window: F.lag(value).over(window),
        F.max_by,
        F.coalesce,
    )


def next_non_null(column: ColumnOrName) -> WindowLookup:
    """Look up the first non-null value after the current row, with unbounded lookahead."""
    return WindowLookup(
        as_column(column),
        scan=lambda value, window: F.call_function(
            "lead", value, F.lit(1), F.lit(None), F.lit(True)
        ).over(window),
        summarise=lambda value, order: F.min_by(
            value, F.when(value.isNotNull(), order)
        ),
        combine=F.coalesce,
    )


def sum_before(column: ColumnOrName) -> WindowLookup:
    """Look up the sum over all preceding rows; 0 on a key's first row."""
    return WindowLookup(
        as_column(column),
        scan=lambda value, window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        summarise=lambda value, _: F.sum(value),
        combine=lambda in_slice, cross_slice: F.coalesce(in_slice, F.lit(0))
        + F.coalesce(cross_slice, F.lit(0)),
    )


def max_before(column: ColumnOrName) -> WindowLookup:
    """Look up the maximum over all preceding rows; null on a key's first row."""
    return WindowLookup(
        as_column(column),
        scan=lambda value, window: F.max(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        summarise=lambda value, _: F.max(value),
        combine=F.greatest,
    )


@dataclass(frozen=True)
class _SliceAssignment:
    """Expressions for whether a row's key is hot, the row's slice if so, and all slices of the key. Other keys use slice 0."""

    is_busy: Column
    slice_of_row: Column
    slices_of_key: Column
    any_busy: bool = True


@dataclass(frozen=True)
class Series:
    """Rows that are ordered within keys, partitioned by key and slice.

    Key and order columns are non-null and together uniquely identify a row. Without keys, all rows form one sequence.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: _SliceAssignment
    is_cut: Column

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Series":
        """Build a series. ``df`` is read more than once, so it should be a plain scan, cached or materialized."""
        assignment = _slice_hot_keys(df, keys, order)
        return cls(
            df, tuple(keys), tuple(order), assignment, is_cut=assignment.is_busy
        )._holding(df)

    @classmethod
    def of_last_copies(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        version: str,
        size: int | None = None,
    ) -> "Series":
        """Build a series from about ``size`` rows, deduplicating on keys and order by keeping the highest ``version``.

        Hot keys are deduplicated before the shuffle, since duplicates of one row could overload a slice, and are
        materialized for the steps that need only hot keys. Other keys are deduplicated after it, so they are shuffled
        only once. In total, ``df`` is read three times: for the sample, for the hot keys and for the rest.
        """
        assignment = _slice_hot_keys(df, keys, order, size)
        sliced = df.where(~assignment.is_busy).withColumn(SLICE_COLUMN, F.lit(0))
        if assignment.any_busy:
            value_cols = [
                name for name in df.columns if name not in (*keys, *order, version)
            ]
            latest = [
                F.max(version).alias(version),
                *(F.max_by(name, version).alias(name) for name in value_cols),
            ]
            hot = (
                df.where(assignment.is_busy)
                .groupBy(*keys, *order)
                .agg(*latest)
                .withColumn(SLICE_COLUMN, assignment.slice_of_row)
            )
            sliced = sliced.unionByName(materialize(hot))
        sliced = sliced.repartition(*keys, SLICE_COLUMN)

        # Downstream windows reuse this sort order.
        window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order, version)
        is_superseded = reduce(
            and_, (F.lead(name).over(window).eqNullSafe(F.col(name)) for name in order)
        )
        sliced = (
            sliced.withColumn("_superseded", is_superseded)
            .where("NOT _superseded")
            .drop("_superseded", version)
        )
        # This predicate folds to false on the union's first branch, so plans that need only hot keys prune that branch.
        return cls(
            sliced,
            tuple(keys),
            tuple(order),
            assignment,
            is_cut=F.col(SLICE_COLUMN) > 0,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows as a plain DataFrame."""
        return self.sliced.drop(SLICE_COLUMN)

    def where(self, condition: Column) -> "Series":
        """Filter the series by a condition."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **columns: Column) -> "Series":
        """Add columns that depend only on the current row."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def join(self, lookup_df: DataFrame) -> "Series":
        """Inner join ``lookup_df``, which has one row per key, on the series keys.

        A hot key's lookup row is replicated to each of its slices, so the series is neither reshuffled nor skewed.
        """
        replicated = lookup_df.withColumn(
            SLICE_COLUMN, F.explode(self.cuts.slices_of_key)
        )
        return replace(
            self, sliced=self.sliced.join(replicated, [*self.keys, SLICE_COLUMN])
        )

    def look_up(self, **lookups: WindowLookup) -> "Series":
        """Add a column for each ``previous_row``, ``next_non_null``, ``sum_before`` or ``max_before`` lookup."""
        order = F.struct(*self.order)
        summaries = (
            self.sliced.where(self.is_cut)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(
                *(
                    lookup.summarise(lookup.value, order).alias(name)
                    for name, lookup in lookups.items()
                )
            )
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        cross_slice = {
            f"_outside_{name}": lookup.scan(F.col(name), summary_window)
            for name, lookup in lookups.items()
        }
        # Safe to broadcast: one row per hot-key slice, so at most about MAX_SAMPLE_ROWS regardless of input size.
        cross_slice_df = F.broadcast(summaries.withColumns(cross_slice).drop(*lookups))

        in_slice = {
            name: lookup.scan(lookup.value, self._window)
            for name, lookup in lookups.items()
        }
        combined = {
            name: lookup.combine(F.col(name), F.col(f"_outside_{name}"))
            for name, lookup in lookups.items()
        }
        joined = self.sliced.withColumns(in_slice).join(
            cross_slice_df, [*self.keys, SLICE_COLUMN], "left"
        )
        return replace(self, sliced=joined.withColumns(combined).drop(*cross_slice))

    def group_sums(self, group_cols: Sequence[str], **values: Column) -> DataFrame:
        """Add sums over all rows with the same key and ``group_cols``, which must be low-cardinality and non-null."""
        group_keys = [*self.keys, *group_cols]
        aliases = {name: f"_whole_{name}" for name in values}
        hot_key_sums = self.sliced.where(self.is_cut).groupBy(*group_keys)
        hot_key_sums = hot_key_sums.agg(
            *(F.sum(value).alias(aliases[name]) for name, value in values.items())
        )
        in_slice = {
            name: F.sum(value).over(Window.partitionBy(*group_keys, SLICE_COLUMN))
            for name, value in values.items()
        }
        # Safe to broadcast: there are at most MAX_SAMPLE_ROWS / HOT_KEY_SAMPLE_THRESHOLD hot keys.
        joined = self.sliced.withColumns(in_slice).join(
            F.broadcast(hot_key_sums), group_keys, "left"
        )
        return joined.withColumns(
            {name: F.coalesce(aliases[name], name) for name in values}
        ).drop(SLICE_COLUMN, *aliases.values())

    def trailing_sums(self, span: int, **values: Column) -> DataFrame:
        """Add rolling integer sums from ``span`` microseconds before each row up to and including that row.

        The series must be ordered by one time column. A sliding frame would re-aggregate a dense window for every row,
        so the sums are computed as differences of running totals. A hot key's window can span many slices, so each of
        its rows is added to the running total at its timestamp and subtracted just after ``span`` has elapsed.
        """
        (time_col,) = self.order
        time_window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy("_micros")

        def running_total(value: Column, offset: int) -> Column:
            return F.coalesce(
                F.sum(value).over(
                    time_window.rangeBetween(Window.unboundedPreceding, offset)
                ),
                F.lit(0),
            )

        rolling_sums = {
            name: running_total(value, 0) - running_total(value, -span - 1)
            for name, value in values.items()
        }
        regular = (
            self.where(~self.is_cut)
            .with_columns(_micros=clock.epoch_micros(time_col))
            .with_columns(**rolling_sums)
        )

        sign = F.col("_sign")
        events = self.where(self.is_cut).rows.withColumn(
            "_sign", F.explode(F.array(F.lit(1), F.lit(-1)))
        )
        events = events.withColumn(
            time_col,
            F.when(sign > 0, F.col(time_col)).otherwise(
                clock.add_micros(time_col, span + 1)
            ),
        )
        hot = (
            replace(self, order=(time_col, "_sign"))
            ._holding(events)
            .look_up(
                **{name: sum_before(value * sign) for name, value in values.items()}
            )
            .where(sign > 0)
            .with_columns(
                **{name: F.col(name) + value for name, value in values.items()}
            )
        )
        return regular.rows.drop("_micros").unionByName(hot.rows.drop("_sign"))

    def runs(
        self,
        value_cols: Sequence[str],
        max_gap: int | None = None,
        keep: Column | None = None,
    ) -> DataFrame:
        """Find maximal runs of consecutive rows with equal ``value_cols`` and gaps of at most ``max_gap`` microseconds.

        The series must be ordered by one time column. Each run has its keys and values, ``start_ts``, ``end_ts``,
        ``length`` (its row count) and ``next_ts`` (the following row's timestamp). ``keep`` filters runs on any of these
        columns except ``next_ts``, and is applied before the second shuffle wherever possible.
        """
        (time_col,) = self.order
        keep = F.lit(True) if keep is None else keep
        single_row_runs = self.sliced.withColumns(
            {
                "start_ts": F.col(time_col),
                "end_ts": F.col(time_col),
                "length": F.lit(1),
                "next_ts": F.lead(time_col).over(self._window),
                "_opens_slice": F.lag(time_col).over(self._window).isNull(),
            }
        )
        segments = self._join_pieces(
            single_row_runs, self._window, value_cols, max_gap, may_join=F.lit(True)
        )

        # Only a slice's first and last runs can cross its boundaries. Move them to slice -1 to merge them per key.
        at_edge = F.col("_opens_slice") | F.col("next_ts").isNull()
        segments = segments.where(at_edge | keep).withColumn(
            SLICE_COLUMN, F.when(at_edge, -1).otherwise(F.col(SLICE_COLUMN))
        )
        window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy("start_ts")
        segments = segments.withColumn(
            "next_ts", F.coalesce("next_ts", F.lead("start_ts").over(window))
        )
        merged_runs = self._join_pieces(
            segments, window, value_cols, max_gap, may_join=F.col("_opens_slice")
        )
        return merged_runs.where(keep).drop(SLICE_COLUMN, "_opens_slice")

    def _join_pieces(
        self,
        segments: DataFrame,
        window: WindowSpec,
        value_cols: Sequence[str],
        max_gap: int | None,
        may_join: Column,
    ) -> DataFrame:
        continues_run = may_join
        for name in value_cols:
            continues_run &= F.col(name).eqNullSafe(F.lag(name).over(window))
        if max_gap is not None:
            continues_run &= (
                clock.elapsed_micros(F.lag("end_ts").over(window), "start_ts")
                <= max_gap
            )
        return (
            segments.withColumn("_starts", F.when(continues_run, 0).otherwise(1))
            .withColumn(
                "_run",
                F.sum("_starts").over(window.rowsBetween(Window.unboundedPreceding, 0)),
            )
            .groupBy(*self.keys, SLICE_COLUMN, "_run", *value_cols)
            .agg(
                F.min("start_ts").alias("start_ts"),
                F.max("end_ts").alias("end_ts"),
                F.sum("length").alias("length"),
                F.max_by("next_ts", "end_ts").alias("next_ts"),
                F.max("_opens_slice").alias("_opens_slice"),
            )
            .drop("_run")
        )

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)

    def _holding(self, df: DataFrame) -> "Series":
        sliced = df.withColumn(
            SLICE_COLUMN, F.when(self.cuts.is_busy, self.cuts.slice_of_row).otherwise(0)
        )
        return replace(self, sliced=sliced.repartition(*self.keys, SLICE_COLUMN))


def _slice_hot_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], size: int | None = None
) -> _SliceAssignment:
    """Split each hot key into slices, using its sampled rows as range bounds.

    The bounds are embedded in the plan as literals, so every plan branch and retried task splits at the same rows.
    """
    is_hot, samples = sample_hot_keys(df, keys, *order, size=size)
    bounds = sorted({bound for _, bound in samples})
    if not bounds:
        return _SliceAssignment(
            F.lit(False), F.lit(0), F.array(F.lit(0)), any_busy=False
        )
    bounds_type = ArrayType(df.select(*keys, *order).schema)
    sorted_bounds = F.sort_array(
        F.from_json(F.lit(f"[{','.join(bounds)}]"), bounds_type)
    )

    def find_slice(
        target: Column, precedes: Callable[[Column, Column], Column]
    ) -> Column:
        return 1 + _binary_search(sorted_bounds, len(bounds), target, precedes)

    def extract_key(bound: Column) -> Column:
        return F.struct(*(bound[name].alias(name) for name in keys))

    first_slice = find_slice(
        F.struct(*keys), lambda bound, key: extract_key(bound) < key
    )
    last_slice = find_slice(
        F.struct(*keys), lambda bound, key: extract_key(bound) <= key
    )
    return _SliceAssignment(
        is_hot,
        slice_of_row=find_slice(
            F.struct(*keys, *order), lambda bound, row: bound <= row
        ),
        slices_of_key=F.when(is_hot, F.sequence(first_slice, last_slice)).otherwise(
            F.array(F.lit(0))
        ),
    )


def _binary_search(
    items: Column,
    size: int,
    target: Column,
    precedes: Callable[[Column, Column], Column],
) -> Column:
    """Count the elements that precede ``target`` in ``items``, a sorted array of length ``size``."""
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(size.bit_length()))))

    def search(value: Column) -> Column:
        def advance(position: Column, step: Column) -> Column:
            probe = position + step
            return F.when(
                (probe <= size) & precedes(F.get(items, probe - 1), value), probe
            ).otherwise(position)

        return F.aggregate(steps, F.lit(0), advance)

    # Wrap the target in a single-element array so it is evaluated once, not at every step. Coalesce marks the result as
    # non-nullable; otherwise a join on it would repeat the search in a null filter.
    return F.coalesce(F.transform(F.array(target), search)[0], F.lit(0))
