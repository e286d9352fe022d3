"""Roll up samples to hours, and each grain to its parent grains.

Every step is a plain grouped aggregation. Spark partially aggregates before the shuffle, so a hot
series, instance or hour causes no skew, and only the first step processes raw samples.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from gaugefold.functions.clock import ONE_HOUR, tumbling_window_start
from gaugefold.functions.grains import ENCLOSING_GRAIN, GRAINS, HOUR, Grain, by_grain
from gaugefold.functions.measures import (
    exceeds_source_measures,
    merge_measure_aggs,
    merge_measures_where,
    sample_measure_aggs,
)
from gaugefold.operators.membership import with_owner
from gaugefold.operators.selection import filter_minute_samples
from gaugefold.schemas import CELL, CELL_KEY, PROJECT_SERIES_KEY, SERIES_KEY

# Cell states during propagation: unchanged, recomputed, superseded, or recomputed but not applied.
_KEPT, _NEW, _OLD, _HELD = range(4)


def by_hour(samples: DataFrame, keys: Sequence[str] = SERIES_KEY) -> GroupedData:
    """Group by ``keys`` and clock hour, truncating ``time`` to the start of the hour."""
    return samples.groupBy(*keys, tumbling_window_start("time", ONE_HOUR).alias("time"))


def aggregate_hourly(samples: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Compute the four measures and ``sample_count`` per ``keys`` and clock hour."""
    return by_hour(samples, keys).agg(
        count("value").alias("sample_count"), *sample_measure_aggs()
    )


def as_cells(df: DataFrame, grain: Grain, *extra_cols: str) -> DataFrame:
    """Tag rows with a grain and select their columns in cell schema order."""
    return df.withColumn("time_period", lit(grain.tag)).select(*CELL.names, *extra_cols)


def build_hour_cells(samples: DataFrame, projects: DataFrame) -> DataFrame:
    """Aggregate minute samples into hour cells per owning project, dropping unowned instances."""
    return as_cells(
        with_owner(aggregate_hourly(filter_minute_samples(samples)), projects), HOUR
    )


def aggregate_by_grain(
    df: DataFrame, grain: Grain, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate rows per ``keys`` and ``grain`` bucket, and tag the result with the grain."""
    buckets = df.groupBy(*keys, grain.start("time").alias("time")).agg(*aggregates)
    return buckets.withColumn("time_period", lit(grain.tag))


def roll_up(children: DataFrame, grain: Grain) -> DataFrame:
    """Aggregate ``children``, which must be cells of the child grain, into cells of ``grain``.

    The average is the sum of the child averages divided by the nominal number of children. A year
    therefore weights its twelve months equally, regardless of their lengths.
    """
    merged = aggregate_by_grain(
        children, grain, PROJECT_SERIES_KEY, merge_measure_aggs()
    )
    nominal_avg = col("avg_value") / grain.divisor("time")
    return merged.withColumn("avg_value", nominal_avg).select(*CELL.names)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def build_coarser_grains(
    base: DataFrame,
    grain: Grain,
    rollup_fn: Callable[[DataFrame, Grain], DataFrame] = roll_up,
) -> DataFrame:
    """Build every grain above ``grain`` by applying ``rollup_fn`` to the level below it."""
    levels = {grain: base}
    for parent in GRAINS:
        if parent.child in levels:
            levels[parent] = rollup_fn(levels[parent.child], parent)
    del levels[grain]
    return union_all(levels.values())


def cascade(
    base: DataFrame,
    grain: Grain,
    rollup_fn: Callable[[DataFrame, Grain], DataFrame] = roll_up,
) -> DataFrame:
    """Union ``base`` with all coarser grains. Shuffles are reused, so the input is read once."""
    return base.unionByName(build_coarser_grains(base, grain, rollup_fn))


def explode_to_parent_keys(
    cells: DataFrame, parent_grains: Iterable[Grain]
) -> DataFrame:
    """Emit each cell under its own key and, flagged ``as_child``, under each given parent's key."""
    keys = [struct("time_period", "time", lit(False).alias("as_child"))] + [
        when(
            col("time_period") == grain.child.tag,
            struct(*grain.bucket("time"), lit(True).alias("as_child")),
        )
        for grain in parent_grains
    ]
    other_cols = [name for name in cells.columns if name not in ("time_period", "time")]
    exploded = cells.select(*other_cols, explode(array(keys)).alias("key"))
    return exploded.filter(isnotnull("key")).select(*other_cols, "key.*")


def propagate_changes(
    changed: DataFrame, stored: DataFrame, *, keep_history: bool
) -> DataFrame:
    """Recompute the ancestors of ``changed`` cells from all their children, new or stored.

    ``stored`` must contain at least the stored children of those ancestors. It is read once, and
    its rows are passed through to the level that needs them. The result also includes the changed
    cells above the hour grain.

    With ``keep_history``, ``stored`` must also contain the stored parents. A parent that is missing
    children and whose measures exceed what the remaining ones account for is flagged ``held``, and
    its ancestors use its stored measures.
    """
    superseded_keys = changed.select(*CELL_KEY, lit(_OLD).alias("state"))
    cells = stored.join(superseded_keys, list(CELL_KEY), "left").fillna(
        {"state": _KEPT}
    )
    cells = cells.unionByName(changed.withColumn("state", lit(_NEW)))
    for child_grain in ENCLOSING_GRAIN:
        cells = _recompute_parents(cells, child_grain, keep_history)
    state = col("state")
    return cells.filter(state.isin(_NEW, _HELD)).select(
        *CELL.names, (state == _HELD).alias("held")
    )


def _recompute_parents(
    cells: DataFrame, child_grain: Grain, keep_history: bool
) -> DataFrame:
    """Recompute parents that have a new child at ``child_grain``; pass all other cells through."""
    parent_grains = [grain for grain in GRAINS if grain.child == child_grain]
    exploded = explode_to_parent_keys(cells, parent_grains).filter(
        col("time_period") != HOUR.tag
    )
    divisor = by_grain(lambda grain: grain.divisor("time"), parent_grains)
    is_current_child = f"as_child AND state IN ({_KEPT}, {_NEW})"
    is_current_cell = f"NOT as_child AND state IN ({_KEPT}, {_NEW})"
    aggregated = exploded.groupBy(*CELL_KEY).agg(
        merge_measures_where(is_current_child).alias("after"),
        merge_measures_where(f"as_child AND state IN ({_KEPT}, {_OLD})").alias(
            "before"
        ),
        merge_measures_where(is_current_cell).alias("own"),
        merge_measures_where(f"NOT as_child AND state = {_HELD}").alias("refused"),
        expr(f"max(if({is_current_cell}, state, NULL)) AS own_state"),
        expr(
            f"max(if(NOT as_child AND state = {_HELD}, state, NULL)) AS refused_state"
        ),
        expr(f"bool_or(as_child AND state = {_NEW}) AS touched"),
        expr(f"count_if({is_current_child}) AS children"),
    )
    has_expired_children = (col("children") < divisor) & exceeds_source_measures(
        aggregated["own"], aggregated["before"], aggregated["after"]
    )
    flagged = aggregated.withColumns(
        {
            "held": has_expired_children if keep_history else lit(False),
            "after": aggregated["after"].withField(
                "avg_value", col("after.avg_value") / divisor
            ),
        }
    )
    versions_expr = f"""stack(2,
        if(touched, if(held, {_HELD}, {_NEW}), refused_state), if(touched, after, refused),
        if(touched AND NOT held AND own_state IS NOT NULL, {_OLD}, own_state), own
    ) AS (state, measures)"""
    unpivoted = flagged.selectExpr(*CELL_KEY, versions_expr).filter("state IS NOT NULL")
    return unpivoted.select(*CELL_KEY, "state", "measures.*")
