"""Single-series lookups with partition pruning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from gaugefold.functions.clock import TimeRange
from gaugefold.functions.grains import Grain
from gaugefold.schemas import SAMPLE
from gaugefold.sources.tables import CELLS, SAMPLES, Store


def read_series(
    store: Store,
    instance_id: int,
    parameter_id: int,
    grain: Grain | None,
    window: TimeRange,
) -> DataFrame:
    """Read a series' cells at ``grain`` within ``window``, or its samples if ``grain`` is None.

    Rows are sorted newest first.
    """
    series_filter = (col("instance_id") == instance_id) & (
        col("parameter_id") == parameter_id
    )
    spec, columns = (CELLS, CELLS.schema.names) if grain else (SAMPLES, SAMPLE.names)
    results = store.read(
        spec, grain, [window.days], lambda df: df.filter(series_filter & window.holds())
    )
    return results.select(columns).orderBy(desc("time"))
