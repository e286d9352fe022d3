"""Preserve cells whose source samples or child cells have expired.

Recomputing such a cell from the remaining data would overwrite its history with a partial
aggregate. A repair leaves it unchanged and records its recomputed measures in ``held_cells``.
"""

import logging

from pyspark.sql import DataFrame

from gaugefold.functions.grains import YEAR
from gaugefold.schemas import CELL, CELL_KEY
from gaugefold.sources.layout import TableSpec
from gaugefold.sources.tables import Store

logger = logging.getLogger(__name__)

HELD_CELLS = TableSpec("held_cells", CELL, CELL_KEY, time="time", slice_by=YEAR)


def report_held_cells(store: Store, recomputed: DataFrame) -> DataFrame:
    """Upsert cells flagged ``held`` into the report; remove the rest from it and return them."""
    report_table = store.table(HELD_CELLS)
    updated_cells = recomputed.filter("NOT held").select(*CELL.names)
    resolved_cells = report_table.read().join(updated_cells, list(CELL_KEY), "semi")
    if not report_table.upsert(
        recomputed.filter("held"), remove=resolved_cells
    ).rows.isEmpty():
        logger.warning(
            "Some cells have outlived their sources; see %s", report_table.folder.path
        )
    return updated_cells
