"""Import samples and cells from an external database through any Spark data source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, raise_error

from gaugefold.operators.latest import latest_per_key
from gaugefold.sources.foreign import conform_to_schema
from gaugefold.sources.keyed_table import WriteResult
from gaugefold.sources.layout import TableSpec
from gaugefold.sources.tables import Store


def import_rows(store: Store, spec: TableSpec, df: DataFrame) -> WriteResult:
    """Upsert external rows, matching columns by name. A null key column fails the whole import.

    Rows are deduplicated by key, ordered by the table's version columns and then by their values,
    so the result is deterministic.
    """
    not_null_keys = {
        name: coalesce(name, raise_error(f"A row for {spec.name} has no {name}."))
        for name in spec.key
    }
    value_cols = [
        name for name in spec.schema.names if name not in (*spec.key, *spec.version)
    ]
    validated = conform_to_schema(df, spec).withColumns(not_null_keys)
    return store.table(spec).upsert(
        latest_per_key(validated, spec.key, [*spec.version, *value_cols])
    )
