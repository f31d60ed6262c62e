"""An optimizer barrier that prevents Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, inline, struct


def evaluate_once(**columns: Column | str) -> Column:
    """Wrap Columns or SQL expressions in a single-row generator for `select`, so each is evaluated once.

    The optimizer inlines a regular column's expression into every filter that references it, and the copies
    multiply across chained transformations. It cannot inline through a generator.
    """
    fields = (
        (expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    )
    return inline(array(struct(*fields)))
