"""Helper for avoiding repeated evaluation of a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` so that it is evaluated only once per row. Intended for use in `withColumn`.

    Predicate pushdown inlines a column's expression into every filter on it, which would repeat an
    expensive parse or hash. A generator acts as an optimizer barrier.
    """
    return F.explode(F.array(expr))
