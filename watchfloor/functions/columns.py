"""General helpers for building column expressions that stay efficient after optimisation."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce, concat, exists, explode, lit, when


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters do not recompute it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which repeats
    a regex or JSON parse for every reference. It cannot push the filter below a generator.
    """
    return explode(array(value))


def try_predicate(spark: SparkSession, predicate: str) -> Column:
    """Evaluate an SQL predicate, returning false for rows where it is null or raises an error.

    Spark's ``try_`` functions each suppress errors from a single operation. This wraps the whole
    predicate in the underlying ``TryEval`` expression, which is not exposed in SQL.
    """
    parsed = spark._jsparkSession.sessionState().sqlParser().parseExpression(predicate)
    try_expr = getattr(spark._jvm, "org.apache.spark.sql.catalyst.expressions.TryEval")(
        parsed
    )
    condition = Column(
        getattr(spark._jvm, "org.apache.spark.sql.classic.ExpressionUtils").column(
            try_expr
        )
    )
    # Nesting it in a branch inside a lambda prevents constant folding and subexpression elimination.
    guarded = exists(array(lit(True)), lambda always_true: when(always_true, condition))
    return coalesce(guarded, lit(False))


def array_of_matches(candidates: Iterable[tuple[Column, Column]]) -> Column:
    """Return the values of the ``(condition, value)`` pairs whose condition is true, in order.

    Unlike ``filter`` with a lambda, this supports whole-stage code generation.
    """
    empty_array = array()
    return concat(
        *[
            when(condition, array(value)).otherwise(empty_array)
            for condition, value in candidates
        ]
    )


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in a mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]
