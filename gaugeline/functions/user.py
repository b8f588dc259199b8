"""Base classes for user-defined scalar and table functions.

A function is an object, so its parameters are ordinary attributes. Call it with column names to use it in
an expression, or ``register`` it to call it by name from SQL. It works in both batch and streaming queries.

Implement it in SQL (``SqlScalarFunction``, ``SqlTableFunction``) where Spark's built-ins suffice, so that it
runs in the JVM. Otherwise implement it in Python, which receives rows in Arrow batches. A Python implementation
is not called for rows with a null argument: scalar functions return null and table functions return no rows.

To keep the rows for which a table function returns nothing, use ``lateral_join(..., outer=True)`` or write
``LEFT JOIN LATERAL name(column) ON true``. Without the ``ON`` clause, Spark drops those rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType


class UserFunction(ABC):
    """Base class for user-defined functions. ``argument_types`` defines the SQL signature."""

    argument_types: Sequence[str] = ("string",)

    @abstractmethod
    def __call__(self, *arguments: str) -> Column:
        """Apply the function to columns, given by name or as SQL expressions."""

    @abstractmethod
    def register(self, spark: SparkSession, name: str) -> None:
        """Register the function as ``name`` for SQL queries in the session."""

    def _declare(
        self,
        spark: SparkSession,
        name: str,
        return_type: str,
        build_body: Callable[..., str],
    ) -> None:
        arg_names = [
            f"argument_{position}" for position in range(len(self.argument_types))
        ]
        signature = ", ".join(
            f"{arg_name} {arg_type}"
            for arg_name, arg_type in zip(arg_names, self.argument_types)
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({signature}) RETURNS {return_type} RETURN {build_body(*arg_names)}"
        )


class ScalarFunction(UserFunction):
    """A Python function that returns one value of type ``result_type`` per input row."""

    result_type: str

    @abstractmethod
    def evaluate(self, *values: Any) -> Any:
        """Return the result for one input row."""

    def evaluate_batch(self, *columns: pa.Array) -> pa.Array | list:
        """Evaluate a batch row by row. Override to vectorize over Arrow arrays."""
        return _evaluate_rows(self.evaluate, columns)

    def __call__(self, *arguments: str) -> Column:
        return self._udf()(*map(F.expr, arguments))

    def register(self, spark: SparkSession, name: str) -> None:
        spark.udf.register(name, self._udf())

    def _udf(self):
        return make_arrow_udf(self.evaluate_batch, DataType.fromDDL(self.result_type))


class TableFunction(UserFunction):
    """A Python function that returns zero or more rows matching ``result_schema`` per input row.

    Pass a call to ``lateral_join``, or write ``FROM t, LATERAL name(column)`` in SQL.
    """

    result_schema: str

    @abstractmethod
    def evaluate(self, *values: Any) -> Iterable[tuple]:
        """Return the result rows for one input row."""

    def evaluate_batch(self, *columns: pa.Array) -> pa.Array | list:
        """Return one list of result rows per input row. Override to vectorize over Arrow arrays."""
        return _evaluate_rows(lambda *values: list(self.evaluate(*values)), columns)

    def __call__(self, *arguments: str) -> Column:
        return self._udf()(*map(F.expr, arguments))

    def register(self, spark: SparkSession, name: str) -> None:
        spark.udf.register(f"{name}_rows", self._udf())
        return_type = f"TABLE({self.result_schema})"
        self._declare(
            spark,
            name,
            return_type,
            lambda *arg_names: f"SELECT inline({name}_rows({', '.join(arg_names)}))",
        )

    def _udf(self):
        return make_arrow_udf(
            self.evaluate_batch, ArrayType(StructType.fromDDL(self.result_schema))
        )


class SqlScalarFunction(UserFunction):
    """A SQL function that returns one value of type ``result_type`` per input row."""

    result_type: str

    @abstractmethod
    def sql(self, *arguments: str) -> str:
        """Build the SQL expression from the given argument expressions."""

    def __call__(self, *arguments: str) -> Column:
        return F.expr(self.sql(*(f"({argument})" for argument in arguments))).cast(
            self.result_type
        )

    def register(self, spark: SparkSession, name: str) -> None:
        self._declare(spark, name, self.result_type, self.sql)


class SqlTableFunction(UserFunction):
    """A SQL function that returns zero or more rows matching ``result_schema`` per input row."""

    result_schema: str

    @abstractmethod
    def sql(self, *arguments: str) -> str:
        """Build a SQL expression that returns an array of structs from the given argument expressions."""

    def __call__(self, *arguments: str) -> Column:
        rows = F.expr(self.sql(*(f"({argument})" for argument in arguments)))
        return rows.cast(ArrayType(StructType.fromDDL(self.result_schema)))

    def register(self, spark: SparkSession, name: str) -> None:
        return_type = f"TABLE({self.result_schema})"
        self._declare(
            spark,
            name,
            return_type,
            lambda *arg_names: f"SELECT inline({self.sql(*arg_names)})",
        )


def make_arrow_udf(
    evaluate_batch: Callable[..., pa.Array | list], result_type: DataType
):
    """Wrap a function of Arrow arrays as a UDF. Unlike pandas, Arrow distinguishes NaN from null."""
    arrow_type = to_arrow_type(result_type)

    def user_function(*columns: pa.Array) -> pa.Array:
        return pa.array(evaluate_batch(*columns), arrow_type)

    return F.arrow_udf(user_function, result_type)


def _evaluate_rows(evaluate: Callable[..., Any], columns: Sequence[pa.Array]) -> list:
    rows = zip(*(column.to_pylist() for column in columns))
    return [None if None in values else evaluate(*values) for values in rows]
