"""Errors raised when a request or micro-batch is rejected before it has any side effects."""


class SchemaMismatchError(ValueError):
    """A result's columns do not match the sink's declared schema."""


class UpdatingResultError(ValueError):
    """An updating result was sent to an append-only sink."""


class UnsupportedQueryError(ValueError):
    """A SQL query cannot run on a stream in the requested mode."""


class ArrivalOrderError(ValueError):
    """A job that relies on arrival order received rows that precede those already processed."""


class UnknownColumnError(ValueError):
    """An expression references a column that does not exist in its table."""
