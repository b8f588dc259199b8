"""Conversions between units of measurement."""

import pyarrow as pa
import pyarrow.compute as pc

from gaugeline.functions.user import ScalarFunction


class LinearConversion(ScalarFunction):
    """Maps ``x`` to ``x * gain + shift``. For example, gain 1.8 and shift 32 convert Celsius to Fahrenheit."""

    argument_types = ("double",)
    result_type = "double"

    def __init__(self, gain: float, shift: float):
        self.gain = float(gain)
        self.shift = float(shift)

    def evaluate(self, value: float) -> float:
        return value * self.gain + self.shift

    def evaluate_batch(self, values: pa.Array) -> pa.Array:
        return pc.add(pc.multiply(values, self.gain), self.shift)
