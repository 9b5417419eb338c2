"""An approximate distinct-count sketch for sliding windows.

Each value is hashed to a coupon: one cell of a Flajolet-Martin bit matrix. The number of distinct
coupons grows only logarithmically with the cardinality, and is enough to estimate it well
(Lang, "Back to the Future: an Even More Nearly Optimal Cardinality Estimation Algorithm", 2017).
Unlike a HyperLogLog register, a coupon count can decrease when values leave a window.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    get,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

_LEVELS = 40
# Minimum number of coupons per register at which the closed-form estimate applies.
_CLOSED_FORM_FROM = 3


@dataclass(frozen=True)
class CouponSketch:
    """A Flajolet-Martin sketch with ``2 ** bits`` registers."""

    bits: int

    @classmethod
    def for_error(cls, relative_error: float) -> "CouponSketch":
        """Return the smallest sketch with relative standard error at most ``relative_error``."""
        if not 0.01 <= relative_error <= 0.5:
            raise ValueError("relative_error must lie between 0.01 and 0.5")
        return cls(math.ceil(2 * math.log2(math.log(2) / relative_error)))

    def coupon(self, value: Column) -> Column:
        """Hash a value to a coupon: a uniform register and a geometric level. Preserves nulls."""
        digest = xxhash64(value)
        register = digest.bitwiseAND(2**self.bits - 1)
        level_bits = shiftrightunsigned(digest, self.bits).bitwiseOR(2**_LEVELS)
        lowest_set_bit = level_bits.bitwiseAND(-level_bits)
        return when(value.isNotNull(), shiftleft(lowest_set_bit, self.bits) + register)

    def estimate(self, coupon_count: Column) -> Column:
        """Estimate the cardinality from the number of distinct coupons."""
        num_registers = 2**self.bits
        factor = num_registers * math.sqrt(2) / math.exp(np.euler_gamma)
        closed_form = F.round(factor * F.pow(2.0, coupon_count / num_registers)).cast(
            "bigint"
        )
        lookup_table = expr(f"array({', '.join(map(str, self._small_estimates()))})")
        return coalesce(get(lookup_table, coupon_count.cast("int")), closed_form)

    def _small_estimates(self) -> list[int]:
        """Compute estimates below the closed-form range by inverting the expected coupon count."""
        num_registers = 2**self.bits
        cardinalities = np.arange(2**_CLOSED_FORM_FROM * num_registers)
        probabilities = 0.5 ** np.arange(1, _LEVELS + 1) / num_registers
        expected = -num_registers * np.expm1(
            np.outer(cardinalities, np.log1p(-probabilities))
        ).sum(axis=1)
        coupon_counts = np.arange(_CLOSED_FORM_FROM * num_registers)
        return (
            np.rint(np.interp(coupon_counts, expected, cardinalities))
            .astype(int)
            .tolist()
        )
