"""Deterministic rounding of means and ratios, independent of row order.

Decisions depend on rounded values, so a mean of exactly 3.585 must round the same way whether floating-point
error leaves its sum slightly high or low. A value within the relative tolerance ``NOISE_TOLERANCE`` of a tie
is treated as that tie. Monetary amounts are decimals and are rounded with ``bround`` instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOISE_TOLERANCE = 1e-12
# Upper bound on the floating-point error of a few operations on doubles between 0 and 1.
PRECISION_TOLERANCE = 1e-15


def _round_and_unscale(scaled: Column, places: int) -> Column:
    # Adding zero turns -0.0 into 0.0.
    return F.rint(scaled) / 10.0**places + 0.0


def round_double(value: Column, places: int) -> Column:
    """Round a double with no tie tolerance, for formulas where near-ties reflect real differences."""
    return _round_and_unscale(value * 10.0**places, places)


def round_with_tiebreak(value: Column, offset: Column, places: int) -> Column:
    """Round half to even a value between 0 and 1 that includes an ``offset``, which may be below double precision.

    If the value would be a tie without the offset, the sign of the offset breaks the tie.
    """
    tie = F.floor(value * 10.0**places) + 0.5
    is_tie = F.abs(value - offset - tie / 10.0**places) < PRECISION_TOLERANCE
    return _round_and_unscale(
        F.when(is_tie, tie + F.signum(offset) / 4).otherwise(value * 10.0**places),
        places,
    )


def mean_amount(col_name: str) -> Column:
    """Return the mean of a monetary column, rounded half away from zero to the cent using exact arithmetic."""
    rounding_offset = f"if(sum({col_name}) < 0, -count({col_name}), count({col_name}))"
    return F.expr(
        f"(sum({col_name}) * 200 + {rounding_offset}) DIV nullif(2 * count({col_name}), 0) / 100"
    )


def half_away(value: Column, places: int) -> Column:
    """Round a double half away from zero."""
    return _round_and_unscale(value * (10.0**places * (1 + NOISE_TOLERANCE)), places)


def half_even(value: Column, places: int) -> Column:
    """Round a double half to even (banker's rounding)."""
    # The two results differ only at a tie, in which case their mean is exactly the tie value.
    half_up = F.rint(value * (10.0**places * (1 + NOISE_TOLERANCE)))
    half_down = F.rint(value * (10.0**places * (1 - NOISE_TOLERANCE)))
    return _round_and_unscale((half_up + half_down) / 2, places)
