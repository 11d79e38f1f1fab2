"""Normal and Student's t probabilities. Operands are column names or SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.sql import sql_double

# Rational approximation of the normal tail from Hart et al., "Computer Approximations" (1968),
# highest power first. Above _RATIONAL_APPROX_LIMIT, the continued fraction is more accurate.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
_RATIONAL_APPROX_LIMIT = 7
_CONTINUED_FRACTION_TERMS = 10

_QUADRATURE_POINTS = 32
_TAIL_CUTOFF_STDDEVS = 9


def normal_cdf(z: str) -> Column:
    """Evaluate the standard normal CDF at ``z``."""
    x = f"abs({z})"
    rational = f"{_polynomial_sql(_TAIL_NUMERATOR, x)} / {_polynomial_sql(_TAIL_DENOMINATOR, x)}"
    fraction = x
    for term in range(_CONTINUED_FRACTION_TERMS, 0, -1):
        fraction = f"({x} + {term} / {fraction})"
    scale = f"if({x} < {_RATIONAL_APPROX_LIMIT}, {rational}, 1 / sqrt(2 * pi()) / {fraction})"
    return F.expr(
        f"int(({z}) > 0) + if(({z}) > 0, -1, 1) * exp(-{x} * {x} / 2) * {scale}"
    )


def student_p_value(t: str, degrees_of_freedom: str) -> Column:
    """Return the two-sided p-value of a t-statistic, or null if ``degrees_of_freedom`` is below 1.

    Substituting ``t = sqrt(v) * tan(angle)`` turns the density into ``cos(angle) ** (v - 1)``, a
    smooth peak of known width that fixed-order Gauss-Legendre quadrature integrates for any ``v``.
    """
    v = f"double({degrees_of_freedom})"
    nodes, weights = np.polynomial.legendre.leggauss(_QUADRATURE_POINTS)
    points_json = json.dumps(np.column_stack([(nodes + 1) / 2, weights / 2]).tolist())

    def integrate_tail(start: str) -> str:
        width = f"least(pi() / 2 - {start}, {_TAIL_CUTOFF_STDDEVS} / sqrt({v}))"
        density = (
            f"exp((1 - {v}) / 2 * log1p(pow(tan({start} + node[0] * {width}), 2)))"
        )
        points = f"from_json('{points_json}', 'array<array<double>>')"
        return f"({width} * aggregate({points}, 0D, (area, node) -> area + node[1] * {density}))"

    angle = f"atan(abs({t}) / sqrt({v}))"
    return F.expr(
        f"CASE WHEN {v} >= 1 THEN {integrate_tail(angle)} / {integrate_tail('0')} END"
    )


def _polynomial_sql(coefficients: Sequence[float], x: str) -> str:
    return reduce(lambda acc, c: f"({acc} * {x} + {c})", map(sql_double, coefficients))
