"""Distribution functions that Spark lacks."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = 1e-16  # terms below this share of the result no longer change it


def gamma_tails(shape: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that a gamma variable of scale 1 stays below ``x``, and that it exceeds it.

    The smaller tail is computed and the other one is its complement, so both keep their digits.
    ``shape`` is positive and ``x`` not negative.
    """
    lower = np.zeros(len(x))
    upper = np.ones(len(x))
    weight = np.zeros(len(x))
    some = x > 0
    log_gamma = np.array([math.lgamma(a) for a in shape[some]])
    weight[some] = np.exp(shape[some] * np.log(x[some]) - x[some] - log_gamma)

    left = some & (x < shape + 1)  # a power series
    a, y = shape[left], x[left]
    term = total = 1 / a
    while len(a) and (term > total * _EXACT).any():
        a = a + 1
        term = term * y / a
        total = total + term
    lower[left] = weight[left] * total
    upper[left] = 1 - lower[left]

    right = some & ~left  # a continued fraction, from its top down
    a, y = shape[right], x[right]
    b = y + 1 - a
    c, d = np.full(len(a), np.inf), 1 / b
    total, i = d, 0
    change = np.zeros(len(a))
    while len(a) and (np.abs(change - 1) > 4 * _EXACT).any():
        i += 1
        step = i * (a - i)
        b = b + 2
        d = 1 / (b + step * d)
        c = b + step / c
        change = c * d
        total = total * change
    upper[right] = weight[right] * total
    lower[right] = 1 - upper[right]
    return lower, upper


#: Wichura's algorithm AS 241: numerator and denominator, highest power first, for the middle, the tails and far out.
_QUANTILE = (
    ((2509.0809287301227, 33430.57558358813, 67265.7709270087, 45921.95393154987, 13731.69376550946, 1971.5909503065513, 133.14166789178438, 3.3871328727963665),
     (5226.495278852854, 28729.085735721943, 39307.89580009271, 21213.794301586597, 5394.196021424751, 687.1870074920579, 42.31333070160091, 1.0)),
    ((0.0007745450142783414, 0.022723844989269184, 0.2417807251774506, 1.2704582524523684, 3.6478483247632045, 5.769497221460691, 4.630337846156546, 1.4234371107496835),
     (1.0507500716444169e-09, 0.0005475938084995345, 0.015198666563616457, 0.14810397642748008, 0.6897673349851, 1.6763848301838038, 2.053191626637759, 1.0)),
    ((2.0103343992922881e-07, 2.7115555687434876e-05, 0.0012426609473880784, 0.026532189526576124, 0.29656057182850487, 1.7848265399172913, 5.463784911164114, 6.657904643501103),
     (2.0442631033899397e-15, 1.421511758316446e-07, 1.8463183175100548e-05, 0.0007868691311456133, 0.014875361290850615, 0.1369298809227358, 0.599832206555888, 1.0)),
)


def _ratio(part: int, r: Column) -> Column:
    above, below = (reduce(lambda total, c: total * r + c, terms[1:], F.lit(terms[0])) for terms in _QUANTILE[part])
    return above / below


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _lower_quantile(p: Column) -> Column:
    """The standard normal quantile of a probability of at most one half."""
    middle = _with(p - 0.5, lambda q: q * _ratio(0, 0.180625 - q * q))
    tail = _with(F.sqrt(-F.ln(p)), lambda r: -F.when(r <= 5, _ratio(1, r - 1.6)).otherwise(_ratio(2, r - 5)))
    return F.when(p <= 0, -math.inf).when(p >= 0.075, middle).otherwise(tail)


def _log_gamma(a: Column) -> Column:
    """Stirling's series ten places further up, where it is exact to the last digits."""
    z = a + 10
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7) + 1 / (1188 * z**9)
    return (z - 0.5) * F.ln(z) - z + math.log(2 * math.pi) / 2 + series - sum((F.ln(a + i) for i in range(1, 10)), F.ln(a))


def _smaller_tail(a: Column, x: Column) -> Column:
    """Of a gamma variable of shape ``a``: the probability below ``x`` if ``x < a + 1``, else that above it.

    As in :func:`gamma_tails`, with as many terms as the last digits need, a number that grows with the root of ``a``.
    """
    steps = lambda least: F.sequence(F.lit(1), (least + 9 * F.sqrt(a)).cast("int"))
    series = F.aggregate(
        steps(40),
        F.struct((1 / a).alias("term"), F.lit(0.0).alias("total")),
        lambda s, i: F.struct((s.term * x / (a + i)).alias("term"), (s.total + s.term).alias("total")),
        lambda s: s.total + s.term,
    )
    fraction = F.aggregate(F.reverse(steps(100)), x, lambda v, i: x + 2 * i - 1 - a + i * (a - i) / v)
    weight = F.exp(a * F.ln(x) - x - _log_gamma(a))
    return F.when(x <= 0, 0.0).when(x < a + 1, weight * series).otherwise(weight / fraction)


def gamma_normal_score(zero_share: Column, shape: Column, scale: Column, value: Column) -> Column:
    """The standard normal quantile of ``value`` under a distribution that is 0 with probability
    ``zero_share`` and otherwise gamma; null where an argument is null."""

    def score(v: Column) -> Column:
        def shares(tail: Column) -> Column:
            is_lower = v.x < v.a + 1
            lower, upper = F.when(is_lower, tail).otherwise(1 - tail), F.when(is_lower, 1 - tail).otherwise(tail)
            return F.struct((v.q + (1 - v.q) * lower).alias("below"), ((1 - v.q) * upper).alias("above"))

        return _with(
            _with(_smaller_tail(v.a, v.x), shares),
            lambda s: F.when(s.below < s.above, _lower_quantile(s.below)).otherwise(-_lower_quantile(s.above)),
        )

    given = F.struct(zero_share.alias("q"), shape.alias("a"), (value / scale).alias("x"))
    known = zero_share.isNotNull() & shape.isNotNull() & scale.isNotNull() & value.isNotNull()
    return F.when(known, _with(given, score))
