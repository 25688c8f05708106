"""Column expressions for the exact binomial distribution, computed by direct summation."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from formcast.llm.words import let

_BISECTIONS = 40


def lower_tail(events: Column, trials: Column, rate: Column) -> Column:
    """Return the binomial CDF at ``events``, or 1 if ``events`` exceeds the expected count.

    This is the exact p-value for the null hypothesis that the true rate is at least ``rate``. The
    sum runs down from ``events`` and is truncated after about ``10 * sqrt(events)`` terms, by which
    point they are below e^-50 times the first term.
    """
    log_first_term = (
        _log_factorial(trials)
        - _log_factorial(events)
        - _log_factorial(trials - events)
        + events * F.log(rate)
        + (trials - events) * F.log1p(-rate)
    )

    def add_term(acc: Column, count: Column) -> Column:
        ratio = count * (1 - rate) / ((trials - count + 1) * rate)
        return _named_struct(term=acc.term * ratio, total=acc.total + acc.term)

    counts = F.sequence(
        events, F.greatest(events - F.ceil(10 * F.sqrt(events)) - 10, F.lit(0))
    )
    tail = F.aggregate(
        counts, _named_struct(term=F.exp(log_first_term), total=F.lit(0.0)), add_term
    ).total
    return F.when(events <= trials * rate, tail).otherwise(1.0)


def upper_bound(events: Column, trials: Column, alpha: Column) -> Column:
    """Return the one-sided Clopper-Pearson upper bound at significance level ``alpha`` < 1/2."""

    def bisect(interval: Column, _: Column) -> Column:
        return let(
            (interval.low + interval.high) / 2,
            lambda rate: F.when(
                lower_tail(events, trials, rate) <= alpha,
                _named_struct(low=interval.low, high=rate),
            ).otherwise(_named_struct(low=rate, high=interval.high)),
        )

    steps = F.sequence(F.lit(1), F.lit(_BISECTIONS))
    return F.aggregate(
        steps, _named_struct(low=F.lit(0.0), high=F.lit(1.0)), bisect
    ).high


def _log_factorial(n: Column) -> Column:
    """Return log(n!).

    For n > 20, n! overflows a long, so Stirling's series is used (accurate to 12 decimal places).
    """
    x = n.cast("double")
    corrections = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    series = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + corrections
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(series)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
