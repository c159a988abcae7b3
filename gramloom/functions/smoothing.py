"""The built-in smoothing formula, defined over the six counts of a trigram ``w1 w2 w3``::

    n1 = C(w3)   n2 = C(w2 w3)   n3 = C(w1 w2 w3)
    c0 = words   c1 = C(w2)      c2 = C(w1 w2)

    k(x) = (ln(x + 1) + 1) / (ln(x + 1) + 2),   k2 = k(n2),   k3 = k(n3)
    p = k3 * n3 / c2 + (1 - k3) * k2 * n2 / c1 + (1 - k3) * (1 - k2) * n1 / c0

The interpolation weight of a higher-order n-gram increases with its count (Thede and Harper,
1999). Weights vary across the candidates of a context, so their ``p`` values do not sum to 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, log, try_divide


def confidence_weight(count: Column) -> Column:
    """Return the interpolation weight ``k``, in [0.5, 1), for an n-gram seen ``count`` times."""
    log_count = log(count + 1)
    return (log_count + 1) / (log_count + 2)


def terms() -> dict[str, Column]:
    """Return the three terms of ``p`` from the counts, ``k2`` and ``k3``; null on zero division."""
    k2, k3 = col("k2"), col("k3")
    return {
        "trigram_term": try_divide(k3 * col("n3"), "c2"),
        "bigram_term": try_divide((1 - k3) * k2 * col("n2"), "c1"),
        "unigram_term": try_divide((1 - k3) * (1 - k2) * col("n1"), "c0"),
    }


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two counts, returning 0 if either is null or 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
