"""Ordinary least squares from distributed aggregates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablestats.functions.names import col, quote


def least_squares(df: DataFrame, target: str, terms: Sequence[str]) -> DataFrame:
    """``term, estimate, std_error, t_value`` of the intercept and each term.

    Rows with a NULL in any used column are left out; all others weigh the same.  One aggregate gives the means
    and the co-moments around them, a second one the residuals, so neither suffers from large means.  What
    reaches the driver has the size of the number of terms squared.

    All values are NULL when there are no more rows than coefficients, or when these aren't unique because
    terms depend on each other.  ``t_value`` is NULL when the fit is perfect.
    """
    names = [*terms, target]
    rows = df.select(*[col(c).cast("double").alias(c) for c in names]).filter(" and ".join(f"{quote(c)} is not null" for c in names))
    moments = [F.covar_pop(col(a), col(b)) for i, a in enumerate(names) for b in names[: i + 1]]
    n, *found = rows.agg(F.count(F.lit(1)), *[F.avg(col(c)) for c in names], *moments).first()
    result = [("intercept", None, None, None), *[(t, None, None, None) for t in terms]]
    if n > len(terms) + 1:
        means, spread = np.array(found[: len(names)]), np.zeros((len(names), len(names)))
        spread[np.tril_indices(len(names))] = found[len(names) :]
        inner, cross = (spread + np.tril(spread, -1).T)[:-1, :-1], spread[-1, :-1]
        scale = np.sqrt(np.diag(inner))
        if (scale > 1e-12 * np.abs(means[:-1])).all() and (least := np.linalg.eigvalsh(inner / np.outer(scale, scale))[0]) > 1e-12:
            inverse = np.linalg.inv(inner / np.outer(scale, scale)) / np.outer(scale, scale)
            slopes = inverse @ cross
            estimates = np.append(means[-1] - slopes @ means[:-1], slopes)
            fitted = sum((F.lit(float(b)) * (col(t) - F.lit(float(m))) for b, t, m in zip(slopes, terms, means)), F.lit(float(means[-1])))
            squares = rows.agg(F.sum(F.pow(col(target) - fitted, 2))).first()[0]
            # The more alike the terms, the more of a perfect fit's residuals is rounding.
            noise = n * (1e-14 * max(abs(means[-1]), np.sqrt(spread[-1, -1]))) ** 2 / least
            variance = squares / (n - len(estimates)) if squares > noise else 0.0
            diagonal = np.append(1 + means[:-1] @ inverse @ means[:-1], np.diag(inverse)) / n
            errors = np.sqrt(variance * diagonal)
            result = [(name, float(b), float(e), float(b / e) if e else None) for (name, *_), b, e in zip(result, estimates, errors)]
    return df.sparkSession.createDataFrame(result, "term string, estimate double, std_error double, t_value double")
