"""Fixed-effects models with a separate intercept for each group of periods.

Centring each period on its group's means removes the group intercepts from the fit. Each intercept
is then recovered as the group's mean revenue minus its fitted channel effects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    element_at,
    first,
    map_from_entries,
    struct,
    transform,
    weekday,
    when,
)

from spendcurve import defaults
from spendcurve.functions.columns import clip_non_negative
from spendcurve.modelling import moments
from spendcurve.modelling.models import fit_moments
from spendcurve.operators.outcomes import filter_accepted
from spendcurve.operators.skew import join_segments
from spendcurve.sources.workspace import materialize


def fit_weekday_models(
    cells: DataFrame, by: Sequence[str] = (), alpha: float = defaults.RIDGE_ALPHA
) -> DataFrame:
    """Fit a model with weekday intercepts for each segment.

    Returns coefs, r2 and ``baselines``, a map from weekday (Monday = 1) to intercept.
    """
    keys = [*by, "weekday"]
    partials = moments.partial_moments(
        cells.withColumn("weekday", weekday("period") + 1), keys
    )
    weekday_moments = materialize(moments.merge_moments(partials, keys))
    fits = filter_accepted(fit_moments(moments.centred(weekday_moments), by, alpha))

    n, overall_mean = col("n"), col("overall")
    mean_revenue = element_at("mean", -1)
    within_ss = element_at("scatter", -1)
    effects = transform("channels", lambda name, i: col("coefs")[name] * col("mean")[i])
    weekday_fits = join_segments(weekday_moments, fits, by).withColumns(
        {
            "baseline": aggregate(
                effects, mean_revenue, lambda acc, effect: acc - effect
            ),
            "overall": F.sum(n * mean_revenue).over(Window.partitionBy(*by))
            / col("n_periods"),
        }
    )
    # r2 is relative to the overall mean, so variance between weekdays counts as explained.
    total_ss = F.sum(within_ss + n * F.pow(mean_revenue - overall_mean, 2))
    r2 = (
        when(F.sum(n) == 1, None)
        .when(
            total_ss <= F.sum(n * F.pow(moments.ROUNDING_TOLERANCE * overall_mean, 2)),
            1.0,
        )
        .otherwise(clip_non_negative(1 - first("sse") / total_ss))
    )
    return weekday_fits.groupBy(*by).agg(
        first("coefs").alias("coefs"),
        r2.alias("r2"),
        map_from_entries(collect_list(struct("weekday", "baseline"))).alias(
            "baselines"
        ),
    )


def fit_pooled_models(
    members: DataFrame, by: Sequence[str], alpha: float = defaults.RIDGE_ALPHA
) -> DataFrame:
    """Fit shared coefficients per group, returning coefs, n_members, n_periods and rmse.

    ``members`` has one row of merged moments per member, including its group's ``by`` columns.
    """
    members = materialize(members)
    fits = filter_accepted(
        fit_moments(moments.combine_moments(moments.centred(members), by), by, alpha)
    )
    member_counts = members.groupBy(*by).agg(count("*").alias("n_members"))
    return join_segments(fits, member_counts, by).selectExpr(
        *by, "coefs", "n_members", "n_periods", "sqrt(sse / n_periods) AS rmse"
    )
