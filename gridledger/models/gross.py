"""Estimating gross from net generation, for values that no fresh feed can restate.

A plant uses up a steady share of what it generates, and that share depends on the fuel.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.domain import CLIPPED_GROSS, FACT_KEY
from gridledger.models.holdout import (
    HOLD_OUT_EVERY,
    flag_holdout_rows,
    filter_training_rows,
)
from gridledger.plans.selections import generating_fuels, filter_measured
from gridledger.schemas import TableProvider
from gridledger.scratch import materialize

# A gross value outside this multiple of the net value is taken for a typing error.
PLAUSIBLE_RATIOS = (0.5, 2)


def _compute_gross_to_net_ratios(fuels: DataFrame, training: DataFrame) -> DataFrame:
    """Gross over net per fuel; for a fuel without examples, that of its subcategory or of all."""
    low, high = PLAUSIBLE_RATIOS
    sums = (
        training.filter("net_generation > 0")
        .filter(
            f"known_gross BETWEEN {low} * net_generation AND {high} * net_generation"
        )
        .groupBy("fuel_id")
        .agg(expr("sum(known_gross) AS gross"), expr("sum(net_generation) AS net"))
    )
    pooled = [
        f"double(sum(gross) OVER ({group})) / sum(net) OVER ({group})"
        for group in ("PARTITION BY subcategory", "")
    ]
    ratio = f"coalesce(double(gross) / net, {', '.join(pooled)}, 1)"
    return fuels.join(sums, "fuel_id", "left").selectExpr(
        "fuel_id", f"{ratio} AS ratio"
    )


def estimate_gross(
    tables: TableProvider, hold_out_every: int | None = HOLD_OUT_EVERY
) -> DataFrame:
    """Every measured fact except storage with its ``known_gross``, if any, and an estimate."""
    known = filter_measured(tables["production"]).selectExpr(
        *FACT_KEY,
        "net_generation",
        f"nullif(gross_generation, {CLIPPED_GROSS}) AS known_gross",
    )
    facts = flag_holdout_rows(known, "known_gross", hold_out_every)
    # Written out, the one row per fuel is known to be small, and the facts need no shuffle.
    ratios = materialize(
        _compute_gross_to_net_ratios(
            generating_fuels(tables), filter_training_rows(facts, "known_gross")
        )
    )
    estimate = "greatest(net_generation, 0) * ratio AS estimated_gross"
    return facts.join(ratios, "fuel_id").selectExpr(*facts.columns, estimate)


def evaluate_holdout_error(estimates: DataFrame) -> DataFrame:
    """Total absolute error on held-out facts, beside that of taking net for gross."""
    return estimates.filter("held_out").selectExpr(
        "count(*) AS facts",
        "sum(abs(estimated_gross - known_gross)) AS model_error",
        "double(sum(abs(net_generation - known_gross))) AS baseline_error",
    )
