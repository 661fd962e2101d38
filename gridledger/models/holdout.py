"""Train/holdout split by plant, so that models are evaluated on unseen labels."""

from pyspark.sql import DataFrame

HOLD_OUT_EVERY = 5


def flag_holdout_rows(
    df: DataFrame, label_col: str, every: int | None = HOLD_OUT_EVERY
) -> DataFrame:
    """Flag the labelled rows of one in ``every`` plants as ``held_out``; ``None`` flags no rows.

    The split is by plant because a plant's rows are highly correlated, which would cause leakage.
    """
    holdout_condition = f"plant_id % {every:d} = 0" if every else "false"
    return df.selectExpr(
        "*", f"{label_col} IS NOT NULL AND {holdout_condition} AS held_out"
    )


def filter_training_rows(df: DataFrame, label_col: str) -> DataFrame:
    return df.filter(f"{label_col} IS NOT NULL AND NOT held_out")
