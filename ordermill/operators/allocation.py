"""Proportional allocation of integer amounts without rounding loss (largest remainder method)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.numbers import floor_divide
from ordermill.operators.ordered import OrderedRows, sum_before
from ordermill.operators.skew import HotKeys, SaltSpec, with_key_totals
from ordermill.scratch import materialize

_WIDE_DECIMAL = "decimal(19,0)"


def allocate(df: DataFrame, hot_keys: HotKeys, tiebreaker: str) -> DataFrame:
    """Add a `share` column that splits each key's `amount` across its rows by `weight`.

    `amount` must be an integer that is constant within a key. `weight` must be a non-negative
    integer; if all of a key's weights are 0, its rows are weighted equally. Shares are floored, and
    leftover units go to the largest remainders, with ties resolved by the lowest `tiebreaker`.

    Non-skewed keys need only window functions. Hot keys use a costlier, salted plan.
    """
    if not hot_keys:
        return _allocate_largest_remainder(df, hot_keys.key, tiebreaker, None)
    salt_spec = hot_keys.by(tiebreaker)
    materialized_df = materialize(df)
    is_hot = salt_spec.part_count() > 1
    non_skewed_df = _allocate_largest_remainder(
        materialized_df.filter(~is_hot), hot_keys.key, tiebreaker, None
    )
    return non_skewed_df.union(
        _allocate_largest_remainder(
            materialized_df.filter(is_hot), hot_keys.key, tiebreaker, salt_spec
        )
    )


def _allocate_largest_remainder(
    df: DataFrame, key: str, tiebreaker: str, salt_spec: SaltSpec | None
) -> DataFrame:
    total_weight = F.sum(F.col("weight").cast(_WIDE_DECIMAL))
    totals_df = with_key_totals(
        df, key, salt_spec, _weights=total_weight, _rows=F.count("*")
    )
    all_weights_zero = F.col("_weights") == 0
    share, remainder = _proportional_divmod(
        F.col("amount"),
        part=F.when(all_weights_zero, 1).otherwise(F.col("weight")),
        whole=F.when(all_weights_zero, F.col("_rows")).otherwise(F.col("_weights")),
    )
    floored_df = totals_df.select(
        *df.columns, share.alias("share"), (-remainder).alias("_shortfall")
    )

    ranked = OrderedRows.of(
        with_key_totals(floored_df, key, salt_spec, _given=F.sum("share")),
        group=[key],
        order=["_shortfall", tiebreaker],
        split=salt_spec is not None,
    ).with_running(_ahead=sum_before(F.lit(1)))
    extra_unit = (F.col("_ahead") < F.col("amount") - F.col("_given")).cast("int")
    return ranked.rows.select(*df.columns, (F.col("share") + extra_unit).alias("share"))


def _proportional_divmod(
    amount: Column, part: Column, whole: Column
) -> tuple[Column, Column]:
    """Return `divmod(amount * part, whole)`, falling back to decimals on long overflow."""
    long_args = F.try_multiply(amount, part), whole.try_cast("long")
    decimal_args = amount.cast(_WIDE_DECIMAL) * part.cast(_WIDE_DECIMAL), whole
    return tuple(
        F.coalesce(op(*long_args), op(*decimal_args)) for op in (floor_divide, F.pmod)
    )
