"""Exponential smoothing using only window functions.

The recurrence ``s[t] = decay * s[t-1] + x[t]`` unrolls to ``decay**t * sum(x[j] / decay**j)``, a running sum.
The powers would overflow on a long history, so it is split into blocks that keep them in range, and the decayed
totals of preceding blocks are carried over into each block. Every step reuses the partitioning by ticker, so no
extra shuffle or Python worker is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    struct,
    when,
)

from marketmood.functions.windows import trading_day_number

# Within a block, weights span this many orders of magnitude, centered on 1.
_BLOCK_ORDERS_OF_MAGNITUDE = 200
# Doubles span fewer orders of magnitude than this, so anything that has decayed further underflows to zero.
_DOUBLE_ORDERS_OF_MAGNITUDE = 640


@dataclass(frozen=True)
class DecayedSum:
    """An exponentially weighted running sum of a column per ticker, with a factor of ``decay`` per row."""

    source: str
    decay: float

    def __post_init__(self) -> None:
        if not 0 < self.decay < 1:
            raise ValueError(
                f"The decay must lie strictly between 0 and 1, not {self.decay}."
            )

    @property
    def name(self) -> str:
        """The name of the output column added by :func:`with_decayed_sums`."""
        return f"_{self.source}_decayed_{self.decay}".replace(".", "_")

    @property
    def column(self) -> Column:
        return col(self.name)


def with_decayed_sums(
    df: DataFrame, specs: Iterable[DecayedSum], initial_state_col: str | None = None
) -> DataFrame:
    """Add one column per decayed sum. The source columns must not contain nulls.

    ``initial_state_col`` is an optional array column with each distinct sum's initial value on the ticker's first row.
    """
    specs = list(dict.fromkeys(specs))
    log_decay_rates = [-math.log10(spec.decay) for spec in specs]
    block_size = max(1, int(_BLOCK_ORDERS_OF_MAGNITUDE / max(log_decay_rates)))
    lookback_blocks = math.ceil(
        _DOUBLE_ORDERS_OF_MAGNITUDE / (min(log_decay_rates) * block_size)
    )

    block_window = (
        Window.partitionBy("ticker", "_block")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lookback_window = (
        Window.partitionBy("ticker")
        .orderBy("_block")
        .rangeBetween(-lookback_blocks, -1)
    )
    row_in_block = col("_row") % block_size
    block_totals = when(
        row_in_block == block_size - 1, struct(*(spec.column for spec in specs))
    )

    def sum_within_block(spec: DecayedSum) -> Column:
        weight = F.pow(spec.decay, block_size // 2 - row_in_block)
        return F.sum(col(spec.source) * weight).over(block_window) / weight

    def compute_carryover(spec: DecayedSum) -> Column:
        totals = col("_totals")[spec.name]
        prior_sum = aggregate(
            totals, lit(0.0), lambda acc, total: acc * spec.decay**block_size + total
        )
        carryover = when(
            col("_block") > 0, prior_sum * F.pow(spec.decay, row_in_block + 1)
        ).otherwise(0.0)
        if initial_state_col is None:
            return carryover
        return carryover + coalesce(
            col(initial_state_col)[specs.index(spec)], lit(0.0)
        ) * F.pow(spec.decay, col("_row"))

    return (
        df.withColumn("_row", trading_day_number() - 1)
        .withColumn("_block", floor(col("_row") / block_size))
        .withColumns({spec.name: sum_within_block(spec) for spec in specs})
        .withColumn("_totals", collect_list(block_totals).over(lookback_window))
        .withColumns(
            {spec.name: spec.column + compute_carryover(spec) for spec in specs}
        )
        .drop("_row", "_block", "_totals")
    )
