"""Holdout evaluation: fit on train, tune hyperparameters and the threshold on validation, report on test."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_xor, col, count, struct, when, xxhash64

from propensity.functions import metrics
from propensity.layout import Layout
from propensity.operators.cleaning import case_weight
from propensity.operators.encoding import Design
from propensity.operators.roc import auc
from propensity.operators.sampling import (
    DEFAULT_SEED,
    SPLITS,
    TEST,
    TRAIN,
    VALIDATION,
    split_column,
)
from propensity.operators.thresholds import ThresholdGrid, threshold_sweep
from propensity.runtime import cached, run_concurrently, ensure_parallelism

SPLIT_COLUMN = "split_name"


@dataclass(frozen=True)
class Holdout:
    """The complete rows of a table, cached with their ``split_name``. Create with ``holdout``.

    Attributes:
        rows: The layout's columns plus the split column.
        design: The feature specification, with levels fitted on the whole table.
        weight: The case weight for fitting, or None for unit weights.
        sizes: The number of rows in each split.
        prior: The positive rate in the train split.
        left_out: The number of rows dropped as incomplete.
        identity: A fingerprint that changes whenever the rows, their split or their weighting change.
    """

    rows: DataFrame
    design: Design
    weight: Column | None
    sizes: Mapping[str, int]
    prior: float
    left_out: int
    identity: tuple

    @property
    def layout(self) -> Layout:
        """The column roles."""
        return self.design.layout

    def part(self, *splits: str) -> DataFrame:
        """Return the rows in the given splits."""
        return self.rows.filter(col(SPLIT_COLUMN).isin(*splits))


@contextmanager
def holdout(
    df: DataFrame, layout: Layout, use_weights: bool = False, seed: int = DEFAULT_SEED
) -> Iterator[Holdout]:
    """Split the complete rows of ``df`` 56/24/20 and cache them for the duration of the ``with`` block."""
    columns = [
        layout.id,
        *layout.predictors,
        layout.label,
        *([layout.weight] if use_weights else []),
    ]
    weight = case_weight(layout, use_weights)
    complete_df = layout.check(df).filter(layout.complete()).select(columns)
    split_expr, design, total_rows = run_concurrently(
        df.sparkSession,
        lambda: split_column(complete_df, layout.id, seed=seed),
        lambda: Design.fit(df, layout),
        df.count,
    )
    with cached(
        ensure_parallelism(complete_df, layout.id).withColumn(SPLIT_COLUMN, split_expr)
    ) as split_df:
        agg_exprs = (
            count("*").alias("n"),
            avg(layout.outcome()).alias("prior"),
            bit_xor(xxhash64(*columns)),
        )
        split_stats = {
            row[SPLIT_COLUMN]: row
            for row in split_df.groupBy(SPLIT_COLUMN).agg(*agg_exprs).collect()
        }
        if TRAIN not in split_stats:
            raise ValueError("there are too few complete rows to train on")
        sizes = {
            name: split_stats[name].n if name in split_stats else 0 for name in SPLITS
        }
        fingerprint = design, sorted(map(tuple, split_stats.values()))
        yield Holdout(
            split_df,
            design,
            weight,
            sizes,
            split_stats[TRAIN].prior,
            total_rows - sum(sizes.values()),
            fingerprint,
        )


def build_holdout_report(
    scored_df: DataFrame,
    grid: ThresholdGrid | Column,
    by: Sequence[str] = (),
    auc_splits: Sequence[str] = (TEST,),
) -> DataFrame:
    """Tune each group's threshold on validation and report on test, using ``split_name``, ``score`` and ``label``.

    Returns one row per group that has both splits, with the train ``prior``, ``<split>_auc`` for each of
    ``auc_splits``, the ``threshold`` with the best validation F2 (the largest on ties), and the test confusion
    counts, ``f2`` and ``error_rate`` at that threshold. Test labels do not affect threshold selection.
    """

    def max_for_split(split: str, value: Column) -> Column:
        return F.max(when(col(SPLIT_COLUMN) == split, value))

    per_threshold_df = (
        threshold_sweep(scored_df, grid, [*by, SPLIT_COLUMN])
        .groupBy(*by, "threshold")
        .agg(
            max_for_split(VALIDATION, col("f_beta")).alias("merit"),
            max_for_split(TRAIN, metrics.positive_rate()).alias("prior"),
            *[
                max_for_split(TEST, col(cell)).alias(cell)
                for cell in metrics.CONFUSION_CELLS
            ],
        )
    )
    candidates_df = per_threshold_df.select(
        *by,
        struct("merit", "threshold", "prior", *metrics.CONFUSION_CELLS).alias("choice"),
    )
    auc_df = auc(
        scored_df.filter(col(SPLIT_COLUMN).isin(*auc_splits)), [*by, SPLIT_COLUMN]
    )
    auc_cols = [f"{split}_auc" for split in auc_splits]
    return (
        candidates_df.unionByName(auc_df, allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            F.max("choice").alias("choice"),
            *[
                max_for_split(split, col("auc")).alias(f"{split}_auc")
                for split in auc_splits
            ],
        )
        .filter("choice.merit IS NOT NULL AND choice.tp IS NOT NULL")
        .select(
            *by,
            "choice.prior",
            *auc_cols,
            "choice.threshold",
            *[f"choice.{cell}" for cell in metrics.CONFUSION_CELLS],
        )
        .withColumns({"f2": metrics.f_beta(), "error_rate": metrics.error_rate()})
    )
