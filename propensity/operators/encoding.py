"""Categorical level indexing and numeric feature encoding."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    concat,
    count,
    expr,
    lit,
    nullifzero,
    when,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, IntegralType

from propensity.functions.values import index_in, sql_name, explode_rows
from propensity.layout import Layout, Levels
from propensity.operators.ranking import add_row_numbers
from propensity.operators.rows import join_group_stats
from propensity.runtime import collect_bounded, local_table

# Maximum total number of levels, across all columns, to encode with a projection instead of joins.
MAX_INLINE_LEVELS = 50_000

# A model stores one entry per level and must fit in each task's memory.
MAX_MODEL_LEVELS = 1_000_000

# Sort keys that put the output of ``count_levels`` in level order.
LEVEL_ORDER = ("code", "level")


def count_levels(
    df: DataFrame, layout: Layout, columns: Sequence[str] | None = None
) -> DataFrame:
    """Count the rows per level of each categorical column in a single scan.

    Returns ``column_name``, ``level``, ``code``, the row count ``n``, the per-class counts ``n_positive``
    and ``n_negative``, and the level's minimum row id, ``first_id``. ``code`` is the level's declared
    position or its numeric value; free-text levels have a null code and sort by code point. Missing
    values are excluded per column.
    """
    columns = layout.categorical if columns is None else columns
    null_code = lit(None).cast("long")
    null_text = lit(None).cast("string")

    def build_level_keys(name: str) -> dict[str, Column]:
        if name in layout.declared:
            position = index_in(layout.declared[name], layout.level(name)).cast("long")
            return {
                "code": nullifzero(position),
                "text": when(position > 0, layout.level(name)),
            }
        if isinstance(df.schema[name].dataType, BooleanType | IntegralType):
            return {"code": col(name).cast("long"), "text": null_text}
        return {"code": null_code, "text": layout.level(name)}

    exploded_levels = explode_rows(
        {"column_name": name, **build_level_keys(name)} for name in columns
    )
    unpivoted_df = df.select(
        col(layout.id).alias("_id"), layout.outcome().alias("_label"), exploded_levels
    )
    counts_df = unpivoted_df.groupBy("column_name", "code", "text").agg(
        count("*").alias("n"),
        expr("count_if(_label = 1) AS n_positive"),
        expr("count_if(_label = 0) AS n_negative"),
        F.min("_id").alias("first_id"),
    )
    return (
        counts_df.withColumn("level", expr("coalesce(text, string(code))"))
        .dropna(subset="level")
        .drop("text")
    )


def build_level_table(df: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per categorical predictor and level, with its 1-based ``level_no`` and row count ``n``.

    Declared levels are included even if unused. There is no limit on cardinality.
    """
    return number_levels(count_levels(df, layout), layout)


def number_levels(counts_df: DataFrame, layout: Layout) -> DataFrame:
    """Build the level table (see ``build_level_table``) from the output of ``count_levels``."""
    declared_rows = [
        (name, level, code, 0)
        for name in layout.declared
        for code, level in enumerate(layout.declared[name], 1)
    ]
    declared_df = local_table(
        counts_df.sparkSession,
        declared_rows,
        "column_name string, level string, code long, n long",
    )
    counts_df = counts_df.select(declared_df.columns).union(declared_df)
    counts_df = counts_df.groupBy("column_name", *LEVEL_ORDER).agg(
        F.sum("n").alias("n")
    )
    numbered_df = add_row_numbers(counts_df, ["column_name"], LEVEL_ORDER, "level_no")
    return numbered_df.select("column_name", "level", col("level_no").cast("int"), "n")


def encode_levels(
    df: DataFrame,
    layout: Layout,
    levels_df: DataFrame,
    max_inline: int = MAX_INLINE_LEVELS,
) -> DataFrame:
    """Add ``<column>_no`` for each categorical predictor from a level table; unknown levels map to null.

    A small table is inlined as a projection. A large one is joined, with frequent levels kept out of the shuffle.
    """
    level_rows = (
        levels_df.select("column_name", "level_no", "level")
        .limit(max_inline + 1)
        .collect()
    )
    if len(level_rows) <= max_inline:
        levels = _group_levels(
            layout, [(name, level) for name, _, level in sorted(level_rows)]
        )
        return df.withColumns(
            {
                f"{name}_no": nullifzero(index_in(levels[name], layout.level(name)))
                for name in levels
            }
        )
    for name in layout.categorical:
        lookup_df = levels_df.filter(col("column_name") == name).select(
            "level", "n", "level_no"
        )
        keyed_df = df.withColumn("_level", layout.level(name))
        df = join_group_stats(
            keyed_df,
            lookup_df.toDF("_level", "_n", f"{name}_no"),
            ["_level"],
            "_n",
            "left",
        )
        df = df.drop("_level", "_n")
    return df


def fit_levels(df: DataFrame, layout: Layout) -> Levels:
    """Collect the ordered levels of each categorical predictor for use in a model."""
    pairs = [
        (name, level) for name, levels in layout.declared.items() for level in levels
    ]
    undeclared = [name for name in layout.categorical if name not in layout.declared]
    if undeclared:
        observed_df = count_levels(df, layout, undeclared).select(
            "column_name", zeroifnull("code"), "level"
        )
        rows = collect_bounded(
            observed_df,
            MAX_MODEL_LEVELS,
            "category levels, which one model cannot hold",
        )
        pairs += [(name, level) for name, _, level in sorted(rows)]
    return _group_levels(layout, pairs)


def count_features(df: DataFrame, layout: Layout) -> int:
    """Count the features that a ``Design`` fitted on ``df`` would have, with no limit on cardinality."""
    cardinalities = (
        dict(count_levels(df, layout).groupBy("column_name").count().collect())
        if layout.categorical
        else {}
    )
    cardinalities |= {name: len(levels) for name, levels in layout.declared.items()}
    widths = [
        max(cardinalities.get(name, 0) - min(index, 1), 0)
        for index, name in enumerate(layout.categorical)
    ]
    return len(layout.numeric) + sum(widths)


def _group_levels(layout: Layout, pairs: Sequence[tuple[str, str]]) -> Levels:
    return {
        name: tuple(level for column, level in pairs if column == name)
        for name in layout.categorical
    }


def encode_predictors(layout: Layout, levels: Levels) -> list[Column]:
    """Encode numeric predictors as doubles and categoricals as their 1-based index in ``levels``, or 0 if absent."""
    numeric_cols = [
        expr(f"double({sql_name(name)}) AS {sql_name(name)}") for name in layout.numeric
    ]
    return numeric_cols + [
        index_in(levels[name], layout.level(name)).alias(name)
        for name in layout.categorical
    ]


def encode_rows(
    df: DataFrame,
    layout: Layout,
    levels: Levels,
    weight: Column | None = None,
    extra_cols: Sequence[Column] = (),
) -> DataFrame:
    """Encode complete rows as numeric columns: the predictors, the 0/1 label, the weight and any ``extra_cols``."""
    return df.select(
        *encode_predictors(layout, levels),
        layout.outcome().alias("_label"),
        lit(1 if weight is None else weight).cast("double").alias("_weight"),
        *[column.alias(f"_extra_{index}") for index, column in enumerate(extra_cols)],
    )


@dataclass(frozen=True)
class Design:
    """Design matrix specification for linear and nearest-neighbour models: numeric predictors, then 0/1 indicators.

    There is no intercept column, so the first categorical predictor has an indicator for every
    level. Each subsequent one drops its first level, which serves as its baseline.
    """

    layout: Layout
    levels: Levels

    @classmethod
    def fit(cls, df: DataFrame, layout: Layout) -> "Design":
        """Learn the levels from ``df``. Call this before splitting, so that all splits have the same columns."""
        return cls(layout, fit_levels(df, layout))

    @classmethod
    def from_table(cls, levels_df: DataFrame, layout: Layout) -> "Design":
        """Load the levels from the stored output of ``build_level_table`` or ``to_table``."""
        selected_df = levels_df.select("column_name", "level_no", "level")
        rows = collect_bounded(
            selected_df,
            MAX_MODEL_LEVELS,
            "category levels, which one model cannot hold",
        )
        return cls(
            layout,
            _group_levels(layout, [(name, level) for name, _, level in sorted(rows)]),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per level, with its 1-based ``level_no``."""
        rows = [
            (name, level, level_no)
            for name, levels in self.levels.items()
            for level_no, level in enumerate(levels, 1)
        ]
        return local_table(
            spark, rows, "column_name string, level string, level_no int"
        )

    def knows_levels(self) -> Column:
        """Check that a scorable row has only known levels; ``compact`` would encode an unseen one as the baseline."""
        indices = [
            index_in(levels, self.layout.level(name))
            for name, levels in self.levels.items()
        ]
        return array_min(array(lit(1), *indices)) > 0

    @property
    def indicators(self) -> Levels:
        """The levels that have an indicator, per categorical predictor."""
        return {
            name: self.levels[name][min(index, 1) :]
            for index, name in enumerate(self.layout.categorical)
        }

    @property
    def widths(self) -> tuple[int, ...]:
        """The number of indicators for each categorical predictor."""
        return tuple(map(len, self.indicators.values()))

    @property
    def names(self) -> list[str]:
        """The ordered feature names: the predictor name if numeric, otherwise ``predictor=level``."""
        indicator_names = [
            f"{name}={level}"
            for name, levels in self.indicators.items()
            for level in levels
        ]
        return [*self.layout.numeric, *indicator_names]

    def compact(self) -> list[Column]:
        """Return the features as one column per predictor, the format used for caching and shuffling.

        Numeric values become doubles. A level becomes the 1-based index of its indicator, or 0 for the baseline.
        """
        return encode_predictors(self.layout, self.indicators)

    def feature_columns(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select one column per feature in ``names``, null where its predictor is missing, then ``extra_cols``."""
        layout = self.layout
        codes = [
            when(layout.all_present(name), code)
            for name, code in zip(layout.predictors, self.compact())
        ]
        pairs = [
            (name, code + 1)
            for name, width in zip(layout.categorical, self.widths)
            for code in range(width)
        ]
        indicators = [f"int({sql_name(name)} = {code})" for name, code in pairs]
        compact_df = df.select(*codes, *extra_cols).toDF(
            *layout.predictors, *extra_cols
        )
        expanded_df = compact_df.selectExpr(
            *map(sql_name, layout.numeric), *indicators, *map(sql_name, extra_cols)
        )
        return expanded_df.toDF(*self.names, *extra_cols)

    def matrix(self, df: DataFrame) -> DataFrame:
        """Return the id, the dense ``features`` array and the 0/1 ``label`` for scorable rows."""
        # One-hot encode each predictor by slicing a zero-padded array with a single 1, at an offset set by its code.
        one_hot_template = (
            "concat(array_repeat(0D, {0}), array(1D), array_repeat(0D, {0}))"
        )
        indicators = [
            F.slice(expr(one_hot_template.format(width)), width + 2 - col(name), width)
            for name, width in zip(self.layout.categorical, self.widths)
        ]
        compact_df = df.select(self.layout.id, self.layout.label, *self.compact())
        features = concat(array(*self.layout.numeric), *indicators)
        return compact_df.select(
            self.layout.id,
            features.alias("features"),
            self.layout.outcome().alias("label"),
        )
