"""Column roles for a classification dataset."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import BooleanType, IntegralType, NumericType

from propensity.functions.values import (
    to_binary_flag,
    sql_is_finite,
    sql_name,
    sql_text,
)

# Maps categorical column names to their ordered levels.
Levels = Mapping[str, tuple[str, ...]]


@dataclass(frozen=True)
class Layout:
    """Defines a table's id, label, predictor and sample weight columns, and its missing-value rules.

    A value is *missing* if it is null, NaN, infinite, or a category outside its column's declared
    levels. A row is *scorable* if no predictor is missing, and *complete* if it also has a label.
    A *level* is a category value as a string, with flags encoded as 0 and 1.

    Attributes:
        id: Unique, non-null key column.
        label: Target column, boolean or 0/1.
        numeric: Numeric predictor columns.
        categorical: Categorical predictor columns, holding strings, integer codes or flags.
        flags: The categorical predictors that hold booleans or 0/1.
        declared: Ordered levels for each categorical predictor that has a fixed set of them.
        weight: Optional sample weight column.
    """

    id: str
    label: str
    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    declared: Levels = field(default_factory=dict)
    weight: str | None = None

    @classmethod
    def from_note(cls, metadata: Mapping[str, Any]) -> "Layout":
        """Build a layout from its JSON-decoded fields."""
        column_groups = {
            name: tuple(metadata[name]) for name in ("numeric", "categorical", "flags")
        }
        declared = {
            name: tuple(levels) for name, levels in metadata["declared"].items()
        }
        return cls(**{**metadata, **column_groups, "declared": declared})

    @property
    def predictors(self) -> tuple[str, ...]:
        """All predictor columns, numeric first and then categorical."""
        return self.numeric + self.categorical

    @property
    def measurements(self) -> tuple[str, ...]:
        """The numeric predictor columns, plus the sample weight column if there is one."""
        return (*self.numeric, self.weight) if self.weight else self.numeric

    def check(self, df: DataFrame) -> DataFrame:
        """Validate the schema and return ``df``. Raise ``ValueError`` if a column is missing or has the wrong type."""
        types = {column.name: column.dataType for column in df.schema}
        missing = [
            name
            for name in (self.id, *self.measurements, *self.categorical, self.label)
            if name not in types
        ]
        if missing:
            raise ValueError(f"the table lacks the columns {missing}")
        type_mismatches = [
            name
            for name in self.measurements
            if not isinstance(types[name], NumericType)
        ]
        type_mismatches += [
            name
            for name in (*self.flags, self.label)
            if not isinstance(types[name], BooleanType | IntegralType)
        ]
        if type_mismatches:
            raise ValueError(f"the columns {type_mismatches} have the wrong type")
        return df

    def sql_is_present(self, name: str) -> str:
        """Return a SQL predicate that is true if and only if the column's value is not missing."""
        if name in self.measurements:
            return sql_is_finite(name)
        if name in self.declared:
            return f"{self.sql_level(name)} IN ({', '.join(map(sql_text, self.declared[name]))})"
        return f"{sql_name(name)} IS NOT NULL"

    def sql_level(self, name: str) -> str:
        """Return a SQL expression that casts a categorical column to its string level."""
        if name in self.flags or name == self.label:
            return f"string(int({sql_name(name)}))"
        return f"string({sql_name(name)})"

    def level(self, name: str) -> Column:
        """Cast a categorical column to its string level."""
        return expr(self.sql_level(name))

    def all_present(self, *names: str) -> Column:
        """Return a predicate that is true if none of the columns is missing, and false or null otherwise."""
        return expr(" AND ".join(map(self.sql_is_present, names)))

    def missing_names(self, *names: str) -> Column:
        """Return an array of the given column names whose values are missing in each row."""
        name_exprs = ", ".join(
            f"if({self.sql_is_present(name)}, NULL, {sql_text(name)})" for name in names
        )
        return expr(f"array_compact(array({name_exprs}))")

    def scorable(self) -> Column:
        """Return a predicate for rows that can be scored, with no missing predictors."""
        return self.all_present(*self.predictors)

    def complete(self) -> Column:
        """Return a predicate for rows usable in training, with no missing predictors or label."""
        return self.all_present(*self.predictors, self.label)

    def unlabelled(self) -> Column:
        """Return a predicate for scorable rows with a null label."""
        return self.scorable() & col(self.label).isNull()

    def outcome(self) -> Column:
        """Return the label as 1 or 0."""
        return to_binary_flag(self.label)
