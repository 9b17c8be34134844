"""Spark ML stages that learn categorical levels at fit time and encode rows as indices or sparse vectors.

Use them in a ``Pipeline`` before any MLlib estimator. They are saved and loaded like any other stage::

    model = Pipeline(stages=[DesignVectorizer(layout), LogisticRegression(labelCol="y")]).fit(train)

An unseen level is never mapped to a known one. ``handleInvalid`` controls how rows with an unseen level or a
missing value are handled: ``error`` fails the job, ``skip`` drops the row, and ``keep`` retains it with nulls.
"""

import json
import time
from collections.abc import Sequence
from dataclasses import asdict, replace
from itertools import accumulate
from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasHandleInvalid
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    format_string,
    from_json,
    lit,
    raise_error,
    struct,
    to_json,
    transform,
    unwrap_udt,
    when,
)
from pyspark.sql.types import StructField, StructType

from propensity.functions.values import sql_name
from propensity.layout import Layout
from propensity.models.linear import MISSING, UNKNOWN_LEVEL
from propensity.operators.encoding import Design, encode_levels, build_level_table
from propensity.runtime import checkpoint_dataframe
from propensity.sources.folders import Folder

ENCODED_COLUMN = "encoded"
ERROR, SKIP, KEEP = "error", "skip", "keep"


class _SharedParams(HasHandleInvalid, DefaultParamsReadable):
    """Params shared by an estimator and its fitted model."""

    roles = Param(Params._dummy(), "roles", "the fields of the table's Layout")

    def __init__(self, layout: Layout | None = None, handleInvalid: str = ERROR):
        super().__init__()
        self.setHandleInvalid(handleInvalid)._set(roles=layout and asdict(layout))

    @property
    def layout(self) -> Layout:
        """The ``Layout`` that defines the column roles."""
        return Layout.from_note(self.getOrDefault(self.roles))

    def setHandleInvalid(self, value: str) -> Self:
        """Set ``handleInvalid`` to ``error``, ``skip`` or ``keep``."""
        if value not in (ERROR, SKIP, KEEP):
            raise ValueError(
                f"invalid rows are handled by {ERROR!r}, {SKIP!r} or {KEEP!r}, not by {value!r}"
            )
        return self._set(handleInvalid=value)


class _LevelTableModel(Model, _SharedParams, MLWritable):
    """A model backed by the output of ``build_level_table``, kept as a DataFrame so any cardinality can be saved."""

    table: DataFrame

    @classmethod
    def fitted(cls, estimator: _SharedParams, df: DataFrame) -> Self:
        """Learn the levels from all rows, including incomplete ones. Only the categorical columns are read."""
        layout = estimator.layout
        model = estimator._copyValues(cls())
        placeholder_cols = [lit(0).alias(name) for name in (layout.id, layout.label)]
        model.table = checkpoint_dataframe(
            build_level_table(df.select(*layout.categorical, *placeholder_cols), layout)
        )
        return model

    def write(self) -> MLWriter:
        """Return a writer that saves the ``levels`` table and the stage metadata, overwriting existing ones."""
        return _LevelTableModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for models saved with ``write``."""
        return _LevelTableModelReader(cls)

    def _coded(
        self, df: DataFrame, index_cols: Sequence[str], required_cols: Sequence[str]
    ) -> DataFrame:
        """Encode ``index_cols`` and apply ``handleInvalid`` to rows with unseen levels or missing ``required_cols``."""
        layout = self.layout

        def format_unseen_level(name: str) -> Column:
            is_unseen = layout.all_present(name) & col(f"{name}_no").isNull()
            return when(is_unseen, concat(lit(f"{name}="), layout.level(name)))

        status_if_complete = when(F.size("unseen_levels") > 0, UNKNOWN_LEVEL).otherwise(
            ENCODED_COLUMN
        )
        encoded_df = (
            encode_levels(
                df, replace(layout, categorical=tuple(index_cols)), self.table
            )
            .withColumn(
                "unseen_levels",
                array_compact(array(*map(format_unseen_level, index_cols))).cast(
                    "array<string>"
                ),
            )
            .withColumn(
                "status",
                when(layout.all_present(*required_cols), status_if_complete).otherwise(
                    MISSING
                ),
            )
        )
        if self.getHandleInvalid() == KEEP:
            return encoded_df
        error_details = (
            array_join(names, ", ")
            for names in (layout.missing_names(*required_cols), "unseen_levels")
        )
        error_expr = raise_error(
            format_string(
                "a row is missing [%s] and has the unseen levels [%s]", *error_details
            )
        )
        is_valid = when(col("status") == ENCODED_COLUMN, True)
        return encoded_df.filter(
            is_valid.otherwise(
                False if self.getHandleInvalid() == SKIP else error_expr.isNull()
            )
        )


class _LevelTableModelWriter(MLWriter):
    def __init__(self, model: _LevelTableModel):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        """Save the model. The metadata is truncated first and written last, so a partial save cannot be loaded."""
        model = self._model
        folder = Folder(self.sparkSession, path)
        metadata = {
            "class": f"{type(model).__module__}.{type(model).__name__}",
            "timestamp": round(1000 * time.time()),
            "sparkVersion": folder.spark.version,
            "uid": model.uid,
            "paramMap": {
                param.name: value for param, value in model.extractParamMap().items()
            },
            "defaultParamMap": {},
        }
        folder.write_bytes("metadata/part-00000", b"")
        model.table = folder.write("levels", checkpoint_dataframe(model.table))
        folder.write_bytes("metadata/part-00000", json.dumps(metadata).encode())


class _LevelTableModelReader(DefaultParamsReader):
    def load(self, path: str) -> _LevelTableModel:
        folder = Folder(self.sparkSession, path)
        if not folder.read_bytes("metadata/part-00000"):
            raise FileNotFoundError(f"{path} holds no completely saved encoder")
        model = super().load(path)
        model.table = folder.read("levels")
        return model


class LevelEncoder(Estimator, _SharedParams, DefaultParamsWritable):
    """Learns each categorical predictor's levels, in declared, numeric or code-point order."""

    def _fit(self, dataset: DataFrame) -> "LevelEncoderModel":
        return LevelEncoderModel.fitted(self, dataset)


class LevelEncoderModel(_LevelTableModel):
    """Adds ``<name>_no``, the 1-based level index of a categorical column, and ``<name>_flag``, a flag as 0 or 1.

    Both are doubles with nominal metadata, as MLlib's trees and one-hot encoder expect. ``unseen_levels`` lists the
    non-missing values not seen during fitting, as ``predictor=level``; flags are never unseen. ``status`` is
    ``missing`` if any categorical predictor is missing, else ``unknown_level`` if any is unseen, else ``encoded``.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        layout = self.layout
        cardinalities = dict(self.table.groupBy("column_name").count().collect())
        index_cols = [name for name in layout.categorical if name not in layout.flags]
        output_specs = {
            f"{name}_no": (f"{name}_no", cardinalities.get(name, 0) + 1)
            for name in index_cols
        }
        output_specs |= {f"{name}_flag": (name, 2) for name in layout.flags}
        nominal_cols = [
            col(source_col)
            .cast("double")
            .alias(
                name, metadata={"ml_attr": {"type": "nominal", "num_vals": n_values}}
            )
            for name, (source_col, n_values) in output_specs.items()
        ]
        encoded_df = self._coded(dataset, index_cols, layout.categorical)
        return encoded_df.select(
            *map(sql_name, encoded_df.drop(*output_specs).columns), *nominal_cols
        )


class DesignVectorizer(Estimator, _SharedParams, HasFeaturesCol, DefaultParamsWritable):
    """Learns the features of a ``Design``: the numeric predictors followed by level indicators."""

    def _fit(self, dataset: DataFrame) -> "DesignVectorizerModel":
        return DesignVectorizerModel.fitted(self, dataset)


class DesignVectorizerModel(_LevelTableModel, HasFeaturesCol):
    """Adds ``features``, a sparse vector with no explicit zeros and with all feature names in the column metadata.

    A vector has at most one entry per predictor, regardless of cardinality. It is null for rows that are kept
    despite a missing predictor or an unseen level. No Python code runs on the executors.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        layout = self.layout
        features_col = self.getFeaturesCol()
        design = Design.from_table(self.table, layout)
        n_numeric = len(layout.numeric)
        # Align each predictor's last level with its last indicator, which leaves the baseline level without one.
        offsets = list(accumulate(design.widths, initial=n_numeric))
        entries = [
            (lit(index), col(column)) for index, column in enumerate(layout.numeric)
        ]
        for column, start, end in zip(layout.categorical, offsets, offsets[1:]):
            index = col(f"{column}_no") + (end - 1 - len(design.levels[column]))
            entries.append((index, index >= start))

        attributes = [
            {"idx": index, "name": feature}
            for index, feature in enumerate(design.names)
        ]
        attributes_by_type = {
            "numeric": attributes[:n_numeric],
            "binary": attributes[n_numeric:],
        }
        attribute_group = {"num_attrs": len(attributes), "attrs": attributes_by_type}
        vector = when(
            col("status") == ENCODED_COLUMN, _sparse_vector(len(attributes), entries)
        )
        input_df = dataset.drop(features_col).select(
            *layout.predictors, struct("*").alias("_row")
        )
        encoded_df = self._coded(input_df, layout.categorical, layout.predictors)
        return encoded_df.select(
            "_row.*", vector.alias(features_col, metadata={"ml_attr": attribute_group})
        )


def _sparse_vector(size: int, entries: Sequence[tuple[Column, Column]]) -> Column:
    """Build a sparse vector from (index, value) pairs. Uses ``from_json`` because SQL cannot cast to ``VectorUDT``."""
    pairs = [
        struct(index.cast("int").alias("at"), value.cast("double").alias("value"))
        for index, value in entries
    ]

    def to_vector(nonzero: Column) -> Column:
        fields = {
            "type": lit(0),
            "size": lit(size),
            "indices": nonzero["at"],
            "values": nonzero["value"],
        }
        vector_json = to_json(
            struct(
                struct(*[value.alias(name) for name, value in fields.items()]).alias(
                    "vector"
                )
            )
        )
        return from_json(vector_json, StructType([StructField("vector", VectorUDT())]))[
            "vector"
        ]

    return transform(
        array(F.filter(array(*pairs), lambda pair: pair["value"] != 0)), to_vector
    )[0]


def feature_names(df: DataFrame, column: str = "features") -> list[str]:
    """Return the feature names from a vector column's metadata, in index order."""
    attr_groups = df.schema[column].metadata["ml_attr"]["attrs"].values()
    return [
        name
        for _, name in sorted(
            (attr["idx"], attr["name"]) for group in attr_groups for attr in group
        )
    ]


def expand_sparse_vectors(df: DataFrame, column: str = "features") -> DataFrame:
    """Expand a sparse vector into ``n_features``, ``feature_positions``, ``feature_values`` and ``feature_names``."""
    vector = unwrap_udt(column)
    names = from_json(lit(json.dumps(feature_names(df, column))), "array<string>")
    vector_cols = {
        "n_features": vector["size"],
        "feature_positions": vector["indices"],
        "feature_values": vector["values"],
    }
    return df.withColumns(
        vector_cols
        | {"feature_names": transform(vector["indices"], lambda index: names[index])}
    ).drop(column)
