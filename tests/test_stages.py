"""Tests for fitting, saving, loading and applying the encoder and vectorizer Spark ML stages."""

import json

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import SparseVector

from propensity import Layout
from propensity.operators.stages import (
    KEEP,
    SKIP,
    DesignVectorizer,
    DesignVectorizerModel,
    LevelEncoder,
    LevelEncoderModel,
    feature_names,
)

LAYOUT = Layout(
    "id",
    "y",
    ("x",),
    ("size", "code", "name", "on"),
    flags=("on",),
    declared={"size": ("S", "M", "L")},
)
SCHEMA = "id long, x double, size string, code int, name string, on boolean"
TRAIN_ROWS = [
    (1, 0.5, "M", 10, "b", False),
    (2, 0.0, "S", 2, "B", False),
    (3, None, "XL", -1, "é", None),
]
NEW_ROWS = [
    (1, -0.0, "L", 10, "é", False),
    (2, 1 / 3, "S", -1, "B", False),
    (3, 1.0, "M", 3, "é", True),
    (4, 1.0, "XL", 2, "b ", False),
    (5, float("nan"), "S", 2, "b", False),
]


@pytest.fixture(scope="module")
def new(spark):
    return spark.createDataFrame(NEW_ROWS, SCHEMA)


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("stages") / "encoder")
    LevelEncoder(LAYOUT, KEEP).fit(spark.createDataFrame(TRAIN_ROWS, SCHEMA)).save(path)
    return path


def test_loaded_encoder_distinguishes_unseen_from_known_levels(saved, new):
    columns = "size_no", "code_no", "name_no", "on_flag", "unseen_levels", "status"
    assert LevelEncoderModel.load(saved).transform(new).orderBy("id").select(
        *columns
    ).collect() == [
        (3, 3, 3, 0, [], "encoded"),
        (1, 1, 1, 0, [], "encoded"),
        (2, None, None, 1, ["code=3", "name=é"], "unknown_level"),
        (None, 2, None, 0, ["name=b "], "missing"),
        (1, 2, 2, 0, [], "encoded"),
    ]


def test_handle_invalid_skips_or_raises_on_invalid_rows(saved, new):
    model = LevelEncoderModel.load(saved)
    assert sorted(
        row.id for row in model.setHandleInvalid(SKIP).transform(new).collect()
    ) == [1, 2, 5]
    model.setHandleInvalid("error")
    assert model.transform(new.filter("id < 3")).count() == 2
    for row_id, error_pattern in (
        (3, r"unseen levels \[code=3"),
        (4, r"missing \[size\]"),
    ):
        with pytest.raises(SparkRuntimeException, match=error_pattern):
            model.transform(new.filter(new.id == row_id)).count()
    with pytest.raises(ValueError, match="guess"):
        model.setHandleInvalid("guess")


def test_encoder_overwrites_in_place_and_fails_to_load_incomplete_save(
    saved, new, tmp_path
):
    LevelEncoderModel.load(saved).save(str(tmp_path))
    LevelEncoderModel.load(str(tmp_path)).setHandleInvalid(SKIP).save(str(tmp_path))
    assert LevelEncoderModel.load(str(tmp_path)).transform(new).count() == 3
    (tmp_path / "metadata" / "part-00000").write_bytes(b"")
    with pytest.raises(FileNotFoundError):
        LevelEncoderModel.load(str(tmp_path))


def test_saved_pipeline_passes_encoded_levels_to_tree_as_categorical_features(
    spark, tmp_path
):
    df = spark.range(90).selectExpr(
        "id", "array('a', 'b', 'c')[int(id % 3)] AS name", "int(id % 3 = 1) AS label"
    )
    encoder = LevelEncoder(Layout("id", "label", categorical=("name",)))
    stages = [
        encoder,
        VectorAssembler(inputCols=["name_no"], outputCol="features"),
        DecisionTreeClassifier(maxDepth=1),
    ]
    Pipeline(stages=stages).save(str(tmp_path / "plan"))
    Pipeline.load(str(tmp_path / "plan")).fit(df).save(str(tmp_path / "fitted"))
    assert (
        PipelineModel.load(str(tmp_path / "fitted"))
        .transform(df)
        .filter("prediction != label")
        .isEmpty()
    )


def test_loaded_vectorizer_returns_named_sparse_vectors_without_python_udfs(
    spark, new, tmp_path, capsys
):
    DesignVectorizer(LAYOUT, KEEP).fit(spark.createDataFrame(TRAIN_ROWS, SCHEMA)).save(
        str(tmp_path)
    )
    vectors_df = DesignVectorizerModel.load(str(tmp_path)).transform(
        new.withColumn("status", new.id)
    )
    assert vectors_df.columns == [*new.columns, "status", "features"]
    assert feature_names(vectors_df) == [
        "x",
        "size=S",
        "size=M",
        "size=L",
        "code=2",
        "code=10",
        "name=b",
        "name=é",
    ]
    expected = [
        SparseVector(8, {3: 1, 5: 1, 7: 1}),
        SparseVector(8, {0: 1 / 3, 1: 1}),
        None,
        None,
        None,
    ]
    assert [
        repr(row.features) for row in vectors_df.orderBy("status").collect()
    ] == list(map(repr, expected))
    vectors_df.explain()
    assert "Python" not in capsys.readouterr().out
