import math

import pytest
from pyspark.ml import Pipeline, PipelineModel

from riskframe.models.base import load_model, save_model
from riskframe.models.preprocessing import (
    DesignMatrix,
    FeaturePreparation,
    MissingValueImputer,
)
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.support import make_df, rows


def vectors(df) -> list[list[float]]:
    return [row.features.toArray().tolist() for row in df.orderBy("id").collect()]


def test_imputer_fills_nulls_with_training_median_or_smallest_mode(spark):
    schema = "x double, level string, flag int, empty string"
    train_df = make_df(
        spark,
        schema,
        (1.0, "b", 10, None),
        (2.0, "a", 2, None),
        (None, None, None, None),
    )
    imputer = MissingValueImputer(["x"], ["level", "flag", "empty"]).fit(train_df)
    test_df = make_df(spark, schema, (None, None, None, None), (99.0, "unseen", 7, "z"))
    assert rows(imputer.transform(test_df)) == [
        (1.5, "a", 2, None),
        (99, "unseen", 7, "z"),
    ]


def test_scaling_uses_population_stddev_of_imputed_column(spark):
    schema = "x int, constant double, empty double"
    train_df = make_df(spark, schema, *((x, 0.1, None) for x in (1, 2, 3, 10, None)))
    design = DesignMatrix(train_df.columns).fit(train_df)
    stddev = math.sqrt(sum((x - 3.7) ** 2 for x in (1, 2, 3, 10, 2.5)) / 5)
    assert rows(
        design.standardize(make_df(spark, schema, (None, 0.1, None), (4, 2.1, 5.0)))
    ) == [
        (pytest.approx(-1.2 / stddev), 0, 0),
        (pytest.approx(0.3 / stddev), 2, 0),
    ]


def test_one_hot_encodes_reference_and_unseen_levels_as_zeros(spark):
    schema = "id int, level string, flag int, constant string"
    train_df = make_df(
        spark,
        schema,
        (1, "c", 10, "k"),
        (2, "a", 2, "k"),
        (3, "b", 1, "k"),
        (4, "c", 1, "k"),
    )
    design = DesignMatrix(
        categorical=["level", "flag", "constant"], passthrough=["id"]
    ).fit(train_df)
    assert design.terms == ["level=b", "level=c", "flag=2", "flag=10", "id"]

    test_df = make_df(
        spark,
        schema,
        (1, "a", 10, "k"),
        (2, "b", 7, "k"),
        (3, "z", None, ""),
        (4, None, 2, ""),
    )
    assert vectors(design.transform(test_df)) == [
        [0, 0, 0, 1, 1],
        [1, 0, 0, 0, 2],
        [0, 0, 0, 0, 3],
        [0, 1, 1, 0, 4],
    ]
    active_indicators = rows(test_df.selectExpr("id", design.active_indicators()))
    assert [names for _, names in active_indicators] == [
        ["flag=10"],
        ["level=b"],
        [],
        ["flag=2", "level=c"],
    ]


def test_design_matrix_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="at most 20 levels"):
        DesignMatrix(categorical=["id"], max_levels=20).fit(spark.range(21))


def test_mllib_pipeline_round_trips_through_save_and_load(spark, tmp_path):
    df = make_df(
        spark,
        "id int, level string, x int",
        *((i, t, i or None) for i, t in enumerate(EDGE_CASE_TEXTS))
    )
    preparation = FeaturePreparation(
        ["level", "x"], {"level": {"XNA": "Other"}, "gone": {}}, ["x", "gone"]
    )
    model = Pipeline(stages=[preparation, DesignMatrix(["x"], ["level"])]).fit(df)
    save_model(PipelineModel(model.stages[:1]), str(tmp_path / "model"))
    save_model(model, str(tmp_path / "model"))
    assert vectors(load_model(str(tmp_path / "model")).transform(df)) == vectors(
        model.transform(df)
    )
    assert "level=XNA" not in model.stages[1].terms
