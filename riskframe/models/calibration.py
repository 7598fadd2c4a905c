"""Platt scaling, which converts risk scores into calibrated probabilities."""

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from riskframe.functions.scalars import nan_as_null, logit, sigmoid
from riskframe.functions.sqltext import assign, ident, literal, named_columns
from riskframe.models.base import FEATURES, FittedStage
from riskframe.runtime import checkpoint


class PlattScaling(Estimator):
    """Fits a logistic regression of ``label`` on the log-odds of ``score`` by maximum likelihood."""

    def __init__(self, score: str, label: str, output: str):
        super().__init__()
        self.score = score
        self.label = label
        self.output = output

    def _fit(self, dataset: DataFrame) -> "PlattModel":
        samples = dataset.select(
            *named_columns(x=logit(nan_as_null(self.score)), y=ident(self.label))
        ).dropna()
        # Aggregate identical scores into one weighted row, which leaves the likelihood unchanged.
        default_rates = checkpoint(
            samples.groupBy("x").agg(*named_columns(label="avg(y)", weight="count(*)"))
        )
        intercept = slope = None
        if _classes_overlap(default_rates):
            glm = GeneralizedLinearRegression(
                family="binomial", weightCol="weight", maxIter=100, tol=1e-9
            )
            model = glm.fit(
                default_rates.withColumn(
                    FEATURES, array_to_vector(*named_columns(x="array(x)"))
                )
            )
            intercept = model.intercept
            slope = float(model.coefficients[0])
        return PlattModel(
            score=self.score, output=self.output, intercept=intercept, slope=slope
        )


def _classes_overlap(default_rates: DataFrame) -> bool:
    """Return True if no threshold on ``x`` separates the classes, so the likelihood has a unique finite maximum."""
    defaulted = "if(label > 0, x, NULL)"
    repaid = "if(label < 1, x, NULL)"
    overlap = f"max({defaulted}) > min({repaid}) AND max({repaid}) > min({defaulted})"
    return bool(default_rates.selectExpr(overlap).first()[0])


class PlattModel(FittedStage):
    """Adds ``intercept``, ``slope`` and the calibrated probability. All are null if no model could be fitted."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        coefficients = {
            name: f"double({literal(self.state[name])})"
            for name in ("intercept", "slope")
        }
        calibrated = sigmoid(
            f"intercept + slope * {logit(nan_as_null(self.state['score']))}"
        )
        return assign(
            assign(dataset, **coefficients), **{self.state["output"]: calibrated}
        )
