"""Logistic regression pipelines that persist feature preprocessing together with the model."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit


def build_fallback_model(sql_expr: str) -> PipelineModel:
    """Build a model that outputs a SQL expression as its probability, for when there is no usable training data."""
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, double({sql_expr}) AS probability FROM __THIS__"
            )
        ]
    )


def fit_logistic(
    examples: DataFrame,
    numeric_features: Sequence[str],
    categorical_features: Sequence[str] = (),
    ridge: float = 0.01,
) -> PipelineModel:
    """Fit a logistic regression for the `probability` of `label`, which may be a proportion of `weight` trials.

    Features are SQL expressions that must never be null. Iteratively reweighted least squares converges in a few
    passes, and its optimum doesn't depend on how the examples are partitioned. Its memory use is quadratic in the
    number of features, so categorical features must have inherently low cardinality.
    """
    features = {
        f"feature_{i}": f"double({expr})" for i, expr in enumerate(numeric_features)
    }
    input_cols, stages = list(features), []
    if categorical_features:
        tokens = (
            f"concat('{i}=', {expr})" for i, expr in enumerate(categorical_features)
        )
        features["tokens"] = f"array({', '.join(tokens)})"
        stages.append(CountVectorizer(inputCol="tokens", outputCol="categories"))
        input_cols.append("categories")
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in features.items())
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        predictionCol="probability",
        regParam=ridge,
        tol=1e-4,
    )
    preprocessor = SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    return Pipeline(stages=[preprocessor, *stages, assembler, regression]).fit(examples)


def probability() -> Column:
    """Return the prediction, clipped to lie strictly between 0 and 1 and rounded to remove summation-order noise."""
    return F.round(greatest(least("probability", lit(1 - 1e-8)), lit(1e-8)), 8)
