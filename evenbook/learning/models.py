"""Binary and multiclass classifiers trained on ``features`` and ``label`` columns."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbook.session.scratch import resolve_hadoop_path, materialize, new_scratch_path


def fit_binary_classifier(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on a boolean label. Empty input yields a model with no stages."""
    examples = _prepare_training_set(
        examples.withColumn("label", F.col("label").cast("double"))
    )
    if examples.isEmpty():
        return PipelineModel([])
    model = Pipeline(stages=[LogisticRegression(regParam=0.001, tol=1e-4)]).fit(
        examples
    )
    return _strip_training_summary(model, examples.sparkSession)


def with_probability(
    model: PipelineModel, df: DataFrame, output_column: str
) -> DataFrame:
    """Add the positive-class probability, or 0.5 if the model had no training data."""
    if not model.stages:
        return df.withColumn(output_column, F.lit(0.5))
    probability = vector_to_array("probability")[1].alias(output_column)
    return model.transform(df).select(*df.columns, probability)


def fit_multiclass_classifier(examples: DataFrame, output_column: str) -> PipelineModel:
    """Fit a decision tree that predicts a string label, or null if there is no training data."""
    examples = _prepare_training_set(examples)
    if examples.isEmpty():
        null_predictor = SQLTransformer(
            statement=f"SELECT *, NULL::string AS {output_column} FROM __THIS__"
        )
        return PipelineModel([null_predictor])
    indexer = StringIndexer(inputCol="label", outputCol="category").fit(examples)
    tree = DecisionTreeClassifier(
        labelCol="category", maxDepth=8, minInstancesPerNode=4, minInfoGain=0.02, seed=0
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol=output_column, labels=indexer.labels
    )
    return PipelineModel([tree.fit(indexer.transform(examples)), decoder])


def _prepare_training_set(examples: DataFrame) -> DataFrame:
    """Materialize examples as evenly sized files, since each training step runs a task per file."""
    return materialize(examples.select("features", "label").hint("rebalance"))


def _strip_training_summary(model: PipelineModel, spark: SparkSession) -> PipelineModel:
    """Save and reload the model to drop its training summary.

    The summary references the SparkSession, which cannot be serialized for scoring tasks once it
    has observed a query.
    """
    model.save(model_dir := new_scratch_path(spark, "model"))
    file_system, path = resolve_hadoop_path(spark, model_dir)
    file_system.deleteOnExit(path)
    return PipelineModel.load(model_dir)
