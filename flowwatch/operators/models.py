"""Training and scoring the classifiers.

Every model is a stock MLlib estimator, trained on the executors. Results
must not depend on how the input happens to be split into partitions, since
tree learners sample per partition: the training rows are therefore hashed
on ``conn_id`` into a fixed number of partitions and sorted within each
before fitting, and every estimator gets a fixed seed.

A fitted model is saved under the workspace the first time it is needed and
loaded from there afterwards, so scoring jobs and streams never train.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowwatch.schema import SEED
from flowwatch.workspace import Workspace, path_exists

VECTOR = "vec"


def decision_tree(label_col: str = "label") -> DecisionTreeClassifier:
    """One tree: Gini impurity, depth 5, 32 bins, at least one row per leaf."""
    return DecisionTreeClassifier(
        featuresCol=VECTOR,
        labelCol=label_col,
        impurity="gini",
        maxDepth=5,
        maxBins=32,
        minInstancesPerNode=1,
        seed=SEED,
    )


def random_forest(
    num_trees: int = 10, max_depth: int = 5, label_col: str = "label"
) -> RandomForestClassifier:
    """Bootstrapped trees on square-root feature subsets, Gini, 32 bins."""
    return RandomForestClassifier(
        featuresCol=VECTOR,
        labelCol=label_col,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=32,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        bootstrap=True,
        subsamplingRate=1.0,
        seed=SEED,
    )


def naive_bayes(smoothing: float = 1.0) -> NaiveBayes:
    """Multinomial Naive Bayes. It raises on a negative feature rather than
    clipping it, so bad input is never silently scored."""
    return NaiveBayes(featuresCol=VECTOR, labelCol="label", smoothing=smoothing, modelType="multinomial")


def logistic_regression(reg_param: float = 0.01) -> LogisticRegression:
    """L2-penalised, standardised features, unpenalised intercept."""
    return LogisticRegression(
        featuresCol=VECTOR,
        labelCol="label",
        regParam=reg_param,
        elasticNetParam=0.0,
        standardization=True,
        fitIntercept=True,
        maxIter=100,
        tol=1e-6,
        threshold=0.5,
    )


def gradient_boosted_trees() -> GBTClassifier:
    """20 rounds of depth-5 regression trees on logistic loss, step 0.1."""
    return GBTClassifier(
        featuresCol=VECTOR,
        labelCol="label",
        maxIter=20,
        maxDepth=5,
        stepSize=0.1,
        maxBins=32,
        lossType="logistic",
        seed=SEED,
    )


ESTIMATORS: dict[str, Callable[[], object]] = {
    "decision_tree": decision_tree,
    "random_forest": random_forest,
    "naive_bayes": naive_bayes,
    "logistic_regression": logistic_regression,
    "gradient_boosted_trees": gradient_boosted_trees,
}


def with_vector(df: DataFrame, array_col: str = "features") -> DataFrame:
    """Adds the dense vector the estimators read, built JVM-side from the array."""
    return df.withColumn(VECTOR, array_to_vector(F.col(array_col)))


TRAINING_PARTITION_ROWS = 250_000
LEAST_TRAINING_PARTITIONS = 8


def stable_training_rows(df: DataFrame) -> DataFrame:
    """Fixes the partitioning and the row order of training rows, so seeded
    sampling inside the learners gives the same model on every run and on
    every cluster. The number of partitions follows the rows alone."""
    n = max(LEAST_TRAINING_PARTITIONS, -(-df.count() // TRAINING_PARTITION_ROWS))
    return df.repartition(n, "conn_id").sortWithinPartitions("conn_id")


def training_rows(prepared: DataFrame, label_col: str = "label") -> DataFrame:
    return stable_training_rows(
        with_vector(prepared.filter(F.col("split") == "train")).select("conn_id", VECTOR, label_col)
    )


def fit_or_load(spark: SparkSession, path: str, fit: Callable[[], object], model_class: type):
    """Loads the model saved at ``path``, or fits, saves and reloads it."""
    if not path_exists(spark, path + "/metadata/_SUCCESS"):
        model = fit()
        model.write().overwrite().save(path)
    return model_class.load(path)


def model_class_of(name: str) -> type:
    from pyspark.ml import classification as C

    return {
        "decision_tree": C.DecisionTreeClassificationModel,
        "random_forest": C.RandomForestClassificationModel,
        "naive_bayes": C.NaiveBayesModel,
        "logistic_regression": C.LogisticRegressionModel,
        "gradient_boosted_trees": C.GBTClassificationModel,
    }[name]


def trained_model(spark: SparkSession, data_dir: str, name: str, prepared: DataFrame, train: DataFrame | None = None):
    """The named classifier fitted on the training split, saved once.
    ``train`` may pass training rows already prepared (and persisted)."""
    ws = Workspace(spark, data_dir)
    return fit_or_load(
        spark,
        ws.model(name),
        lambda: ESTIMATORS[name]().fit(train if train is not None else training_rows(prepared)),
        model_class_of(name),
    )


def trained_models(spark: SparkSession, data_dir: str, names, prepared: DataFrame) -> dict:
    """Several classifiers on the same training rows. Models not saved yet
    are fitted from one persisted copy of the rows, released afterwards."""
    ws = Workspace(spark, data_dir)
    missing = [n for n in names if not path_exists(spark, ws.model(n) + "/metadata/_SUCCESS")]
    train = training_rows(prepared).persist() if missing else None
    try:
        return {n: trained_model(spark, data_dir, n, prepared, train) for n in names}
    finally:
        if train is not None:
            train.unpersist()


def split_weights(nodes: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """(feature, position, importance, importance_rank) from a saved forest's
    nodes. A split weighs its Gini decrease times the training rows that reach it;
    each tree's weights count as shares, and all trees' shares sum to 1."""
    node = nodes.select("treeID", "nodeData.*").filter("leftChild >= 0")
    rows = F.aggregate("impurityStats", F.lit(0.0), lambda total, n: total + n)
    weights = node.groupBy("treeID", F.col("split.featureIndex").alias("at")).agg(F.sum(F.col("gain") * rows).alias("weight"))
    in_tree = F.sum("weight").over(Window.partitionBy("treeID"))
    shares = weights.withColumn("share", F.try_divide("weight", in_tree)).groupBy("at").agg(F.sum("share").alias("share"))
    features = nodes.sparkSession.createDataFrame(list(enumerate(names)), "at int, feature string")
    # One row per feature, so these windows stay small.
    every = features.join(shares, "at", "left").withColumn("importance", F.coalesce(F.try_divide("share", F.sum("share").over(Window.partitionBy())), F.lit(0.0)))
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "at"))
    return every.select("feature", (F.col("at") + 1).alias("position"), "importance", rank.alias("importance_rank"))


def score(model, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Scores rows carrying a ``features`` array: prediction and the
    probability of anomaly (class 1)."""
    keep = keep if keep is not None else ["conn_id", "label"]
    scored = model.transform(with_vector(df))
    return scored.select(
        *keep,
        F.col("prediction"),
        vector_to_array(F.col("probability"))[1].alias("p_anomaly"),
    )


def naive_bayes_classes(model, rows: DataFrame) -> DataFrame:
    """(label, prediction) of rows with a vector; a tie predicts normal."""
    raw = vector_to_array(F.col("rawPrediction"))
    return model.transform(rows).select("label", F.when(raw[1] - raw[0] > 0, 1.0).otherwise(0.0).alias("prediction"))


def score_naive_bayes(model, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Naive Bayes scores: log_odds = s_1 - s_0 of the two class scores and
    the prediction, anomaly only when log_odds > 0 (a tie predicts normal)."""
    keep = keep if keep is not None else ["conn_id", "label"]
    raw = vector_to_array(F.col("rawPrediction"))
    return (
        model.transform(with_vector(df))
        .withColumn("log_odds", raw[1] - raw[0])
        .select(*keep, "log_odds", F.when(F.col("log_odds") > 0, 1.0).otherwise(0.0).alias("prediction"))
    )


def test_rows(prepared: DataFrame) -> DataFrame:
    return prepared.filter(F.col("split") == "test")
