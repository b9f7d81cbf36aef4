"""One-vs-rest genre classifiers trained on ``features`` and a binary ``label``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelode.models.features import (
    RAW,
    SCALED,
    build_pca,
    build_scaler,
    with_feature_vector,
)

# Tells Spark that there are two classes, even if the training data contains only one.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

FOREST_THRESHOLD = 0.5


def logistic(
    iterations: int = 10,
    penalty: float = 0.001,
    l1_share: float = 0.5,
    threshold: float = 0.3,
) -> Pipeline:
    """Build a logistic regression pipeline with feature scaling.

    The low default threshold compensates for class imbalance, as positives are rare.
    """
    classifier = LogisticRegression(
        featuresCol=SCALED,
        family="binomial",
        maxIter=iterations,
        regParam=penalty,
        elasticNetParam=l1_share,
        threshold=threshold,
    )
    return Pipeline(stages=[build_scaler(), classifier])


def forest(trees: int = 20, depth: int = 5, bins: int = 32, seed: int = 1) -> Pipeline:
    """Build a random forest pipeline using Gini impurity. Trees don't need feature scaling."""
    classifier = RandomForestClassifier(
        featuresCol=RAW,
        numTrees=trees,
        maxDepth=depth,
        maxBins=bins,
        impurity="gini",
        seed=seed,
    )
    return Pipeline(stages=[classifier])


def svm(
    iterations: int = 10,
    penalty: float = 0.01,
    threshold: float = 0.3,
    components: int | None = None,
) -> Pipeline:
    """Build a linear SVM pipeline with feature scaling, plus PCA if ``components`` is set."""
    stages = [build_scaler()]
    if components is not None:
        stages.append(build_pca(components))
    classifier = LinearSVC(
        featuresCol=stages[-1].getOutputCol(),
        maxIter=iterations,
        regParam=penalty,
        threshold=threshold,
    )
    return Pipeline(stages=[*stages, classifier])


@dataclass(frozen=True)
class BinaryClassifier:
    """A fitted ``logistic``, ``forest`` or ``svm`` pipeline, including scaling and threshold."""

    model: PipelineModel

    @classmethod
    def fit(cls, pipeline: Pipeline, train_df: DataFrame) -> BinaryClassifier:
        """Fit ``pipeline``. Every stage reads ``train_df``, so materialize it first."""
        if train_df.isEmpty():
            raise ValueError("there are no examples to train on")
        features_df = with_feature_vector(train_df).select(RAW, "label")
        # With two-class metadata and only negative examples, logistic regression always predicts 1.
        if not isinstance(pipeline.getStages()[-1], LogisticRegression):
            features_df = features_df.withMetadata("label", BINARY_LABEL_METADATA)
        return cls(pipeline.fit(features_df))

    @classmethod
    def load(cls, path: str) -> BinaryClassifier:
        """Load the classifier saved at ``path``."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.model.save(path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and 0/1 ``prediction`` columns to a batch or streaming DataFrame.

        The score is the probability of label 1, or the raw margin for an SVM.
        """
        classifier = self.model.stages[-1]
        is_forest = isinstance(classifier, RandomForestClassificationModel)
        threshold = FOREST_THRESHOLD if is_forest else classifier.getThreshold()
        output_col = (
            "rawPrediction" if isinstance(classifier, LinearSVCModel) else "probability"
        )
        return (
            self.model.transform(with_feature_vector(df))
            .select(*df.columns, vector_to_array(output_col)[1].alias("score"))
            .withColumn("prediction", (F.col("score") > threshold).cast("int"))
        )
