"""The sentiment classifier against two others, on review files that none of them has seen."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions.text import hashing_tf, tokenizer
from postmood.operators.classifier import FEATURES, LABEL, SMOOTHING, TEXT, WORDS, MissingLabelError, require_both_labels, save_model
from postmood.operators.evaluation import accuracy_by_fold
from postmood.operators.splits import FOLDS, assign_folds
from postmood.plans.common import training_lines
from postmood.session import keep_table, scratch_path

#: Weight of the squared coefficients in the loss of the logistic regression.
PENALTY = 0.005


def classifiers() -> dict[str, Pipeline]:
    """Naive Bayes on term counts and on counts weighted by rarity, and logistic regression on counts."""
    def bayes(features: str) -> NaiveBayes:
        return NaiveBayes(featuresCol=features, labelCol=LABEL, smoothing=SMOOTHING, modelType="multinomial")

    # Spark halves the penalty.
    logistic = LogisticRegression(featuresCol=FEATURES, labelCol=LABEL, regParam=2 * PENALTY, standardization=False, tol=1e-8, maxIter=500)
    weighted = [IDF(inputCol=FEATURES, outputCol="weighted"), bayes("weighted")]
    return {name: Pipeline(stages=[tokenizer(TEXT, WORDS), hashing_tf(WORDS, FEATURES), *last])
            for name, last in (("nb", [bayes(FEATURES)]), ("nb_tfidf", weighted), ("logistic", [logistic]))}


def classifier_comparison(spark: SparkSession, tables_dir: str, output: str | None = None, folds: int = FOLDS) -> DataFrame:
    """Each classifier's prediction of every corpus line, after fitting on the other folds; whole files are folds.

    Below ``output`` (a fresh folder under the checkpoint root by default) lie the
    ``accuracy`` of each classifier, by fold and overall (fold null), and ``best-model``: the most
    accurate one, fitted on all lines.
    """
    output = output or scratch_path(spark, "classifiers")
    lines = keep_table(assign_folds(training_lines(spark, tables_dir), folds), "folds")
    predictions = []
    for k in range(folds):
        rest, held = lines.where(F.col("fold") != k), lines.where(F.col("fold") == k)
        try:
            require_both_labels(rest)
        except MissingLabelError as err:
            raise MissingLabelError(f"fold {k}: the other folds lack a label: {err}") from err
        for name, pipeline in classifiers().items():
            p_1 = vector_to_array(F.col("probability"))[1]
            predictions.append(pipeline.fit(rest).transform(held).select(
                F.lit(name).alias("classifier"), "path", "line_no", "fold", LABEL, p_1.alias("p_1")))
    result = keep_table(reduce(DataFrame.unionByName, predictions)
                        .withColumn("prediction", F.when(F.col("p_1") > 0.5, 1.0).otherwise(0.0)), "classifiers")
    report = keep_table(reduce(DataFrame.unionByName, [
        accuracy_by_fold(result.where(F.col("classifier") == name)).select(F.lit(name).alias("classifier"), "*")
        for name in classifiers()]), "classifier-accuracy")
    report.coalesce(1).write.mode("overwrite").json(f"{output}/accuracy")
    best = report.where("fold is null").orderBy(F.desc("accuracy"), "classifier").first()["classifier"]
    save_model(classifiers()[best].fit(lines), f"{output}/best-model")
    return result
