"""The cuisine classifier: labelled examples, a stable split and the TF-IDF model.

Examples are joined reviews labelled with every classifier cuisine their
business matches. The split hashes each review id, so it is the same on every
run and cluster size and keeps all rows of a review on one side. The model is
a standard Spark ML pipeline: white-space tokens, hashed term counts, inverse
document frequency fitted on training rows, multinomial logistic regression.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, Tokenizer, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import hashing
from revlens.operators import prepare
from revlens.sources.profiles import Profile

NUM_FEATURES = 262_144
MAX_ITER = 10
REG_PARAM = 0.001
TRAIN_PERCENT = 60
# Levels in which the tasks' gradients, one per partition, are summed before the driver gets them.
AGGREGATION_DEPTH = 3


def labelled_examples(reviews: DataFrame, businesses: DataFrame, profile: Profile) -> DataFrame:
    """``(review_id, ingested_at, text, label_cat, label)``: one row per joined row and matched cuisine.

    Repeated directory rows multiply examples exactly as an inner join would;
    the rating plays no part and NULL text is kept.
    """
    weights = prepare.business_cuisine_weights(businesses, profile)
    per_cuisine = (reviews.where(F.col("business_id").isNotNull())
                   .select("business_id", "review_id", "ingested_at", F.lower(F.col("text")).alias("text"))
                   .join(weights, "business_id"))
    repeated = per_cuisine.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("weight"))))
    return repeated.select("review_id", "ingested_at", "text", F.col("cuisine").alias("label_cat"),
                           label_of(F.col("cuisine"), profile).alias("label"))


def label_of(cuisine: Column, profile: Profile) -> Column:
    labels = profile.label_of()
    mapping = F.create_map(*[F.lit(x) for kv in sorted(labels.items()) for x in kv])
    return F.element_at(mapping, cuisine).cast("int")


def cuisine_of(label: Column, profile: Profile) -> Column:
    """The cuisine of a class id (a double prediction or an int); NULL when it names none."""
    names = profile.cuisine_of_label()
    mapping = F.create_map(*[F.lit(x) for kv in sorted(names.items()) for x in kv])
    return F.element_at(mapping, label.cast("int"))


def split_column(review_id: Column, train_percent: int = TRAIN_PERCENT) -> Column:
    return F.when(hashing.is_train(review_id, train_percent), F.lit("train")).otherwise(F.lit("test"))


def with_split(examples: DataFrame) -> DataFrame:
    return examples.withColumn("split", split_column(F.col("review_id")))


def pipeline(num_features: int = NUM_FEATURES, max_iter: int = MAX_ITER,
             reg_param: float = REG_PARAM, label_col: str = "label") -> Pipeline:
    tokenizer = Tokenizer(inputCol="text", outputCol="words")
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label_col, maxIter=max_iter,
                            regParam=reg_param, aggregationDepth=AGGREGATION_DEPTH)
    return Pipeline(stages=[tokenizer, tf, idf, lr])


def declared_classes(label: str, classes: int) -> Column:
    """The label column, stating how many classes there are even if some have no rows."""
    return F.col(label).alias(label, metadata={"ml_attr": {"type": "nominal", "num_vals": classes}})


def varying_features(weighted: DataFrame, regression: LogisticRegression):
    """A stage that keeps only features which vary, as a list, and the regression that reads its output.

    A constant feature gets the coefficient 0 in any case. Without such features, each pass sends the driver
    one gradient for the terms in use, not for every hashed slot. The list is empty if
    most slots are in use, when a selection costs more than it saves.
    """
    column = regression.getFeaturesCol()
    selector = VarianceThresholdSelector(featuresCol=column, outputCol="varying").fit(weighted)
    if not 0 < len(selector.selectedFeatures) <= weighted.schema[column].metadata["ml_attr"]["num_attrs"] // 2:
        return [], regression
    return [selector], regression.copy({regression.featuresCol: "varying"})


def fit(train: DataFrame, estimator: Pipeline, classes: int) -> PipelineModel:
    """Fit on the training rows' term counts.

    Text is split and hashed once; only counts and labels stay cached for the
    passes of the later stages.
    """
    tokenizer, tf, idf, regression = estimator.getStages()
    counted = tf.transform(tokenizer.transform(train)).select(
        tf.getOutputCol(), declared_classes(regression.getLabelCol(), classes)).persist()
    try:
        weights = idf.fit(counted)
        weighted = weights.transform(counted)
        selection, regression = varying_features(weighted, regression)
        fitted = Pipeline(stages=[*selection, regression]).fit(weighted)
    finally:
        counted.unpersist()
    return PipelineModel([tokenizer, tf, weights, *fitted.stages])


def probability_rows(scored: DataFrame, *keys: str) -> DataFrame:
    """One row per scored example and class id with its probability."""
    probs = vector_to_array(F.col("probability"))
    return scored.select(*keys, F.posexplode(probs).alias("label_id", "probability")) \
        .withColumn("label_id", F.col("label_id").cast("int"))
