"""Jobs of the cuisine classifier and the polarity classifier."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import hashing, ratings
from revlens.operators import classify, explore, joined_profiles, ordering, prepare, quality, words
from revlens.plans import prepared
from revlens.session import new_work_dir
from revlens.sources import profiles, sinks, tables


def _examples(spark: SparkSession, tables_dir: str):
    profile = profiles.load_profile(spark, tables_dir, profiles.CLASSIFIER)
    examples = classify.labelled_examples(tables.reviews(spark, tables_dir),
                                          tables.businesses(spark, tables_dir), profile)
    return examples, profile


def classifier_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled examples: one row per joined review and classifier cuisine its business matches."""
    examples, _ = _examples(spark, tables_dir)
    return examples


def cuisine_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled examples per cuisine, the class balance before training."""
    examples, _ = _examples(spark, tables_dir)
    return explore.value_counts(examples, "label_cat")


def classifier_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministic 60/40 train/test assignment of the labelled examples."""
    examples, _ = _examples(spark, tables_dir)
    return classify.with_split(examples).select("review_id", "ingested_at", "label_cat", "split")


def shuffle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled examples in a reproducible pseudo-random order, numbered 1..N."""
    examples, _ = _examples(spark, tables_dir)
    keyed = examples.select(hashing.review_digest(F.col("review_id")).alias("key"),
                            "review_id", "ingested_at", "label_cat")
    numbered = ordering.number_rows(keyed, ["key", "review_id", "ingested_at", "label_cat"])
    return numbered.select("position", "review_id", "ingested_at", "label_cat")


def _train_test(spark: SparkSession, tables_dir: str):
    examples, profile = _examples(spark, tables_dir)
    split = classify.with_split(examples.where(F.col("text").isNotNull()))
    return (split.where(F.col("split") == "train"), split.where(F.col("split") == "test"), profile)


def _classes(profile) -> int:
    """Class ids run from 0, which stands for no cuisine, to the largest label."""
    return max(profile.label_of().values()) + 1


def train_cuisine_model(spark: SparkSession, tables_dir: str,
                        num_features: int = classify.NUM_FEATURES, model_path: str | None = None):
    """Fit the cuisine pipeline, or load it from ``model_path``; returns (model, test rows, profile)."""
    train, test, profile = _train_test(spark, tables_dir)
    if model_path:
        return PipelineModel.load(model_path), test, profile
    return classify.fit(train, classify.pipeline(num_features), _classes(profile)), test, profile


def _predictions(model, test: DataFrame, profile) -> DataFrame:
    scored = model.transform(test)
    return scored.select("review_id", "ingested_at", "label_cat", "prediction",
                         classify.cuisine_of(F.col("prediction"), profile).alias("predicted_cat"))


def run_cuisine_classifier(spark: SparkSession, tables_dir: str, out_dir: str,
                           num_features: int = classify.NUM_FEATURES) -> DataFrame:
    """Train, save the model under ``out_dir/model`` with the two side outputs, score the test rows."""
    reviews, businesses = tables.reviews(spark, tables_dir), tables.businesses(spark, tables_dir)
    sinks.write_table(joined_profiles.joined_null_counts(reviews, businesses),
                      f"{out_dir}/joined_null_counts")
    sinks.write_table(cuisine_label_counts(spark, tables_dir), f"{out_dir}/cuisine_label_counts")
    model, test, profile = train_cuisine_model(spark, tables_dir, num_features)
    model.write().save(f"{out_dir}/model")
    return _predictions(model, test, profile)


def cuisine_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the cuisine classifier and score every held-out labelled review."""
    return run_cuisine_classifier(spark, tables_dir, new_work_dir(spark, "cuisine-classifier"))


def classifier_probabilities(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Class probabilities (ids 0..6) of every held-out example, by a saved model if one is given."""
    model, test, _ = train_cuisine_model(spark, tables_dir, model_path=model_path)
    scored = model.transform(test)
    return classify.probability_rows(scored, "review_id", "ingested_at", "label_cat")


def evaluation(predictions: DataFrame) -> DataFrame:
    """Per-cuisine support, predictions and correct predictions, in one aggregate."""
    hit = (F.col("predicted_cat") == F.col("label_cat")).cast("int")
    both = F.array(
        F.struct(F.col("label_cat").alias("cat"), F.lit(1).alias("s"), F.lit(0).alias("p"),
                 F.coalesce(hit, F.lit(0)).alias("c")),
        F.struct(F.col("predicted_cat").alias("cat"), F.lit(0).alias("s"), F.lit(1).alias("p"),
                 F.lit(0).alias("c")))
    per = predictions.select(F.inline(both)).where(F.col("cat").isNotNull())
    out = per.groupBy("cat").agg(F.sum("s").alias("support"), F.sum("p").alias("predicted"),
                                 F.sum("c").alias("correct"))
    return out.where(F.col("support") > 0).select(
        F.col("cat").alias("label_cat"), *[F.col(c).cast("bigint") for c in ("support", "predicted", "correct")])


def classifier_evaluation(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Support, predicted and correct counts per cuisine on the held-out examples, by a saved model if given."""
    model, test, profile = train_cuisine_model(spark, tables_dir, model_path=model_path)
    return evaluation(_predictions(model, test, profile))


def _train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _, _ = _train_test(spark, tables_dir)
    return Tokenizer(inputCol="text", outputCol="tokens").transform(train)


def vocabulary_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and IDF weight of every term of the training examples."""
    rows = _train_rows(spark, tables_dir)
    n = rows.select(F.count(F.lit(1))).scalar()
    df = rows.select(F.explode(F.array_distinct("tokens")).alias("term")).groupBy("term") \
        .agg(F.count(F.lit(1)).alias("df"))
    return df.select("term", "df", F.log((n + 1) / (F.col("df") + 1)).cast("double").alias("idf"))


def tfidf_top_terms_per_cuisine(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The terms with the largest total TF-IDF weight in each cuisine's training examples."""
    rows = _train_rows(spark, tables_dir)
    idf = vocabulary_document_frequency(spark, tables_dir)
    tf = rows.select("label_cat", F.explode("tokens").alias("term")).groupBy("label_cat", "term") \
        .agg(F.count(F.lit(1)).alias("tf"))
    weighted = tf.join(idf, "term").select("label_cat", "term",
                                           (F.col("tf") * F.col("idf")).alias("weight"))
    ranked = words.top_k(weighted, ["label_cat"], "term", k, value="weight")
    return ranked.select("label_cat", "rank", "term", F.col("weight").cast("double"))


def review_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw term counts of every distinct review version, using the classifier's tokens."""
    tokens = quality.distinct_versions(prepared.ml_review_tokens(spark, tables_dir))
    return tokens.select("review_id", "ingested_at", F.explode("tokens").alias("term")) \
        .groupBy("review_id", "ingested_at", "term").agg(F.count(F.lit(1)).alias("n"))


def hashed_term_features(spark: SparkSession, tables_dir: str,
                         num_features: int = classify.NUM_FEATURES) -> DataFrame:
    """Term counts folded into the classifier's hashed feature slots.

    The slots come from ``HashingTF`` itself, so they are the model's
    features by construction; the sparse vector is read back as its
    ``(indices, values)`` struct, entirely inside the JVM.
    Terms are hashed before repeated rows are dropped, since counts are much
    smaller to shuffle and sort than the terms themselves.
    """
    counted = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features).transform(
        prepared.ml_review_tokens(spark, tables_dir))
    tf = quality.distinct_versions(counted.drop("tokens"))
    sparse = F.unwrap_udt("tf")
    pairs = F.arrays_zip(sparse["indices"].alias("slot"), sparse["values"].alias("value"))
    return tf.select("review_id", "ingested_at", F.inline(pairs)).select(
        "review_id", "ingested_at", F.col("slot").cast("int"), F.col("value").cast("double"))


def polarity_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current review versions with text and a 1, 2, 4 or 5 rating, labelled 1 for 4 and up."""
    latest = quality.latest_versions(tables.reviews(spark, tables_dir))
    stars = ratings.parse_stars(F.col("stars"))
    return (latest.select("review_id", "text", stars.alias("stars"))
            .where(F.col("text").isNotNull() & F.col("stars").isin(1, 2, 4, 5))
            .select("review_id", "text", (F.col("stars") >= 4).cast("int").alias("label")))


def polarity_classifier(spark: SparkSession, tables_dir: str,
                        num_features: int = classify.NUM_FEATURES) -> DataFrame:
    """Learn positive versus negative from review text alone and score the held-out reviews."""
    examples = classify.with_split(polarity_examples(spark, tables_dir))
    train = examples.where(F.col("split") == "train")
    test = examples.where(F.col("split") == "test")
    model = classify.fit(train, classify.pipeline(num_features), classes=2)
    scored = model.transform(test)
    return scored.select("review_id", "label", "prediction",
                         vector_to_array_at(F.col("probability"), 1).alias("probability"))


def vector_to_array_at(vector, index: int):
    return vector_to_array(vector)[index]


def untagged_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct review versions with text of businesses with a directory row that matches no classifier cuisine.

    A business that also has a matching row counts too. The directory side is not grouped
    by business, so that adaptive execution can split a busy business in the join.
    """
    profile = profiles.load_profile(spark, tables_dir, profiles.CLASSIFIER)
    tokens = prepare.category_tokens(F.col("categories"), profile.stop_words)
    untagged_rows = (tables.businesses(spark, tables_dir)
                     .select("business_id", prepare.matched_cuisines(tokens, profile.cuisines).alias("m"))
                     .where(F.size("m") == 0).select("business_id"))
    reviews = tables.reviews(spark, tables_dir).where(F.col("text").isNotNull())
    untagged = reviews.join(untagged_rows, "business_id", "left_semi")
    return untagged.dropDuplicates(["review_id", "ingested_at"]).select("review_id", "ingested_at", "text")


def score_untagged_reviews_with(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Score untagged reviews with a cuisine model saved at ``model_path``."""
    profile = profiles.load_profile(spark, tables_dir, profiles.CLASSIFIER)
    model = PipelineModel.load(model_path)
    scored = model.transform(untagged_reviews(spark, tables_dir))
    return scored.select("review_id", "ingested_at", "prediction",
                         classify.cuisine_of(F.col("prediction"), profile).alias("predicted_cat"))


def run_score_untagged_reviews(spark: SparkSession, tables_dir: str, model_path: str,
                               out_dir: str) -> DataFrame:
    """Score the untagged reviews with the saved model and write the scores as a table."""
    score_untagged_reviews_with(spark, tables_dir, model_path).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def score_untagged_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the cuisine model, load it back, and score the untagged reviews."""
    out_dir = new_work_dir(spark, "cuisine-classifier")
    run_cuisine_classifier(spark, tables_dir, out_dir)
    return run_score_untagged_reviews(spark, tables_dir, f"{out_dir}/model", f"{out_dir}/scores")


def classifier_param_search(spark: SparkSession, tables_dir: str,
                            reg_params=(0.001, 0.01, 0.1), max_iters=(5, 10),
                            folds: int = 3, num_features: int = classify.NUM_FEATURES) -> DataFrame:
    """Cross-validated accuracy of each regularisation strength and iteration count.

    Folds come from the review-id hash, so they are reproducible and keep all
    rows of one review in one fold. Returns one row per setting with its mean
    accuracy; ``chosen`` marks the best (ties to the smaller settings). Text is
    hashed once, and each fold's term weights are fitted once for all settings.
    """
    train, _, profile = _train_test(spark, tables_dir)
    fold = (hashing.split_bucket(F.col("review_id"), seed=7, buckets=folds)).alias("fold")
    data = HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features).transform(
        Tokenizer(inputCol="text", outputCol="words").transform(train.select("review_id", "text", "label", fold))
    ).select("tf", classify.declared_classes("label", _classes(profile)), "fold").persist()
    idf, regression = classify.pipeline(num_features).getStages()[2:]
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy")
    grid = [(reg_param, max_iter) for reg_param in reg_params for max_iter in max_iters]
    found = {setting: [] for setting in grid}
    try:
        for held_out in range(folds):
            learned, judged = data.where(F.col("fold") != held_out), data.where(F.col("fold") == held_out)
            weights = idf.fit(learned)
            selection, own_regression = classify.varying_features(weights.transform(learned), regression)
            features = PipelineModel([weights, *selection])
            for reg_param, max_iter in grid:
                model = own_regression.copy({regression.regParam: reg_param, regression.maxIter: max_iter}) \
                    .fit(features.transform(learned))
                found[reg_param, max_iter].append(accuracy.evaluate(model.transform(features.transform(judged))))
    finally:
        data.unpersist()
    rows = [(float(reg_param), int(max_iter), sum(found[reg_param, max_iter]) / folds)
            for reg_param, max_iter in grid]
    best = max(rows, key=lambda r: (r[2], -r[0], -r[1]))
    out = [(r[0], r[1], r[2], r == best) for r in rows]
    return spark.createDataFrame(out, "reg_param double, max_iter int, mean_accuracy double, chosen boolean")
