"""Learning on postings: computing-job classifier, skill clusters, saved IDF.

Training and scoring use Spark ML (distributed gradient steps and k-means
rounds); features are built with native column expressions.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, HashingTF, IDF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.functions import postings as P
from laborlens.functions.text import clean_term, tokenize, with_value_counts
from laborlens.operators.dictionary import dictionary_terms
from laborlens.operators.postings import documents
from laborlens.operators.tfidf import term_idf_of
from laborlens.workspace import ensure_checkpoint_dir

# Share of distinct labelled ids used for training; the rest is held out.
TRAIN_SHARE = 0.8
SPLIT_SEED = 20180401


def _text_terms(df: DataFrame) -> F.Column:
    """Cleaned, non-empty tokens of the skills and title of a posting."""
    text = F.concat_ws(" ", F.concat_ws(" ", "skills"), F.coalesce(F.col("title"), F.lit("")))
    return F.filter(F.transform(tokenize(text), clean_term), lambda t: t != "")


def classifier_features(df: DataFrame) -> DataFrame:
    return df.withColumn("terms", _text_terms(df))


def in_training_split(id_col: F.Column, share: float = TRAIN_SHARE, seed: int = SPLIT_SEED) -> F.Column:
    """A deterministic pseudo-random split of distinct ids (same id, same side)."""
    return F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(10_000)) < int(share * 10_000)


def classifier_pipeline(num_features: int = 1 << 18, reg_param: float = 0.3) -> Pipeline:
    """Binary hashed term presence, IDF-weighted, into a regularized logistic model.

    Presence (not counts) and strong L2 regularization generalize best on
    held-out ids: skill lists repeat phrases, and titles are short.
    """
    return Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features, binary=True),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=reg_param),
    ])


def classify_computing_postings(postings: DataFrame, model_path: str | None = None):
    """Train on labelled postings, report held-out AUC, predict the unlabelled.

    Returns ``(predictions, auc)``; predictions hold id, probability and
    predicted for every row whose occupationalCategory is null or empty.
    """
    has_label = F.coalesce(F.size("occupationalCategory") > 0, F.lit(False))
    data = classifier_features(postings)
    labelled = data.filter(has_label).withColumn("label", P.matches_occupation().cast("double"))
    train = labelled.filter(in_training_split(F.col("id")))
    held_out = labelled.filter(~in_training_split(F.col("id")))
    model = classifier_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(held_out))
    unlabelled = data.filter(~has_label)
    scored = model.transform(unlabelled).select(
        "id", vector_to_array("probability")[1].alias("probability")
    )
    return scored.withColumn("predicted", F.col("probability") >= 0.5), auc


def load_classifier(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def cluster_postings_by_skills(postings: DataFrame, dictionary: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """k-means clusters of computing postings by their dictionary-skill TF-IDF.

    Each document's vector holds the counts of the dictionary terms it
    mentions (cleaned tokens), weighted by IDF and scaled to unit length, so
    clusters group postings with similar skill mixes.  Documents without any
    dictionary term share the vector of zeros.  The text is read once; every
    step of the fit starts from the terms found.
    """
    ensure_checkpoint_dir(postings.sparkSession)
    docs = documents(postings, keep=("id",), doc_key=True).withColumn(
        "_terms", F.transform(tokenize("sentence"), clean_term)
    )
    cells = docs.select("doc_key", "id", F.explode_outer("_terms").alias("term"))
    terms = dictionary_terms(dictionary).withColumn("_found", F.col("term"))
    bags = cells.join(terms, "term", "left").groupBy("doc_key", "id").agg(F.collect_list("_found").alias("skills_found"))
    bags = bags.drop("doc_key").checkpoint()
    pipeline = Pipeline(stages=[
        CountVectorizer(inputCol="skills_found", outputCol="tf", vocabSize=max(1, dictionary.count())),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features"),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(bags)
    return model.transform(bags).select(
        "id", F.col("cluster").cast("int").alias("cluster"), F.array_sort(F.array_distinct("skills_found")).alias("skills")
    )


def fit_term_idf(postings: DataFrame, cutoff: str) -> DataFrame:
    """IDF of raw tokens over computing documents delivered before ``cutoff``."""
    docs = documents(postings.filter(F.col("feedMonth") < cutoff), keep=())
    return term_idf_of(docs)


def save_term_idf(idf_table: DataFrame, path: str) -> None:
    """Save a fitted IDF table; each row also keeps the number of documents."""
    idf_table.select("token", "df", "idf", "n_docs").write.mode("errorifexists").parquet(path)


def score_new_postings(postings: DataFrame, dictionary: DataFrame, idf_path: str, cutoff: str) -> DataFrame:
    """Weight of each dictionary term in each new document, with a saved IDF.

    weight = sum over the document's tokens cleaning to the term of
    idf(token); a token unseen in training gets ln((N + 1) / 1).
    """
    spark = postings.sparkSession
    saved = spark.read.parquet(idf_path)
    unseen = math.log((saved.agg(F.max("n_docs")).first()[0] or 0) + 1)
    terms = dictionary_terms(dictionary)
    fitted = saved.select("token", "idf")
    fitted = fitted.join(terms.withColumnRenamed("term", "_t"), clean_term("token") == F.col("_t"), "left_semi")
    docs = documents(postings.filter(F.col("feedMonth") >= cutoff), keep=("id", "feedMonth"), doc_key=True)
    docs = with_value_counts(docs.withColumn("_tokens", tokenize("sentence")), "_tokens", "_tf", "token", "tf")
    cells = docs.select("doc_key", "id", "feedMonth", F.inline("_tf")).withColumn("term", clean_term("token"))
    cells = cells.join(terms, "term")
    weighted = cells.join(fitted, "token", "left").withColumn(
        "_w", F.col("tf") * F.coalesce(F.col("idf"), F.lit(unseen))
    )
    return weighted.groupBy("doc_key", "id", "feedMonth", "term").agg(F.sum("_w").alias("weight")).select(
        "id", "feedMonth", "term", "weight"
    )


def _pay_terms() -> F.Column:
    """The words of a posting that say most about its pay: its occupations, their major groups, and its title's words."""
    codes = F.transform(F.array_compact(F.coalesce("occupationalCategory", F.array().cast("array<string>"))), P.strip_ws)
    words = F.filter(F.transform(tokenize(F.coalesce("title", F.lit(""))), clean_term), lambda t: t != "")
    return F.concat(
        F.transform(codes, lambda c: F.concat(F.lit("occupation "), c)),
        F.transform(codes, lambda c: F.concat(F.lit("group "), F.substring(c, 1, 2))),
        words,
    )


def predict_missing_pay(postings: DataFrame, model_path: str, num_features: int = 1 << 16) -> tuple[DataFrame, float | None]:
    """Estimate annual pay in USD for every posting; returns the rows and the median error on held-out ids.

    The model is linear in the logarithm of pay, with a loss that grows only linearly for far-off offers, so
    absurd ones hardly move it, and rare words are held near zero.  It is fitted on about four fifths of the ids that state their pay, and saved.
    The error is that of the logarithm, null without held-out rows.  Some posting has to state its pay.
    """
    part = F.when(F.col("annual").isNull(), "missing").when(in_training_split(F.col("id")), "train").otherwise("test")
    data = postings.select("id", _pay_terms().alias("terms"), P.annual_pay().alias("annual")).withColumn("part", part)
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features, binary=True),
        LinearRegression(labelCol="log_pay", loss="huber", regParam=0.01, maxIter=100,
                         standardization=False, predictionCol="log_predicted"),
    ])
    train = data.filter("part = 'train'").withColumn("log_pay", F.log("annual"))
    model = pipeline.fit(train)
    model.write().overwrite().save(model_path)
    # Pay between one and a billion dollars a year: a text unlike all others can't overflow.
    log_pay = F.greatest(F.lit(0.0), F.least(F.lit(math.log(1e9)), F.col("log_predicted")))
    predicted = model.transform(data).select("id", "part", "annual", F.exp(log_pay).alias("predicted"))
    off = F.abs(F.log("predicted") - F.log("annual"))
    error = predicted.filter("part = 'test'").agg(F.percentile_approx(off, 0.5, 10_000)).first()[0]
    return predicted, error
