"""Topic classifiers on hashed term counts.

Samples are distinct documents with a topic and a term list.  Reposted
copies share a ``first_doc_id``, and the split hashes that id, so copies of
a document never sit on both sides.  Null tokens are dropped, terms are
hashed into 1,024 buckets and topics are indexed by frequency; with the
classifier these stages form one fitted, reusable pipeline model.  The topic
index is that of all documents with a topic, also those without terms.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.time import utc_day
from fitloom.operators import models as M
from fitloom.operators.features import hash_terms
from fitloom.operators.splits import train_test
from fitloom.operators.tables import write_and_read
from fitloom.plans.tokens import distinct_docs, with_first_posting
from fitloom.session import run_folder

SEED = 42
BUCKETS = 1024


def topic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Distinct documents with a topic and their first posting, stored once for
    the topic index, the training part and the test part."""
    docs = with_first_posting(distinct_docs(spark, base, ["doc_id", "terms", "topic", "posted_at"]))
    return write_and_read(docs.where(F.col("topic").isNotNull()), f"{run_folder(spark, 'topic_documents')}/documents")


def fit_topic_model(spark: SparkSession, base: str, classifier, seed: int = SEED, buckets: int = BUCKETS):
    """(pipeline model, train, test) for a topic classifier."""
    docs = topic_documents(spark, base)
    samples = docs.where(F.col("terms").isNotNull())
    topics = StringIndexer(inputCol="topic", outputCol="label", stringOrderType="frequencyDesc").fit(docs)
    clean = SQLTransformer(statement="SELECT *, filter(terms, t -> t IS NOT NULL) AS clean_terms FROM __THIS__")
    hashing = HashingTF(numFeatures=buckets, inputCol="clean_terms", outputCol="features")
    train, test = train_test(samples, "first_doc_id", seed)
    train.persist()
    model = M.fit_pipeline(train, [clean, topics, hashing, classifier])
    return model, train, test


def _report(spark, model, train, test) -> DataFrame:
    r = M.classification_report(model.transform(test), 0).first()
    n_train = train.count()
    train.unpersist()
    return spark.createDataFrame([(n_train, r["n_test"], r["accuracy"], r["error"], r["majority"])],
                                 "n_train bigint, n_test bigint, accuracy double, error double, majority double")


def topic_ovr_logistic(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Held-out accuracy of one-vs-rest logistic regression on hashed terms."""
    model, train, test = fit_topic_model(spark, base, M.one_vs_rest(M.logistic()), seed)
    return _report(spark, model, train, test)


def topic_ovr_linear_svc(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Held-out accuracy of one linear SVM per topic, combined one-vs-rest."""
    model, train, test = fit_topic_model(spark, base, M.one_vs_rest(M.linear_svc()), seed)
    return _report(spark, model, train, test)


def topic_forest_classifier(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Held-out accuracy of a default forest on hashed terms."""
    model, train, test = fit_topic_model(spark, base, M.forest_classifier(seed), seed)
    return _report(spark, model, train, test)


def topic_quarterly_backtest(spark: SparkSession, base: str, buckets: int = BUCKETS) -> DataFrame:
    """Accuracy of a topic classifier that is retrained every quarter.

    For each UTC quarter, one-vs-rest logistic regression is fitted on all
    documents posted before it and predicts those posted in it.  Reposts take no
    part.  A topic that the training documents lack is never predicted, so its
    documents count as wrong."""
    docs = topic_documents(spark, base).where("terms is not null and doc_id = first_doc_id and posted_at is not null")
    docs = docs.select("topic", "terms", F.trunc(utc_day("posted_at"), "quarter").alias("quarter_start"))
    topics = StringIndexer(inputCol="topic", outputCol="label").fit(docs)
    samples = topics.transform(hash_terms(docs, "terms", buckets, "features")).select("quarter_start", "label", "features")
    rows, n_train = [], 0
    with M.cached(samples):
        # One row per calendar quarter.
        for quarter, n in samples.groupBy("quarter_start").count().orderBy("quarter_start").collect():
            if n_train:
                model = M.one_vs_rest(M.logistic()).fit(samples.where(F.col("quarter_start") < quarter))
                r = M.classification_report(model.transform(samples.where(F.col("quarter_start") == quarter)), n_train).first()
                rows.append((quarter, n_train, n, r["accuracy"], r["majority"]))
            n_train += n
    return spark.createDataFrame(rows, "quarter_start date, n_train bigint, n_test bigint, accuracy double, majority double")
