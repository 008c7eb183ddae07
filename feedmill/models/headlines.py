"""Models that predict a record's missing signal or sentiment from its headline.

Both are linear bag-of-words models, trained on records that arrived before a cutoff date and
evaluated on the rest. Each training run writes ``model`` and ``test_report`` to its output folder.
"""

import datetime
import logging
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.columns import empty_as_null
from feedmill.functions.times import arrival_day
from feedmill.operators.mapping import filter_non_empty
from feedmill.reports.profiles import valid_sentiment
from feedmill.sinks.files import store
from feedmill.sources.parquet import load_signals

log = logging.getLogger(__name__)

TEST_START_DATE = datetime.date(2019, 12, 18)
HASHED_FEATURES = 1 << 16
SMOOTHING = 0.1


def _tokenize_titles(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "words", F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{N}]+"), 0)
    )


def _build_hashing_tf() -> HashingTF:
    """Build the feature hashing stage, which covers every word without collecting a vocabulary."""
    return HashingTF(
        inputCol="words", outputCol="features", numFeatures=HASHED_FEATURES, binary=True
    )


def _train_test_split(
    signals: DataFrame, target: Column, test_start: datetime.date
) -> tuple[DataFrame, DataFrame]:
    """Split rows with a title and a non-null ``target`` into train (before ``test_start``) and test sets."""
    labelled_df = (
        filter_non_empty(signals, "title")
        .select("title", target.alias("target"), arrival_day().alias("day"))
        .dropna(subset="target")
    )
    return labelled_df.filter(F.col("day") < test_start), labelled_df.filter(
        F.col("day") >= test_start
    )


def _save_model(model: PipelineModel, report: DataFrame, folder: str) -> PipelineModel:
    model.write().save(f"{folder}/model")
    log.info(
        "%s on the test rows: %s",
        folder,
        store(report, f"{folder}/test_report").first(),
    )
    return model


def load_model(folder: str) -> PipelineModel:
    """Load the model that a training run saved in ``folder``."""
    return PipelineModel.load(f"{folder}/model")


def predict_signal(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add ``predicted_signal`` based on ``title``. The prediction is null if ``model`` is None."""
    if model is None:
        return df.withColumn("predicted_signal", F.lit(None).cast("string"))
    indexer, hashing_tf, classifier = model.stages
    signal = F.get(F.lit(list(indexer.labels)), F.col("prediction").cast("int"))
    scored_df = classifier.transform(hashing_tf.transform(_tokenize_titles(df)))
    return scored_df.select(*df.columns, signal.alias("predicted_signal"))


def predict_sentiment(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add ``predicted_sentiment`` based on ``title``, clipped to [-1, 1], or null if ``model`` is None."""
    if model is None:
        return df.withColumn("predicted_sentiment", F.lit(None).cast("double"))
    clipped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("prediction")))
    return model.transform(_tokenize_titles(df)).select(
        *df.columns, clipped.alias("predicted_sentiment")
    )


def train_signal_model(
    signals: DataFrame, folder: str, test_start: datetime.date = TEST_START_DATE
) -> PipelineModel | None:
    """Train, evaluate and save a signal classifier. Return None if the training set is empty.

    Complement naive Bayes (Rennie et al., 2003) is fitted from counts without iterating, and
    tolerates class imbalance on the order of 1000:1.
    """
    train_df, test_df = _train_test_split(signals, empty_as_null("signal"), test_start)
    n_train, majority_class = train_df.agg(
        F.count("*"), F.mode("target", deterministic=True)
    ).first()
    if not n_train:
        return None
    stages = [
        StringIndexer(inputCol="target", outputCol="label"),
        _build_hashing_tf(),
        NaiveBayes(
            modelType="complement",
            smoothing=SMOOTHING,
            rawPredictionCol="",
            probabilityCol="",
        ),
    ]
    model = Pipeline(stages=stages).fit(_tokenize_titles(train_df))

    def accuracy(prediction: Column) -> Column:
        return F.avg((F.col("target") == prediction).cast("int"))

    report = predict_signal(model, test_df).agg(
        F.lit(n_train).cast("long").alias("n_train"),
        F.count("*").alias("n_test"),
        accuracy(F.col("predicted_signal")).alias("accuracy"),
        accuracy(F.lit(majority_class)).alias("baseline_accuracy"),
    )
    return _save_model(model, report, folder)


def train_sentiment_model(
    signals: DataFrame, folder: str, test_start: datetime.date = TEST_START_DATE
) -> PipelineModel | None:
    """Train, evaluate and save a sentiment regressor. Return None if the training set is empty.

    Uses lasso because few words carry sentiment. The L1 penalty decreases as the training set grows.
    """
    train_df, test_df = _train_test_split(signals, valid_sentiment(), test_start)
    n_train, train_mean = train_df.agg(F.count("*"), F.avg("target")).first()
    if not n_train:
        return None
    lasso = LinearRegression(
        labelCol="target",
        solver="l-bfgs",
        maxIter=20,
        elasticNetParam=1.0,
        regParam=0.3 / math.sqrt(n_train),
    )
    model = Pipeline(stages=[_build_hashing_tf(), lasso]).fit(
        _tokenize_titles(train_df)
    )

    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg((F.col("target") - prediction) ** 2))

    report = predict_sentiment(model, test_df).agg(
        F.lit(n_train).cast("long").alias("n_train"),
        F.count("*").alias("n_test"),
        rmse(F.col("predicted_sentiment")).alias("rmse"),
        rmse(F.lit(train_mean)).alias("baseline_rmse"),
    )
    return _save_model(model, report, folder)


def _distinct_titles(signals: DataFrame, target: Column, count_alias: str) -> DataFrame:
    """Return each distinct title with its count of rows where ``target`` is null."""
    by_title = filter_non_empty(signals, "title").groupBy("title")
    return by_title.agg(F.count_if(target.isNull()).alias(count_alias))


def learn_missing_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a signal for every headline, to fill in the unlabelled rows excluded from signal counts."""
    signals = load_signals(spark, data_dir)
    model = train_signal_model(signals, storage.work_folder(spark, "signal_model"))
    titles = _distinct_titles(signals, empty_as_null("signal"), "n_unlabelled")
    return predict_signal(model, titles).select(
        "title", "predicted_signal", "n_unlabelled"
    )


def learn_missing_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a sentiment for every headline, to impute missing or invalid scores."""
    signals = load_signals(spark, data_dir)
    model = train_sentiment_model(
        signals, storage.work_folder(spark, "sentiment_model")
    )
    titles = _distinct_titles(signals, valid_sentiment(), "n_missing")
    return predict_sentiment(model, titles).select(
        "title", "predicted_sentiment", "n_missing"
    )
