"""A small sentiment classifier learned from headlines that a larger model has scored.

Words and word pairs are hashed and weighed by a logistic regression, which Spark fits over
all training headlines.  The whole pipeline is saved as one folder, from which scoring jobs
load it (``sentiment.default_scorer``).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.operators.dedup import latest_scoring_order

LABELS = ("positive", "negative", "neutral")
TEST_HOURS = 12
FEATURES = 1 << 14
REGULARIZATION = 3e-3
OWN_COLUMNS = ("_text", "_words", "_pairs", "_word_counts", "_pair_counts", "_features", "_raw", "_probability", "_prediction")


def scored_articles(raw_news: DataFrame) -> DataFrame:
    """``article_id, headline, sentiment, first_landed`` of every article with one of the
    three labels, taken from its latest scoring."""
    latest = raw_news.filter(F.col("article_id").isNotNull()).groupBy("article_id").agg(
        F.min_by(F.struct("headline", F.lower("sentiment").alias("sentiment")), latest_scoring_order()).alias("row"),
        F.min("ingested_at").alias("first_landed"))
    return latest.select("article_id", "row.*", "first_landed").filter(F.col("sentiment").isin(*LABELS))


def split_by_landing(articles: DataFrame, raw_news: DataFrame, hours: int = TEST_HOURS) -> tuple[DataFrame, DataFrame]:
    """Articles for training, and those that first landed in the last ``hours`` of the table."""
    newest = raw_news.agg(F.max("ingested_at")).scalar()
    late = F.coalesce(F.col("first_landed") > newest - F.make_dt_interval(hours=F.lit(hours)), F.lit(False))
    return articles.filter(~late), articles.filter(late)


def train_classifier(articles: DataFrame) -> PipelineModel:
    """A pipeline from ``_text`` to ``_prediction`` and ``_probability``, learned from the
    ``headline`` and ``sentiment`` of at least one article."""
    words = "SELECT *, filter(split(lower(_text), '[^\\\\p{L}\\\\p{N}]+'), w -> w != '') AS _words FROM __THIS__"
    stages = [
        SQLTransformer(statement=words),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="_words", outputCol="_word_counts"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="_pairs", outputCol="_pair_counts"),
        VectorAssembler(inputCols=["_word_counts", "_pair_counts"], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", rawPredictionCol="_raw", probabilityCol="_probability",
                           predictionCol="_prediction", family="multinomial", regParam=REGULARIZATION, standardization=False, maxIter=50),
    ]
    label = F.array_position(F.array(*map(F.lit, LABELS)), F.col("sentiment")).cast("double") - 1
    return Pipeline(stages=stages).fit(articles.select(F.coalesce("headline", F.lit("")).alias("_text"), label.alias("_label")))


class DistilledScorer:
    """Headline scorer of a saved classifier, evaluated in the JVM."""

    def __init__(self, path: str, decimals: int | None = 4):
        self.path, self.decimals = path, decimals

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        scored = PipelineModel.load(self.path).transform(df.withColumn("_text", F.coalesce(F.col(text_col), F.lit(""))))
        best = F.array_max(vector_to_array("_probability"))
        label = F.get(F.array(*map(F.lit, LABELS)), F.col("_prediction").cast("int"))
        return scored.withColumn("sentiment", label).withColumn(
            "sentiment_score", best if self.decimals is None else F.round(best, self.decimals)).drop(*OWN_COLUMNS)
