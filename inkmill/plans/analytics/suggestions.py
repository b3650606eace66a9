"""Recommend works to readers using collaborative filtering.

A rating is modelled as the global mean, plus the work and reader biases, plus the dot product of their latent
factors. Each reader gets the exact top-k unreviewed works under that model, computed by block matrix multiplication
of readers and works, pruning works that cannot reach the top k.
"""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    ifnull,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from inkmill.functions.text import or_default
from inkmill.jobs import job
from inkmill.operators.columns import create_literal_df, project
from inkmill.operators.factorization import FactorizationConfig, dot, factorize
from inkmill.operators.keyed import lookup
from inkmill.operators.materialize import checkpoint_with_metrics
from inkmill.operators.parallel import run_concurrently
from inkmill.operators.top_products import ItemBlocks
from inkmill.plans.analytics.predictions import (
    score_errors,
    parse_ten_point_score,
    clamp_score,
)
from inkmill.plans.sites.records import get_latest_reviews
from inkmill.sources.collections import read
from inkmill.sources.store import Store

HELD_OUT_ONE_IN = 10

_RESULT_SCHEMA = (
    "reader string, position int, record_key string, predicted_score double"
)


class RecommenderModel(NamedTuple):
    """The global mean rating, plus reader and work tables of biases (`*_bias`) and latent factors (`*_taste`)."""

    mean: float
    readers: DataFrame
    works: DataFrame

    def expected(self) -> Column:
        """Return the predicted score for a row joined to both tables. Missing biases and factors contribute zero."""
        terms = ("reader_bias", "work_bias", dot("reader_taste", "work_taste"))
        return sum((or_default(term, 0.0) for term in terms), lit(self.mean))


def get_review_ratings(source_records: DataFrame) -> DataFrame:
    """Return one row per `reader` and reviewed work, with their mean score for it, if any, as `actual`."""
    reviews = get_latest_reviews(source_records).filter("review.user != ''")
    scores = project(
        reviews,
        "record_key",
        reader="review.user",
        score=parse_ten_point_score("review.score"),
    )
    return scores.groupBy("reader", "record_key").agg(avg("score").alias("actual"))


def get_list_ratings(reader_scores: DataFrame) -> DataFrame:
    """Return one row per `reader` and listed work, with the latest valid score (1 to 10), if any, as `actual`."""
    entries = reader_scores.filter("reader != '' AND record_key != ''")
    order_key = when(col("score").between(1, 10), struct("fetched_at", "score_id"))
    return entries.groupBy("reader", "record_key").agg(
        max_by("score", order_key).cast("double").alias("actual")
    )


def fit_recommender(
    ratings: DataFrame, mean: float, fitting: FactorizationConfig
) -> RecommenderModel:
    """Fit a matrix factorization model to the mean-centred `actual` ratings."""
    readers, works = factorize(
        ratings.withColumn("value", col("actual") - mean),
        "reader",
        "record_key",
        fitting,
    )
    return RecommenderModel(
        mean,
        readers.toDF("reader", "reader_bias", "reader_taste"),
        works.toDF("record_key", "work_bias", "work_taste"),
    )


def evaluate_on_holdout(model: RecommenderModel, ratings: DataFrame) -> dict:
    """Compute the model's RMSE on held-out ratings and the baseline RMSE of always predicting the mean."""
    with_factors = lookup(
        lookup(ratings, model.readers, "reader"), model.works, "record_key"
    )
    return score_errors(
        with_factors.withColumn("predicted", clamp_score(model.expected())), model.mean
    )


def suggest_works(
    model: RecommenderModel, interactions: DataFrame, count: int
) -> DataFrame:
    """Return the top `count` unreviewed works by predicted score for each reader in `interactions`."""
    works = project(
        model.works, item="record_key", bias="work_bias", factors="work_taste"
    )
    zero_factors = array_repeat(
        lit(0.0), max((len(work.factors) for work in works.take(1)), default=0)
    )
    readers = (
        interactions.select("reader").distinct().join(model.readers, "reader", "left")
    )
    queries = project(
        readers, query="reader", factors=ifnull("reader_taste", zero_factors)
    )
    top_items = ItemBlocks(works).best(
        queries, project(interactions, query="reader", item="record_key"), count
    )
    suggestions = project(
        top_items, "position", "product", reader="query", record_key="item"
    )
    predicted_score = clamp_score(
        model.mean + or_default("reader_bias", 0.0) + col("product")
    )
    with_biases = suggestions.join(model.readers, "reader", "left")
    return project(
        with_biases, "reader", "position", "record_key", predicted_score=predicted_score
    )


def _train_and_suggest(
    store: Store,
    name: str,
    model_dir: str,
    interactions: DataFrame,
    count: int,
    fitting: FactorizationConfig,
) -> DataFrame:
    """Train the model, save its two tables under `model_dir`, and save the suggestions and report under `name`."""
    spark = store.spark
    is_holdout = pmod(xxhash64("reader", "record_key"), HELD_OUT_ONE_IN) == 0
    mean_exprs = avg("actual"), avg(when(~is_holdout, col("actual")))
    interactions, mean, training_mean = checkpoint_with_metrics(
        interactions, *mean_exprs
    )
    if mean is None:
        return store.table(name).replace(create_literal_df(spark, [], _RESULT_SCHEMA))
    ratings = interactions.filter("actual IS NOT NULL")

    def train_and_publish() -> DataFrame:
        model = fit_recommender(ratings, mean, fitting)
        with store.jointly(model_dir) as label:
            store.table(f"{model_dir}/reader_tastes").replace(model.readers, label)
            store.table(f"{model_dir}/work_tastes").replace(model.works, label)
        return store.table(name).replace(suggest_works(model, interactions, count))

    def evaluate(rank: int) -> dict:
        eval_model = fit_recommender(
            ratings.filter(~is_holdout),
            training_mean or mean,
            replace(fitting, rank=rank),
        )
        return evaluate_on_holdout(eval_model, ratings.filter(is_holdout))

    suggestions, metrics, bias_metrics = run_concurrently(
        spark, train_and_publish, lambda: evaluate(fitting.rank), lambda: evaluate(0)
    )
    store.report(
        name, {"mean_score": mean, **metrics, "bias_only_rmse": bias_metrics["rmse"]}
    )
    return suggestions


@job
def reader_suggestions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    count: int = 5,
    fitting: FactorizationConfig = FactorizationConfig(),
) -> DataFrame:
    """Recommend the unreviewed works with the highest predicted scores to each reader.

    The model used for suggestions is trained on all ratings and saved in the store. For the run report, a separate
    model is trained with a 10% holdout, and its holdout RMSE is compared with bias-only and global-mean baselines.
    """
    interactions = get_review_ratings(read(spark, data_dir, "source_records"))
    return _train_and_suggest(
        Store(spark, store_dir),
        "reader_suggestions",
        "models",
        interactions,
        count,
        fitting,
    )


@job
def reader_list_suggestions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    count: int = 5,
    fitting: FactorizationConfig = FactorizationConfig(),
) -> DataFrame:
    """Recommend works using the scores on readers' own review lists, which give a much stronger preference signal.

    Duplicate list entries use the latest valid score (1 to 10). An entry with no valid score is excluded from training,
    but its work is still never suggested to that reader. Training and reporting work as in `reader_suggestions`.
    """
    interactions = get_list_ratings(read(spark, data_dir, "reader_scores"))
    return _train_and_suggest(
        Store(spark, store_dir),
        "reader_list_suggestions",
        "list_models",
        interactions,
        count,
        fitting,
    )
