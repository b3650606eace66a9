"""Test approximate aggregates against exact values, link candidates against brute force, and models on holdout data."""

import math
import random
import re
from collections import defaultdict

from pyspark.sql.functions import lit

from inkmill.operators import top_products
from inkmill.operators.factorization import FactorizationConfig
from inkmill.plans.analytics import predictions
from inkmill.plans.analytics.linking import title_link_candidates
from inkmill.plans.analytics.popularity import (
    follows_percentiles,
    reviewer_reach_estimate,
)
from inkmill.plans.analytics.suggestions import (
    RecommenderModel,
    get_list_ratings,
    reader_list_suggestions,
    reader_suggestions,
    suggest_works,
)
from inkmill.sources.collections import read
from inkmill.sources.store import Store
from tests.brute_force.videos import load_latest_works, get_at_path
from tests.datasets import load
from tests.rows import at, source_record, snapshot, work
from tests.support import assert_rows_equal, report


def test_percentiles_are_within_rank_error_tolerance(spark, data):
    rng = random.Random(0)
    follows = {
        "a": [int(rng.paretovariate(0.5)) % 10**9 for _ in range(20_000)],
        "missing": [7],
    }
    stats = [
        snapshot(f"{work_id}{n}", work_id, "1751328000", str(value))
        for work_id in follows
        for n, value in enumerate(follows[work_id])
    ]
    invalid_stats = [
        snapshot("x", "a", "1751328000", "NaN"),
        snapshot("y", "a", "0", "1"),
    ]
    data_dir = data(
        stat_docs=stats + invalid_stats,
        manga_docs=[work("1", "a", originalLanguage="ja")],
    )
    ja_row, unknown_row = sorted(follows_percentiles(spark, data_dir).collect())

    assert (
        unknown_row.original_language,
        str(unknown_row.week_start),
        *unknown_row[2:],
    ) == ("unknown", "2025-06-30", 1, 7, 7, 7)
    assert ja_row.snapshots == 20_000
    for quantile, value in zip((0.5, 0.9, 0.99), ja_row[3:]):
        assert (
            value
            in sorted(follows["a"])[
                round((quantile - 0.002) * 20_000) : round((quantile + 0.002) * 20_000)
            ]
        )


def test_reach_estimates_are_close_to_exact_distinct_counts(spark, data):
    def make_record(record_id, key, when, user_ids):
        return source_record(
            record_id,
            key,
            when,
            reviews=[None, {"user": ""}, *({"user": f"u{uid}"} for uid in user_ids)],
        )

    records = [
        make_record(1, "mal_1", "2025-07-06T23:59:59", range(30_000)),
        make_record(2, "mal_1", "2025-07-07", range(20_000, 40_000)),
        make_record(3, "al_1", "2025-07-07", range(3)),
        make_record(4, "mu_1", "2025-07-07", []),
    ]
    exact_counts = {
        ("mal", "2025-06-30"): 30_000,
        ("mal", "2025-07-07"): 20_000,
        ("mal", "all"): 40_000,
        ("al", "2025-07-07"): 3,
        ("al", "all"): 3,
        ("all", "2025-06-30"): 30_000,
        ("all", "2025-07-07"): 20_003,
        ("all", "all"): 40_000,
    }
    estimates = {
        row[:2]: row[2]
        for row in reviewer_reach_estimate(
            spark, data(source_records=records * 2)
        ).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= 0.03 * count
        for key, count in exact_counts.items()
    )


def test_link_candidate_precision_and_recall_against_brute_force(spark, rough_data):
    def extract_trigrams(title):
        normalized = re.sub("[^a-zA-Z0-9]+", " ", title or "").strip().lower()
        return {normalized[start : start + 3] for start in range(len(normalized) - 2)}

    attempts = sorted(
        load(rough_data, "source_records"),
        key=lambda row: (row["fetched_at"], row["record_id"]),
    )
    latest_records = {
        row["_id"]: (
            row["source"].removesuffix("_api"),
            extract_trigrams(row["main"]["title"]),
        )
        for row in attempts
        if row["status"] == "ok" and get_at_path(row, "main", "title", kind=str)
    }
    expected = set()
    for work_id, document in load_latest_works(rough_data).items():
        work_trigrams = extract_trigrams(
            get_at_path(document, "attributes", "title", "en", kind=str)
        )
        for key, (site, record_trigrams) in latest_records.items():
            similarity = len(work_trigrams & record_trigrams) / max(
                len(work_trigrams | record_trigrams), 1
            )
            if similarity >= 0.8 and not get_at_path(
                document, "attributes", "links", site, kind=str
            ):
                expected.add((work_id, key, site, similarity))

    actual = title_link_candidates(spark, rough_data).collect()
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected) > 0


def test_demographic_model_beats_majority_baseline_and_imputes_missing_labels(
    spark, sample_dir, store_dir
):
    data_dir = str(sample_dir / "sf0.1")
    predictions_df = predictions.demographic_prediction(spark, data_dir, store_dir)
    metrics = report(store_dir, "demographic_prediction")
    assert (
        metrics["held_out"] >= 500
        and metrics["accuracy"] >= metrics["baseline_accuracy"] + 0.2
    )
    unlabelled_df = predictions_df.filter("split = 'unlabelled'").select(
        "manga_id", "predicted"
    )
    assert_rows_equal(
        predictions.fill_demographics(spark, data_dir, store_dir),
        unlabelled_df.collect(),
    )


def test_holdout_demographics_do_not_leak_into_training(spark, data):
    works = [
        work("1", "a", publicationDemographic="josei"),
        work("2", "0", publicationDemographic="secret"),
        work("3", "b", tags=[None]),
    ]
    predictions_df = predictions.demographic_prediction(spark, data(manga_docs=works))
    assert_rows_equal(
        predictions_df,
        [("0", "test", "secret", "josei"), ("b", "unlabelled", None, "josei")],
    )


def test_review_score_model_beats_mean_baseline_and_imputes_missing_scores(
    spark, sample_dir, store_dir
):
    data_dir = str(sample_dir / "sf0.1")
    predictions_df = predictions.review_score_prediction(spark, data_dir, store_dir)
    metrics = report(store_dir, "review_score_prediction")
    assert (
        metrics["held_out"] >= 1000
        and metrics["rmse"] <= 0.85 * metrics["baseline_rmse"]
    )
    unscored_rows = (
        predictions_df.filter("split = 'unscored'")
        .select("record_key", "position", "predicted")
        .collect()
    )
    assert all(1 <= row.predicted <= 10 for row in unscored_rows)
    assert_rows_equal(
        predictions.fill_review_scores(spark, data_dir, store_dir), unscored_rows
    )


def test_review_score_model_trains_on_single_scored_review(spark, data):
    reviews = [
        {"text": "!", "score": " 7"},
        {"text": "?", "score": "07"},
        {"text": "", "score": "1"},
        None,
    ]
    predictions_df = predictions.review_score_prediction(
        spark, data(source_records=[source_record(1, "mal_3", reviews=reviews)])
    )
    assert_rows_equal(predictions_df, [("mal_3", 2, "unscored", None, 7.0)])


def test_suggestions_match_preferences_and_exclude_reviewed_works(
    spark, data, store_dir
):
    # Synthetic readers: even-numbered readers rate even-numbered works highly, and odd-numbered readers the odd ones.
    rng = random.Random(0)
    reviews = defaultdict(list)
    for reader in range(80):
        for work_id in rng.sample(range(90), 30):
            reviews[f"mal_{work_id}"].append(
                {
                    "user": str(reader),
                    "score": "9" if reader % 2 == work_id % 2 else "2",
                }
            )
    for work_id in range(88):
        reviews[f"mal_{work_id}"] += [{"user": "thorough", "score": "N/A"}, None]
    data_dir = data(
        source_records=[
            source_record(i, key, reviews=reviews[key]) for i, key in enumerate(reviews)
        ]
    )

    suggestions = defaultdict(set)
    for row in reader_suggestions(spark, data_dir, store_dir).collect():
        assert row.reader not in {
            review["user"] for review in reviews[row.record_key] if review
        }
        suggestions[row.reader].add(int(row.record_key.removeprefix("mal_")))
    assert suggestions.pop("thorough") == {88, 89}
    assert len(suggestions) == 80 and {
        len(works) for works in suggestions.values()
    } == {5}
    assert all(
        work_id % 2 == int(reader) % 2
        for reader, works in suggestions.items()
        for work_id in works
    )
    metrics = report(store_dir, "reader_suggestions")
    assert metrics["rmse"] < 0.5 * min(
        metrics["baseline_rmse"], metrics["bias_only_rmse"]
    )


def test_serving_model_includes_every_scored_work(spark, data, store_dir):
    records = [
        source_record(i, f"mal_{i}", reviews=[{"user": "one", "score": "7"}])
        for i in range(60)
    ]
    reader_suggestions(
        spark,
        data(source_records=records),
        store_dir,
        fitting=FactorizationConfig(rank=1, iterations=1),
    )
    assert Store(spark, store_dir).table("models/work_tastes").read().count() == 60


def test_suggestions_match_brute_force_top_k(spark):
    rng = random.Random(3)

    def make_factor_rows(prefix, size):
        scales = {f"{prefix}{i}": rng.choice([0, 0.1, 1, 2]) for i in range(size)}
        return [
            (key, rng.gauss(0, 1), [rng.gauss(0, scales[key]) for _ in range(4)])
            for key in scales
        ]

    readers = make_factor_rows("r", 40)
    works = make_factor_rows("w", 400)
    reviewed = {
        (reader[0], item[0])
        for reader in readers
        for item in rng.sample(works, rng.choice([1, 398]))
    }
    expected = []
    for reader, _, reader_factors in readers:
        ranked = sorted(
            works, key=lambda item: -item[1] - math.sumprod(reader_factors, item[2])
        )
        unreviewed = [key for key, _, _ in ranked if (reader, key) not in reviewed]
        expected += [
            (reader, position, key) for position, key in enumerate(unreviewed[:3], 1)
        ]

    model = RecommenderModel(
        6.0,
        spark.createDataFrame(readers, ["reader", "reader_bias", "reader_taste"]),
        spark.createDataFrame(works, ["record_key", "work_bias", "work_taste"]),
    )
    suggestions_df = suggest_works(
        model, spark.createDataFrame(list(reviewed), ["reader", "record_key"]), count=3
    )
    assert_rows_equal(suggestions_df.drop("predicted_score"), expected)


def test_tiled_top_k_matches_full_sort_and_prunes_low_norm_items(spark, monkeypatch):
    monkeypatch.setattr(top_products, "TILE_QUERIES", 7)
    rng = random.Random(5)

    def make_vector(max_abs):
        return [float(rng.randint(-max_abs, max_abs)) for _ in range(3)]

    items = [
        (f"i{n}", float(rng.randint(-2, 2)), make_vector(rng.choice([0, 1, 1, 9])))
        for n in range(300)
    ]
    queries = [(f"q{n}", make_vector(n % 4)) for n in range(30)]
    excluded = {
        (query, row[0])
        for query, _ in queries
        for row in rng.sample(items, rng.choice([0, 9, 298, 300]))
    }
    expected = []
    for query, query_factors in queries:
        ranked = sorted(
            (-bias - math.sumprod(query_factors, item_factors), item)
            for item, bias, item_factors in items
        )
        candidates = [
            (query, item, -neg_score)
            for neg_score, item in ranked
            if (query, item) not in excluded
        ]
        expected += [(*row, position) for position, row in enumerate(candidates[:4], 1)]

    blocks = top_products.ItemBlocks(
        spark.createDataFrame(items, ["item", "bias", "factors"]), block_items=20
    )
    queries_df = spark.createDataFrame(queries, ["query", "factors"])
    assert_rows_equal(
        blocks.best(
            queries_df, spark.createDataFrame(list(excluded), ["query", "item"]), 4
        ),
        expected,
    )
    pruned, unpruned = queries_df.select(
        *(blocks.last_block(lit(threshold).cast("double")) for threshold in (5, None))
    ).first()
    assert pruned < 5 and unpruned == 14


def test_list_ratings_use_latest_valid_score(spark, data):
    score_rows = [
        (1, "2025-07-12", "ann", "mal_1", 3),
        (2, "2025-07-12", "ann", "mal_1", 8),
        (2, "2025-07-12", "ann", "mal_1", 8),
        (3, "2025-07-10", "ann", "mal_1", 5),
        (4, "2025-07-13", "ann", "mal_1", 11),
        (5, "2025-07-13", "ANN", "mal_1", 0),
        (6, "2025-07-13", "", "mal_1", 7),
        (7, "2025-07-13", "ann", None, 7),
    ]
    columns = "score_id", "fetched_at", "reader", "record_key", "score"
    data_dir = data(
        reader_scores=[
            dict(zip(columns, (score_id, at(when), *rest)))
            for score_id, when, *rest in score_rows
        ]
    )
    assert_rows_equal(
        get_list_ratings(read(spark, data_dir, "reader_scores")),
        [("ann", "mal_1", 8.0), ("ANN", "mal_1", None)],
    )
    assert_rows_equal(reader_list_suggestions(spark, data()), [])


def test_reader_list_factor_model_beats_bias_only_baseline(
    spark, sample_dir, store_dir
):
    data_dir = str(sample_dir / "sf0.1")
    suggestions_df = reader_list_suggestions(spark, data_dir, store_dir)
    assert suggestions_df.join(
        read(spark, data_dir, "reader_scores"), ["reader", "record_key"]
    ).isEmpty()
    assert suggestions_df.select("record_key").distinct().count() > 100
    metrics = report(store_dir, "reader_list_suggestions")
    assert metrics["rmse"] < 0.95 * metrics["bias_only_rmse"] < metrics["baseline_rmse"]
