"""Tests for the language model's token counts, normalisation and held-out scores against a unigram baseline."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from inkmill.llm import queries
from inkmill.llm.language_model import (
    LanguageModelConfig,
    _count_tokens,
    fit_language_model,
    score_documents,
)
from inkmill.llm.log_bilinear import LogBilinear
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal


def tokenize_text(text):
    return [
        *split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")),
        "\n",
    ]


def test_edge_case_scores_match_reference_when_most_counts_are_joined(spark):
    train_texts = [
        *(text for _, text in edge_case_rows()[:8]),
        "x" * 5000,
        prose("training", 3000),
    ]
    config = LanguageModelConfig(
        token_units=8,
        ending_units=16,
        token_classes=2,
        ending_classes=4,
        common_tokens=200,
    )
    model = fit_language_model(documents(spark, train_texts), config)
    counts = Counter(token for text in train_texts for token in tokenize_text(text))
    assert len(model.common) < len(counts) / 10

    unit_by_token = {
        token: 16 + i for i, token in enumerate(model.units.own.to_pylist())
    }
    unit_counts = Counter(range(16))

    def get_unit(token):
        return unit_by_token.get(token, zlib.crc32(token[-2:].encode()) % 16)

    for token, count in counts.items():
        unit_counts[get_unit(token)] += count + 1

    expected = []
    for doc_id, text in edge_case_rows():
        tokens = tokenize_text(text)
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        unit_log_prob = model.network.log_probabilities(
            np.array(list(map(get_unit, tokens))), np.array([len(tokens)])
        ).sum()
        within_unit_score = sum(
            math.log10((counts[token] + 1) / unit_counts[get_unit(token)])
            for token in tokens
        )
        score = pytest.approx(
            unit_log_prob / math.log(10) + within_unit_score, rel=1e-5
        )
        expected.append(
            (
                doc_id,
                len(tokens),
                sum(token in counts for token in tokens),
                base_score,
                score,
            )
        )
    assert_rows_equal(
        score_documents(
            with_conflicting_columns(documents(spark, edge_case_rows())), model
        ),
        expected,
    )


def test_token_counts_are_preaggregated_across_batches():
    texts = ["", *(prose(i % 7, 50) for i in range(20))]
    partial_counts = pa.Table.from_batches(
        _count_tokens(pa.record_batch({"text": [text]}) for text in texts)
    )
    sums = partial_counts.group_by("token").aggregate([("count", "sum")]).to_pydict()
    assert dict(zip(sums["token"], sums["count_sum"])) == Counter(
        token for text in texts for token in tokenize_text(text)
    )
    assert len(partial_counts) < sum(len(set(tokenize_text(text))) for text in texts)


def test_model_fit_on_empty_corpus_scores_documents(spark):
    model = fit_language_model(documents(spark, []))
    assert_rows_equal(score_documents(documents(spark, []), model), [])
    (row,) = score_documents(documents(spark, ["two words"]), model).collect()
    assert (row.n_known, row.base_score, row.score) == (
        0,
        0.0,
        pytest.approx(-3 * math.log10(256)),
    )


@pytest.mark.parametrize("classes, dimensions", [(1, 8), (3, 7), (12, 8)])
def test_network_learns_next_class_and_unit_with_normalised_probabilities(
    classes, dimensions
):
    rng = np.random.default_rng(0)
    network = LogBilinear(
        np.ones(12), np.arange(12) % classes, context=2, dimensions=dimensions
    )
    cyclic_sequences = ((rng.integers(12, size=(8000, 1)) + np.arange(20)) % 12).ravel()
    network.learn(cyclic_sequences, np.full(8000, 20), rng)
    candidate_trigrams = np.column_stack(
        (np.full(12, 3), np.full(12, 4), np.arange(12))
    ).ravel()
    probabilities = np.exp(
        network.log_probabilities(candidate_trigrams, np.full(12, 3))
    )[2::3]
    assert probabilities.sum() == pytest.approx(1, rel=1e-5)
    assert probabilities[5] > 0.9


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = (
        queries.language_model_scores(spark, str(sample_dir / "sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert all(zlib.crc32(str(row.doc_id).encode()) % 7 == 2 for row in held_out)
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)
    assert (
        sum(row.score - row.base_score for row in held_out)
        / sum(row.n_tokens for row in held_out)
        > 0.35
    )


def test_model_is_independent_of_input_partitioning(spark):
    df = documents(spark, [prose(i % 150, 100) for i in range(200)])
    config = LanguageModelConfig(shard_tokens=1000)
    baseline, *states = (
        fit_language_model(df.repartition(count), config).network.state
        for count in (1, 48, 211)
    )
    assert all(np.array_equal(baseline, state) for state in states)


def test_network_matches_reference_forward_pass_and_numerical_gradient():
    rng = np.random.default_rng(0)
    frequencies = np.arange(1.0, 6)
    classes = np.array([0, 1, 0, 1, 0])
    network = LogBilinear(frequencies, classes, context=2, dimensions=4)
    network.state[0] = weights = rng.normal(0, 0.5, network.state.shape[1])

    def compute_logits(params, history):
        """Return logits for the five units and two classes. In `history`, 5 is the start-of-text padding id."""
        inputs, positions, outputs, biases = network._parts(params)
        last, second_last = (
            inputs[7] if unit == 5 else inputs[unit] + inputs[5 + classes[unit]]
            for unit in history
        )
        return np.split(
            outputs @ (last @ positions[:4] + second_last @ positions[4:]) + biases, [5]
        )

    def compute_probability(unit, history):
        unit_logits, class_logits = compute_logits(weights, history)
        class_scores = np.bincount(classes, frequencies) * np.exp(class_logits)
        unit_scores = frequencies * np.exp(unit_logits) * (classes == classes[unit])
        return (
            class_scores[classes[unit]]
            / class_scores.sum()
            * unit_scores[unit]
            / unit_scores.sum()
        )

    units = [3, 1, 0, 4]
    histories = [(5, 5), (3, 5), (1, 3), (0, 1)]
    expected = np.log(list(map(compute_probability, units, histories)))
    assert network.log_probabilities(np.array(units), np.array([4])) == pytest.approx(
        expected, rel=1e-4
    )

    noise_classes = [[0, 1, 1]]
    noise_units = [[1, 3], [2, 2]]

    def nce_objective(logits, target, noise):
        log_odds = logits - math.log(len(noise))
        return (
            -np.logaddexp(0, -log_odds[target]) - np.logaddexp(0, log_odds[noise]).sum()
        )

    def log_likelihood(params):
        logits = [compute_logits(params, history) for history in histories]
        return sum(
            nce_objective(unit_logits, unit, noise_units[i // 2])
            + nce_objective(class_logits, classes[unit], noise_classes[0])
            for i, (unit, (unit_logits, class_logits)) in enumerate(zip(units, logits))
        )

    steps = 1e-5 * np.eye(len(weights))
    numerical_gradient = [
        (log_likelihood(weights + step) - log_likelihood(weights - step)) / 2e-5
        for step in steps
    ]
    gradient = network.gradient(
        *map(np.array, (histories, units, noise_classes, noise_units))
    )
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)
