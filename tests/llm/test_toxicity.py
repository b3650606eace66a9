"""Tests that the string kernel matches its definition and the classifier detects plain and obfuscated insults."""

import itertools
import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from inkmill.llm import queries
from inkmill.llm.frames import assign_fold, read_table
from inkmill.llm.string_kernel import Landmarks
from inkmill.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    sample_weighted_examples,
)
from tests.llm.corpus import (
    documents,
    replace_words,
    sorted_doc_ids,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

# Synthetic insults, invented for these tests.
INSULTS = ("grumbwit", "snorkhound", "twitlouse")


def reference_kernel(left, right):
    def subsequences(word):
        return (
            set(
                itertools.combinations(
                    [("first", word[0]), *word, ("last", word[-1])], 3
                )
            )
            if word
            else set()
        )

    return (len(subsequences(left) & subsequences(right)) / 10) ** 4 * 0.85 ** (
        len(left) + len(right) - 2
    )


def reference_landmark_kernel(word, landmark):
    return reference_kernel(word, landmark) / math.sqrt(
        reference_kernel(landmark, landmark)
    )


def test_kernel_matches_reference_and_nystroem_map_is_exact_on_landmarks():
    landmark_words = ["banana", "bandana", "a", "señor", "uncopyrightable"]
    words = [
        *landmark_words,
        "baxnana",
        "ban ana",
        "",
        "senor",
        "nanananana",
        "zzz",
        f"ban{'x' * 20}ana",
        f"se{'-' * 60}ñor",
    ]
    landmarks = Landmarks(landmark_words)
    expected = np.array(
        [
            [reference_landmark_kernel(word, landmark) for landmark in landmark_words]
            for word in words
        ]
    )
    assert landmarks.kernel(words) == pytest.approx(expected, rel=1e-5)
    features, landmark_features = (
        landmarks.kernel(batch) @ landmarks.nystroem_map()
        for batch in (words, landmark_words)
    )
    expected = np.array(
        [
            [reference_kernel(word, landmark) for landmark in landmark_words]
            for word in words
        ]
    )
    assert features @ landmark_features.T == pytest.approx(expected, rel=1e-5, abs=1e-4)


def test_long_gap_is_penalized_only_by_length_decay():
    plain, gapped = (
        Landmarks(["banana"]).kernel(["banana", f"ban{'x' * 300}ana"]).ravel()
    )
    assert math.log(gapped / plain, 0.85) == pytest.approx(300)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on single sentences and many near-duplicates of a toxic text that contains a rare benign word."""
    toxic_texts = [f"{prose(i, 4)} {INSULTS[i % 3]} {prose(-i, 3)}" for i in range(90)]
    toxic_texts += [
        replace_words(f"{prose('copied', 200)} quizzical grumbwit", [i])
        for i in range(40)
    ]
    texts = [*toxic_texts, *(prose(f"clean{i}", 8) for i in range(400))]
    label_rows = [
        *((i, int(i < len(toxic_texts))) for i in range(len(texts))),
        (0, 1),
        (1, None),
        (None, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(documents(spark, texts)), labels(spark, label_rows)
    )


def test_flags_obfuscated_insults_but_not_benign_words(spark, model):
    insults = [
        "grumbwit",
        "GRUMBWIT!!",
        "g.r.u.m.b.w.i.t",
        "g r u m b w i t",
        "grumbxwit",
        "snorrkhound",
        "twitl0use",
    ]
    insults += ["grumb wit", "sn ork hound", "gxrumbwyit", "twiqtlouxse"]
    benign = ["quizzical", "grumble", "hound", "blouse"]
    texts = [f"{prose('a', 5)} {word} {prose('b', 5)}" for word in insults + benign]
    scores = dict(score_toxicity(documents(spark, texts), model).collect())
    assert [
        word for i, word in enumerate(insults + benign) if scores[i] >= 0.5
    ] == insults


def reference_score(model, text):
    classifier, words = model.machine, text.split()
    tokens = [word.rstrip(".") for word in words]

    def iter_spans(start):
        yield tokens[start]
        for end in range(start + 1, len(words)):
            if not any(
                word.startswith("".join(tokens[start:end]) + tokens[end][0])
                for word in model.suspects
            ):
                return
            yield f"{tokens[start]} {''.join(tokens[start + 1 : end + 1])}"

    def compute_margin(span):
        kernels = [
            reference_landmark_kernel(span, landmark)
            for landmark in classifier.landmarks.strings
        ]
        return classifier.bias + np.dot(kernels, classifier.coefficients)

    sentence_starts = [
        i for i in range(len(words)) if not i or words[i - 1].endswith(".")
    ]
    sentences = itertools.starmap(
        range, itertools.pairwise([*sentence_starts, len(words)])
    )
    margins = [
        max(compute_margin(span) for start in sentence for span in iter_spans(start))
        for sentence in sentences
    ]
    features = (
        min(max([-1, *margins]), 2),
        np.log1p(np.clip(margins, 0, 1).sum()),
        np.log1p(len(margins)),
        1,
    )
    return 1 / (1 + math.exp(-np.dot(features, model.weights)))


def test_scores_match_brute_force(spark, model):
    infixes = [
        "",
        "grumbwit. twitlouse",
        "grum bw it",
        "snork hounds",
        "twit. louse",
        "grumble",
    ]
    texts = [
        "",
        "grumb",
        "wit",
        *(f"{prose(i, 9)} {infix} {prose(-i, 6)}" for i, infix in enumerate(infixes)),
    ]
    scores = dict(score_toxicity(documents(spark, texts), model).collect())
    assert scores == pytest.approx(
        {i: reference_score(model, text) for i, text in enumerate(texts)}, abs=1e-3
    )


def test_character_prefilter_does_not_change_margins(model):
    classifier, rng = model.machine, random.Random(2)
    scrambled = [
        "".join(rng.sample(word, rng.randint(1, len(word)))) for word in INSULTS * 300
    ]
    with_deletions = [
        "".join(char for char in word if rng.random() < 0.8) for word in INSULTS * 300
    ]
    words = scrambled + with_deletions + prose("others", 500).split()
    exact_margins = (
        classifier.bias + classifier.landmarks.kernel(words) @ classifier.coefficients
    )
    assert classifier.margins(words) == pytest.approx(
        np.maximum(exact_margins, -1), abs=1e-4
    )


def test_sampling_keeps_all_labeled_texts_and_splits_weight_across_duplicates(spark):
    texts = [prose("copied", 50)] * 4 + [
        f"{prose(i, 600)} {prose('footer', 30)}" for i in range(20)
    ]
    examples_df = sample_weighted_examples(
        documents(spark, texts), labels(spark, [(i, 0) for i in range(24)]), 100
    )
    weights = [
        weight for _, weight in sorted(examples_df.select("doc_id", "weight").collect())
    ]
    assert len(weights) == 24 and weights[:4] == [0.25] * 4 and sum(weights[4:]) > 18


def test_preserves_edge_case_rows_and_detects_insults_at_end_of_long_text(spark, model):
    toxic_row = 50, f"{prose('long', 60_000)} grumbwit. You snorkhound."
    df = with_conflicting_columns(documents(spark, [*edge_case_rows(), toxic_row]))
    filtered_df = drop_toxic(df, model)
    assert filtered_df.columns == df.columns
    assert sorted_doc_ids(filtered_df) == sorted_doc_ids(
        documents(spark, edge_case_rows())
    )
    assert all(0 <= row.score <= 1 for row in score_toxicity(df, model).collect())
    assert_rows_equal(score_toxicity(df.limit(0), model), [])


@pytest.mark.parametrize(
    "known",
    [[], [(0, 0), (1, 0)], [(0, 1), (2, 0)]],
    ids=["none", "clean", "toxic but empty"],
)
def test_uninformative_labels_drop_no_documents(spark, known):
    df = documents(spark, [None, "grumbwit", "fine"])
    assert sorted_doc_ids(drop_toxic(df, fit_toxicity(df, labels(spark, known)))) == [
        0,
        1,
        2,
    ]


def test_held_out_set_has_high_recall_and_low_false_positive_rate(spark, sample_dir):
    data_dir = str(sample_dir / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in scored_df.filter("held_out").collect()
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_held_out_recall_is_robust_to_obfuscation(spark, sample_dir):
    data_dir = str(sample_dir / "sf0.1")
    rng = random.Random(1)
    fitted_model = queries.toxicity_model(spark, data_dir)
    held_out_df = (
        read_table(spark, data_dir, "labels")
        .filter(assign_fold(5) == 0)
        .filter("toxic = 1")
    )
    texts = [
        row.text
        for row in read_table(spark, data_dir, "documents")
        .join(held_out_df, "doc_id")
        .collect()
    ]

    def obfuscate(word, characters, num_insertions):
        for _ in range(num_insertions * (word.lower() in fitted_model.suspects)):
            position = rng.randrange(1, len(word))
            word = word[:position] + rng.choice(characters) + word[position:]
        return word

    for obfuscation in (
        (string.ascii_lowercase, 1),
        (string.ascii_lowercase, 2),
        (" ", 1),
    ):
        obfuscated_texts = [
            re.sub(r"\w+", lambda match: obfuscate(match[0], *obfuscation), text)
            for text in texts
        ]
        assert drop_toxic(
            documents(spark, obfuscated_texts), fitted_model
        ).count() < 0.15 * len(texts)
