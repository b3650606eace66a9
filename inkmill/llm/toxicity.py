"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

A sentence is a bag of spans: its words, and word sequences that may be a single word split by spaces. Its margin is
that of its highest-scoring span, called the witness, so sentence length doesn't matter. The SVM is trained on labelled
sentences. All sentences of a clean text are clean, while a toxic text's label applies to its highest-scoring
sentences, so training alternates between selecting witnesses and fitting (Andrews, Tsochantaridis and Hofmann,
"Support Vector Machines for Multiple-Instance Learning", 2002). Logistic regression then converts a text's sentence
margins into a probability.
"""

import math
import random
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    log,
    substring,
    try_divide,
    when,
    xxhash64,
)

from inkmill.functions.text import ColumnOrName
from inkmill.llm.arrays import (
    from_binaries,
    from_lists,
    splitmix64,
    lengths_to_offsets,
    row_indices,
    ragged_arange,
    row_sums,
    sigmoid,
    to_lists,
)
from inkmill.llm.batches import map_text_batches, to_struct_array, to_valid_utf8
from inkmill.llm.frames import materialize, materialize_with_metrics
from inkmill.llm.string_kernel import MIN_MARGIN, KernelSVM, Landmarks, fit_kernel_svm
from inkmill.llm.words import WordCache, hash_shingles, split_words_with_whitespace
from inkmill.operators.columns import named, project
from inkmill.operators.keyed import lookup, top_per_group
from inkmill.operators.parallel import ensure_parallelism

THRESHOLD = 0.5

# Number of MinHash values used to estimate how much of a labelled text is unique.
COPY_HASHES = 16

# Words that share a prefix of this length are treated as having the same stem.
STEM_LETTERS = 6

# Common leetspeak characters and the letters they replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# Obfuscations used for data augmentation. Each inserts one character from each of its character sets.
OBFUSCATIONS = ((string.ascii_lowercase,), (string.ascii_lowercase,) * 2, (" ",))

_PRIOR_WEIGHTS = (2.0, 1.0, 0.0, -1.0)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training, which runs `turns` iterations on a random sample of up to `max_examples` texts.

    The landmarks are the top `suspects` toxic terms (the words that best predict the label) and the top `look_alikes`
    hard negatives (the clean spans the SVM most confuses with them). Each iteration trains on the `witnesses`
    highest-scoring distinct witnesses per label. Each toxic term among them is augmented with `variants` random
    variants per obfuscation. `cost` is the SVM's C parameter, which trades off errors against margin width.
    """

    max_examples: int = 20_000
    suspects: int = 256
    look_alikes: int = 128
    witnesses: int = 5_000
    variants: int = 12
    turns: int = 2
    cost: float = 2.0


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words, decode leetspeak and strip non-letters to undo obfuscations such as "I.d.1.o.t!!"."""
    words = pc.utf8_lower(words)
    for leet_char, letter in LEET_SUBSTITUTIONS.items():
        words = pc.replace_substring(words, leet_char, letter)
    return pc.replace_substring_regex(words, r"[^\p{L}\p{M}]+", "")


def _is_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(values, value_set).to_numpy(zero_copy_only=False)


def _row_argmax(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the flat index of the first maximum in each row. Rows must not be empty."""
    starts = lengths_to_offsets(lengths)[:-1]
    max_indices = np.flatnonzero(
        values == np.repeat(np.maximum.reduceat(values, starts), lengths)
    )
    return max_indices[np.searchsorted(max_indices, starts)]


def _obfuscate_word(word: str, insertions: tuple[str, ...], rng: random.Random) -> str:
    for characters in insertions:
        position = rng.randint(1, max(len(word) - 1, 1))
        word = word[:position] + rng.choice(characters) + word[position:]
    return word


class _SentenceScorer:
    """Applies an SVM to every sentence of the texts processed by a task."""

    def __init__(self, svm: KernelSVM, toxic_terms: list[str]):
        self._margins = WordCache(
            lambda spans: pa.array(svm.margins(spans.to_pylist()))
        )
        prefixes = {
            word[:end] for word in toxic_terms for end in range(1, len(word) + 1)
        }
        self._beginnings = pa.array(sorted(prefixes), pa.string())

    def _runs(
        self, vocabulary: pa.Array, codes: np.ndarray, is_last: np.ndarray
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield the start indices and text of the two-word spans, then the three-word spans, and so on.

        A span is extended if its letters plus the next word's first letter are a prefix of a toxic term. Only the
        first space is kept, so a word that is s p e l l e d out incurs a single gap penalty.
        """
        starts = ends = np.flatnonzero(
            _is_in(vocabulary, self._beginnings)[codes] & ~is_last
        )
        tails = pa.repeat("", len(starts))
        while len(starts):
            heads = vocabulary.take(codes[starts])
            next_words = vocabulary.take(codes[ends + 1])
            prefixes = pc.binary_join_element_wise(
                heads, tails, pc.utf8_slice_codeunits(next_words, 0, 1), ""
            )
            can_extend = _is_in(prefixes, self._beginnings) & (
                pc.binary_length(next_words).to_numpy() > 0
            )
            tails = pc.binary_join_element_wise(tails, next_words, "").filter(
                can_extend
            )
            heads = heads.filter(can_extend)
            starts = starts[can_extend]
            ends = ends[can_extend] + 1
            yield starts, pc.binary_join_element_wise(heads, tails, " ")
            is_active = (
                _is_in(pc.binary_join_element_wise(heads, tails, ""), self._beginnings)
                & ~is_last[ends]
            )
            starts = starts[is_active]
            ends = ends[is_active]
            tails = tails.filter(is_active)

    def sentences(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the witness and margin of each sentence, and the number of sentences in each text."""
        words, word_counts = split_words_with_whitespace(texts)
        encoded = words.dictionary_encode()
        is_first = ragged_arange(0, word_counts) == 0
        vocabulary = _normalize_words(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        multiword_spans = list(self._runs(vocabulary, codes, np.roll(is_first, -1)))
        spans = pa.concat_arrays(
            [vocabulary, *(span_texts for _, span_texts in multiword_spans)]
        )
        margins = self._margins(spans).to_numpy()
        top_span_ids = codes.copy()
        offset = len(vocabulary)
        for starts, _ in multiword_spans:
            span_ids = offset + np.arange(len(starts))
            top_span_ids[starts] = np.where(
                margins[span_ids] > margins[top_span_ids[starts]],
                span_ids,
                top_span_ids[starts],
            )
            offset += len(starts)

        data, lengths = from_binaries(words)
        starts = lengths_to_offsets(lengths)[:-1]
        is_sentence_start = (
            np.isin(data[starts - 1], list(b".!?"))
            | np.isin(data[starts], list(b"\r\n"))
            | is_first
        )
        witness_ids = top_span_ids[
            _row_argmax(
                margins[top_span_ids],
                np.diff(
                    np.flatnonzero(is_sentence_start), append=len(is_sentence_start)
                ),
            )
        ]
        return (
            spans.take(witness_ids),
            margins[witness_ids],
            row_sums(is_sentence_start, word_counts),
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's features: maximum margin, log toxic sentence count, log sentence count and an intercept."""
        _, margins, sentence_counts = self.sentences(texts)
        max_margins = np.full(len(texts), MIN_MARGIN)
        np.maximum.at(max_margins, row_indices(sentence_counts), margins)
        soft_toxic_counts = row_sums(np.clip(margins, 0, 1), sentence_counts)
        return np.column_stack(
            (
                np.minimum(max_margins, 2),
                np.log1p(soft_toxic_counts),
                np.log1p(sentence_counts),
                np.ones(len(texts)),
            )
        )

    def witnesses(self, texts: pa.Array) -> pa.ListArray:
        """Return each sentence's witness, margin and whether it would inherit a toxic label, grouped by text."""
        spans, margins, sentence_counts = self.sentences(texts)
        inherits_label = margins > 0
        inherits_label[_row_argmax(margins, sentence_counts[sentence_counts > 0])] = (
            True
        )
        return to_lists(
            to_struct_array(span=spans, margin=margins, blamed=inherits_label),
            sentence_counts,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A span-level SVM (`machine`), the toxic terms matched across spaces (`suspects`) and logistic regression `weights`."""

    machine: KernelSVM
    suspects: list[str]
    weights: np.ndarray

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that the full text is toxic. Null text is treated as empty, with no toxic sentences."""
        scorer = _SentenceScorer(self.machine, self.suspects)
        weights = self.weights
        return map_text_batches(
            text,
            lambda texts: pa.array(sigmoid(scorer.evidence(texts) @ weights)),
            "double",
        )


def sample_weighted_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled texts, returning `doc_id`, `text`, `toxic` and `weight`.

    Each shingle has a weight of 1, split among the texts with the same label that contain it. A text's weight is the
    mean over its shingles, so duplicates count about once in total and their rare words aren't all flagged as toxic.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    sample = (
        labels_by_doc.agg(expr("max(int(toxic)) = 1 AS toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")

    def compute_minhashes(batch: pa.Array) -> pa.Array:
        hashes, counts = hash_shingles(batch)
        minhashes = [
            np.minimum.reduceat(
                splitmix64(hashes + salt), lengths_to_offsets(counts)[:-1]
            )
            for salt in range(COPY_HASHES)
        ]
        return to_lists(
            np.column_stack(minhashes).ravel().view(np.int64),
            np.full(len(batch), COPY_HASHES),
        )

    texts = texts.groupBy("doc_id", "toxic").agg(F.max(to_valid_utf8()).alias("text"))
    hashed = materialize(
        texts.withColumn(
            "hashes", map_text_batches("text", compute_minhashes, "array<bigint>")
        )
    )
    doc_hashes = project(hashed, "doc_id", "toxic", hash=explode("hashes"))
    hash_counts = lookup(
        doc_hashes, doc_hashes.groupBy("hash", "toxic").count(), ["hash", "toxic"]
    )
    weights = hash_counts.groupBy("doc_id").agg(
        F.round(avg(1 / col("count")), 9).alias("weight")
    )
    return hashed.join(broadcast(weights), "doc_id").drop("hashes")


def _find_toxic_terms(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> list[str]:
    """Return the words that occur mostly in toxic texts, ranked by log-likelihood ratio.

    A word must reach a significance threshold corrected for multiple comparisons, which is relaxed if even the top
    scores are close to it. Rare word forms also get credit from other words with the same stem.
    """

    def log_likelihood_ratio(toxic_weight: Column, clean_weight: Column) -> Column:
        observed_rate = try_divide(toxic_weight, toxic_weight + clean_weight)
        clean_llr = when(
            clean_weight > 1e-6,
            clean_weight * log((1 - observed_rate) / (1 - toxic_rate)),
        ).otherwise(0.0)
        return when(
            observed_rate > (1 + toxic_rate) / 2,
            toxic_weight * log(observed_rate / toxic_rate) + clean_llr,
        ).otherwise(0.0)

    def tokenize(texts: pa.Array) -> pa.Array:
        words, counts = split_words_with_whitespace(texts)
        encoded = words.dictionary_encode()
        return to_lists(
            _normalize_words(encoded.dictionary).take(encoded.indices), counts
        )

    word = explode(array_distinct(map_text_batches("text", tokenize, "array<string>")))
    label_weights = named(
        toxic=expr("sum(if(toxic, weight, 0))"), clean=expr("sum(if(toxic, 0, weight))")
    )
    word_counts = (
        project(examples, "toxic", "weight", word=word)
        .filter("word != ''")
        .groupBy("word")
        .agg(*label_weights)
    )
    word_counts, vocab_size = materialize_with_metrics(
        word_counts.withColumn("stem", substring("word", 1, STEM_LETTERS))
    )
    significance_threshold = math.log1p(vocab_size)
    stem_counts = word_counts.groupBy("stem").agg(
        *named(all_toxic=F.sum("toxic"), all_clean=F.sum("clean"))
    )
    candidates = word_counts.withColumn(
        "own", log_likelihood_ratio(col("toxic"), col("clean"))
    ).filter("own > 0")
    stem_score = least(
        log_likelihood_ratio(expr("all_toxic - toxic"), expr("all_clean - clean")),
        lit(significance_threshold),
    )
    scored = project(
        lookup(candidates, stem_counts, "stem"),
        "word",
        surprise=F.round(col("own") + stem_score, 6),
    )
    top_terms = scored.orderBy(desc("surprise"), "word").limit(max_terms).collect()
    return [
        word
        for word, score in top_terms
        if score >= min(significance_threshold, top_terms[0].surprise / 3)
    ]


def _collect_top_spans(
    examples: DataFrame, scorer: _SentenceScorer, max_spans: int
) -> tuple[dict[str, float], dict[str, float]]:
    """Collect the top toxic and clean witnesses by descending margin, each mapped to its total sentence weight."""
    witnesses = map_text_batches(
        "text",
        scorer.witnesses,
        "array<struct<span string, margin double, blamed boolean>>",
    )
    sentences = examples.select("toxic", "weight", inline(witnesses)).filter(
        col("margin") > MIN_MARGIN
    )
    sentences = sentences.filter("span != '' AND (blamed OR NOT toxic)")
    aggregations = named(
        margin=F.round(F.max("margin"), 4), weight=F.round(F.sum("weight"), 6)
    )
    top_spans = top_per_group(
        sentences.groupBy("toxic", "span").agg(*aggregations),
        "toxic",
        [desc("margin"), "span"],
        max_spans,
    )
    rows = sorted(top_spans.collect(), key=lambda row: row.position)
    toxic_spans, clean_spans = (
        {row.span: row.weight for row in rows if row.toxic == label}
        for label in (True, False)
    )
    return toxic_spans, clean_spans


def _add_obfuscated_variants(
    toxic_spans: dict[str, float], toxic_terms: list[str], num_variants: int
) -> Counter:
    """Augment `toxic_spans` with variants of its toxic terms. Each obfuscation's variants sum to the term's weight."""
    rng = random.Random(0)
    weights = Counter(toxic_spans)
    for word in filter(toxic_spans.__contains__, toxic_terms):
        for insertions in OBFUSCATIONS * num_variants:
            weights[_obfuscate_word(word, insertions, rng)] += (
                toxic_spans[word] / num_variants
            )
    return weights


def _fit_logistic_weights(
    examples: DataFrame, scorer: _SentenceScorer, toxic_terms: list[str]
) -> np.ndarray:
    """Fit logistic regression weights using Newton's method. With few examples they stay near `_PRIOR_WEIGHTS`.

    Each toxic text shares its weight with one augmented copy per obfuscation, applied to all of its toxic terms.
    """
    weights = np.array(_PRIOR_WEIGHTS)
    num_features = len(_PRIOR_WEIGHTS)
    term_set = pa.array(toxic_terms, pa.string())

    def obfuscate_texts(texts: pa.Array) -> pa.Array:
        words, counts = split_words_with_whitespace(texts)
        normalized_words = _normalize_words(words)
        is_toxic_term = _is_in(normalized_words, term_set)
        seeds = (ragged_arange(0, counts) * np.repeat(counts, counts))[
            is_toxic_term
        ].tolist()
        matches = list(
            zip(
                normalized_words.filter(is_toxic_term).to_pylist(),
                words.filter(is_toxic_term).to_pylist(),
            )
        )
        variants = []
        for insertions in OBFUSCATIONS:
            replacements = [
                word.lower().replace(
                    term, _obfuscate_word(term, insertions, random.Random(seed))
                )
                for (term, word), seed in zip(matches, seeds)
            ]
            variant_words = pc.replace_with_mask(
                words, is_toxic_term, pa.array(replacements, pa.string())
            )
            variants.append(pc.binary_join(to_lists(variant_words, counts), ""))
        text_order = (
            np.arange(len(texts) * len(OBFUSCATIONS))
            .reshape(len(OBFUSCATIONS), -1)
            .T.ravel()
        )
        return to_lists(
            pa.concat_arrays(variants).take(text_order),
            np.full(len(texts), len(OBFUSCATIONS)),
        )

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_lists(
            scorer.evidence(texts).ravel(), np.full(len(texts), num_features)
        )

    obfuscated_examples = examples.filter("toxic").withColumn(
        "text", explode(map_text_batches("text", obfuscate_texts, "array<string>"))
    )
    features_col = map_text_batches("text", extract_features, "array<double>")
    training_data = project(
        examples.unionByName(obfuscated_examples),
        "toxic",
        "weight",
        evidence=features_col,
    ).toArrow()
    features = from_lists(training_data["evidence"])[0].reshape(-1, num_features)
    labels = training_data["toxic"].to_numpy()
    weighted_features = (
        features.T
        * training_data["weight"].to_numpy()
        / (1 + len(OBFUSCATIONS) * labels)
    )
    for _ in range(50):
        probabilities = sigmoid(features @ weights)
        hessian = weighted_features * np.maximum(
            probabilities * (1 - probabilities), 1e-3
        ) @ features + np.eye(num_features)
        weights -= 0.5 * np.linalg.solve(
            hessian,
            weighted_features @ (probabilities - labels) + weights - _PRIOR_WEIGHTS,
        )
    return weights


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the full `text` of the `documents` whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Null ids and null labels are skipped. Rows are deduplicated by id, keeping the maximum text and label. If either
    class is missing, as with an empty table, the model has no toxic terms. Other columns are ignored.
    """
    toxic_rate_expr = expr("try_divide(sum(if(toxic, weight, 0)), sum(weight))")
    examples, _, toxic_rate = materialize_with_metrics(
        sample_weighted_examples(documents, labels, config.max_examples),
        toxic_rate_expr,
    )
    examples = ensure_parallelism(examples)
    toxic_terms = (
        _find_toxic_terms(examples, toxic_rate, config.suspects)
        if toxic_rate and toxic_rate < 1
        else []
    )
    # The initial model classifies a sentence as toxic if it contains a toxic term.
    landmarks = Landmarks(toxic_terms)
    svm = KernelSVM(landmarks, landmarks.likeness(), -0.9)
    clean_spans = {}
    for iteration in range(config.turns if toxic_terms else 0):
        toxic_spans, new_clean_spans = _collect_top_spans(
            examples, _SentenceScorer(svm, toxic_terms), config.witnesses
        )
        toxic_spans = {
            span: weight
            for span, weight in toxic_spans.items()
            if iteration or span in toxic_terms
        }
        toxic_spans, clean_spans = (
            _add_obfuscated_variants(toxic_spans, toxic_terms, config.variants),
            clean_spans | new_clean_spans,
        )
        hard_negatives = [
            span
            for span in new_clean_spans
            if span.replace(" ", "") not in landmarks.strings
        ]
        landmarks = Landmarks(
            landmarks.strings + hard_negatives[: config.look_alikes // config.turns]
        )
        is_toxic = np.arange(len(toxic_spans) + len(clean_spans)) < len(toxic_spans)
        costs = config.cost * np.array([*toxic_spans.values(), *clean_spans.values()])
        svm = fit_kernel_svm(landmarks, [*toxic_spans, *clean_spans], is_toxic, costs)
    return ToxicityModel(
        svm,
        toxic_terms,
        _fit_logistic_weights(examples, _SentenceScorer(svm, toxic_terms), toxic_terms),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and the toxicity `score` of its full text, without truncation.

    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    return project(
        ensure_parallelism(documents.select("doc_id", "text")),
        "doc_id",
        score=model.score(),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `documents` that score below `threshold`, keeping all columns."""
    return ensure_parallelism(documents).filter(model.score() < threshold)
