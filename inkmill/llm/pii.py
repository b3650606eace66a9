"""PII detection and masking with a weakly supervised span classifier.

The labeling functions in `pii_rules` vote on every candidate span in the corpus. Expectation-maximisation uses their
agreement to estimate each function's reliability per PII kind, which turns votes into probabilistic labels (Ratner et
al., "Data Programming", 2016). A logistic regression trained on these labels learns lexical and context features, so
it can also classify candidates on which the labeling functions abstain or disagree.
"""

import itertools
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    inline,
    isnotnull,
    struct,
    when,
    xxhash64,
)

from inkmill.functions.text import ColumnOrName
from inkmill.llm.arrays import from_lists, sigmoid
from inkmill.llm.batches import map_text_batches
from inkmill.llm.frames import materialize
from inkmill.llm.pii_rules import (
    CERTAIN_PATTERNS,
    KINDS,
    LABELERS,
    CANDIDATE_PATTERNS,
    Candidate,
    Pattern,
)
from inkmill.operators.columns import named, project
from inkmill.operators.parallel import ensure_parallelism

# Context window for labeling functions and features, in words on each side of the candidate.
CONTEXT_WORDS = 3
_NEXT_WORDS, _LAST_WORDS = (
    regex.compile(r"\w+(?:-\w+)?", direction) for direction in (0, regex.REVERSE)
)

# Prior on each labeling function's reliability, as pseudo-counts: 7 correct votes out of 10.
PRIOR_RIGHT, PRIOR_VOTES = 7, 10

# The decision threshold is slightly above even odds, so candidates with no evidence are not flagged.
MIN_LOG_ODDS = 0.4

FEATURE_SLOTS = 1 << 16
_NUM_LEXICAL_FEATURES = 6

_UNCOVERED = regex.compile(b"\0+")
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "is_certain": pa.bool_(),
        }
    )
)
_INT_LIST_TYPE = pa.list_(pa.int32())
_CANDIDATE_FEATURES_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "votes": _INT_LIST_TYPE, "wording": _INT_LIST_TYPE})
)


def _matches(pattern: Pattern, is_certain: bool, text: str) -> Iterator[Candidate]:
    for match in regex.finditer(
        f"{pattern.guard}(?:{pattern.expression})",
        text,
        overlapped=pattern.overlaps_itself,
    ):
        start, end = match.span(match.lastgroup or 0)
        if pattern.accepts(text[start:end]):
            contexts = _LAST_WORDS.finditer(text, 0, start), _NEXT_WORDS.finditer(
                text, end
            )
            before, after = (
                [word[0].lower() for word in itertools.islice(context, CONTEXT_WORDS)]
                for context in contexts
            )
            yield Candidate(
                pattern.kind,
                start,
                end,
                is_certain,
                text[start:end],
                before[::-1],
                after,
            )


def _find_candidates(texts: pa.Array) -> Iterator[list[Candidate]]:
    """Yield each text's candidates, certain matches first. Arrow's faster regex engine prefilters the patterns."""
    patterns = [(pattern, True) for pattern in CERTAIN_PATTERNS] + [
        (pattern, False) for pattern in CANDIDATE_PATTERNS
    ]
    match_masks = [
        pc.match_substring_regex(texts, pattern.expression).to_pylist()
        for pattern, _ in patterns
    ]
    for text, has_match in zip(texts, zip(*match_masks)):
        yield [
            candidate
            for rule in itertools.compress(patterns, has_match)
            for candidate in _matches(*rule, text.as_py())
        ]


def _apply_labelers(candidate: Candidate) -> list[int]:
    return [labeler(candidate) for labeler in LABELERS]


def _extract_lexical_features(candidate: Candidate) -> list[int]:
    """Return hashed feature indices for a candidate's shape, words and context."""
    shape = regex.sub(r"\d", "9", regex.sub(r"\p{L}+", "a", candidate.text))
    words = regex.findall(r"\w+", candidate.text.lower())
    features = (
        shape,
        words[:1],
        words[-1:],
        candidate.before[-1:],
        candidate.before[-2:-1],
        candidate.after[:1],
    )
    return [
        zlib.crc32(repr((candidate.kind, *feature)).encode()) % FEATURE_SLOTS
        for feature in enumerate(features)
    ]


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, iterations: int = 100
) -> np.ndarray:
    """Estimate each labeling function's accuracy, excluding abstentions, from vote patterns and their `counts`."""
    reliabilities = np.full(votes.shape[1], PRIOR_RIGHT / PRIOR_VOTES)
    for _ in range(iterations):
        log_odds = votes @ np.log(reliabilities / (1 - reliabilities))
        expected_correct = counts @ (np.abs(votes) * sigmoid(votes * log_odds[:, None]))
        reliabilities = (expected_correct + PRIOR_RIGHT) / (
            counts @ np.abs(votes) + PRIOR_VOTES
        )
    return reliabilities


@dataclass(frozen=True)
class SpanModel:
    """PII span classifier: labeling function `reliabilities` per kind, plus vote and lexical feature weights."""

    reliabilities: np.ndarray
    vote_weights: np.ndarray
    wording_weights: np.ndarray

    def _accepts(self, candidate: Candidate) -> bool:
        vote_score = self.vote_weights[KINDS.index(candidate.kind)] @ _apply_labelers(
            candidate
        )
        return (
            vote_score
            + self.wording_weights[_extract_lexical_features(candidate)].sum()
            > MIN_LOG_ODDS
        )

    def _chosen(self, candidates: list[Candidate]) -> list[Candidate]:
        """Select all certain matches, plus accepted candidates trimmed to avoid overlapping earlier selections."""
        selected = []
        covered = bytearray(max((candidate.end for candidate in candidates), default=0))
        for candidate in candidates:
            if not candidate.is_certain:
                uncovered = _UNCOVERED.search(covered, candidate.start, candidate.end)
                if not uncovered or not self._accepts(candidate):
                    continue
                candidate = candidate._replace(
                    start=uncovered.start(), end=uncovered.end()
                )
            covered[candidate.start : candidate.end] = b"\1" * (
                candidate.end - candidate.start
            )
            selected.append(candidate)
        return sorted(selected, key=lambda span: (KINDS.index(span.kind), span.start))

    def spans(self, text: ColumnOrName = "text") -> Column:
        """Return the PII spans in the full text, ordered by kind and then offset. Null text has no spans.

        Each span has `kind`, `start`, `end` (exclusive) and `is_certain`, with offsets in code points. Certain spans
        of different kinds may overlap; spans predicted by the classifier never overlap another span.
        """

        def detect_spans(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    [span[:4] for span in self._chosen(candidates)]
                    for candidates in _find_candidates(texts)
                ],
                _SPANS_TYPE,
            )

        return map_text_batches(
            text,
            detect_spans,
            "array<struct<kind string, start int, end int, is_certain boolean>>",
        )

    def masked(self, text: ColumnOrName = "text") -> Column:
        """Replace each PII span with a placeholder for its kind, such as `<EMAIL>`.

        Adjacent or overlapping spans share one placeholder. Nulls are preserved.
        """

        def mask_text(original: str, candidates: list[Candidate]) -> str:
            parts, cursor = [], 0
            for span in sorted(self._chosen(candidates), key=lambda span: span.start):
                if span.start > cursor or not parts:
                    parts += original[cursor : span.start], f"<{span.kind.upper()}>"
                cursor = max(cursor, span.end)
            return "".join(parts) + original[cursor:]

        def mask_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(mask_text, texts.to_pylist(), _find_candidates(texts)), pa.string()
            )

        return when(isnotnull(text), map_text_batches(text, mask_batch, "string"))


def _fit_classifier(
    examples: pa.Table, reliabilities: np.ndarray, steps: int = 100
) -> SpanModel:
    """Fit a logistic regression to the probabilistic labels with AdaGrad, initialised from the label model's weights.

    Each step drops out the votes for about half the examples, forcing the lexical features to predict the labels too.
    """
    kind_indices = np.array(
        [KINDS.index(kind) for kind in examples["kind"].to_pylist()], np.int64
    )
    votes = from_lists(examples["votes"])[0].reshape(-1, len(LABELERS))
    lexical_features = from_lists(examples["wording"])[0].reshape(
        -1, _NUM_LEXICAL_FEATURES
    )
    labeler_weights = np.log(reliabilities / (1 - reliabilities))
    labels = sigmoid((labeler_weights[kind_indices] * votes).sum(axis=1))

    feature_indices = np.hstack(
        (
            kind_indices[:, None] * len(LABELERS) + np.arange(len(LABELERS)),
            labeler_weights.size + lexical_features,
        )
    )
    initial_weights = np.append(labeler_weights, np.zeros(FEATURE_SLOTS))
    weights = initial_weights.copy()
    squared_grad_sum = np.ones(len(initial_weights))
    rng = np.random.default_rng(0)
    for _ in range(steps):
        values = np.hstack(
            (
                votes * rng.integers(2, size=(len(votes), 1)),
                np.ones(lexical_features.shape),
            )
        )
        errors = sigmoid((weights[feature_indices] * values).sum(axis=1)) - labels
        gradient = (
            np.bincount(
                feature_indices.ravel(),
                (errors[:, None] * values).ravel(),
                len(initial_weights),
            )
            + weights
            - initial_weights
        )
        squared_grad_sum += gradient**2
        weights -= 0.3 * gradient / np.sqrt(squared_grad_sum)
    return SpanModel(
        reliabilities,
        weights[: labeler_weights.size].reshape(labeler_weights.shape),
        weights[labeler_weights.size :],
    )


def fit_span_model(
    documents: DataFrame, max_examples: int = 50_000, examples_per_pattern: int = 1000
) -> SpanModel:
    """Estimate labeling function reliabilities from all candidates in `text`, then train the classifier on a sample.

    The sample is stratified by kind and vote pattern so that rare patterns are represented, with up to roughly
    `examples_per_pattern` rows per stratum and at most `max_examples` in total. Kinds with no candidates fall back
    to majority vote.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        features = [
            [
                (span.kind, _apply_labelers(span), _extract_lexical_features(span))
                for span in spans
            ]
            for spans in _find_candidates(texts)
        ]
        return pa.array(features, _CANDIDATE_FEATURES_TYPE)

    features_col = map_text_batches(
        "text",
        extract_features,
        "array<struct<kind string, votes array<int>, wording array<int>>>",
    )
    features_df = ensure_parallelism(documents.select("text")).select(
        inline(features_col)
    )
    candidates = materialize(features_df.groupBy("kind", "votes", "wording").count())

    # Safe to collect: each labeling function has at most three outcomes, which bounds the row count.
    vote_patterns = candidates.groupBy("kind", "votes").agg(
        *named(occurrences=F.sum("count"), wordings=count("*"))
    )
    rows = sorted(vote_patterns.collect())
    kinds = np.array([row.kind for row in rows], str)
    counts = np.array([row.occurrences for row in rows])
    votes = np.array([row.votes for row in rows]).reshape(-1, len(LABELERS))
    reliabilities = np.stack(
        [
            estimate_reliabilities(votes[kinds == kind], counts[kinds == kind])
            for kind in KINDS
        ]
    )

    # Approximate a random rank within each stratum by scaling a uniform hash by the stratum size.
    approx_rank = (0.5 + xxhash64("kind", "votes", "wording") / 2.0**64) * col(
        "wordings"
    )
    ranked = candidates.join(broadcast(vote_patterns), ["kind", "votes"]).withColumn(
        "place", approx_rank
    )
    sample = (
        ranked.filter(col("place") <= examples_per_pattern)
        .orderBy("place")
        .limit(max_examples)
    )
    return _fit_classifier(sample.toArrow(), reliabilities)


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Return `doc_id` and PII `spans` for each input row. Duplicates and null ids are kept; other columns are ignored."""
    return project(
        ensure_parallelism(documents.select("doc_id", "text")),
        "doc_id",
        spans=model.spans(),
    )


def mask_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Mask PII in `text`, keeping all rows and columns. If present, `n_chars` is recomputed where the text changed."""
    masked_df = project(
        ensure_parallelism(documents), document=struct("*"), masked=model.masked()
    )
    document = col("document").withField("text", col("masked"))
    if "n_chars" in documents.columns:
        n_chars = expr("IF(masked <=> document.text, document.n_chars, length(masked))")
        document = document.withField("n_chars", n_chars)
    return project(masked_df, document=document).select("document.*")
