"""Score texts by their probability under a language model trained on the corpus.

Tokens are ASCII-lowercased words, plus one end token per text. The log-bilinear network predicts a token's class, then
its unit within that class. The few thousand most frequent tokens get dedicated units with their own embeddings; the
rest are hashed into shared units by their two-character suffix. Within a unit, a token's probability is proportional to
its add-one smoothed corpus count, and an out-of-vocabulary token counts as one extra member. Probabilities are thus
normalised over the full vocabulary, which stays in a DataFrame and can be arbitrarily large.
"""

import copy
import itertools
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    length,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from inkmill.functions.text import or_default
from inkmill.llm.arrays import from_binaries, row_sums, to_binaries, to_lists
from inkmill.llm.batches import (
    split_batches,
    map_text_batches,
    to_struct_array,
    to_valid_utf8,
)
from inkmill.llm.frames import materialize, materialize_with_metrics
from inkmill.llm.log_bilinear import LogBilinear
from inkmill.llm.words import split_words
from inkmill.operators.columns import named, project
from inkmill.operators.parallel import ensure_parallelism

# Words never contain whitespace, so they cannot collide with the end token.
END_TOKEN = "\n"

# Tokens longer than this take more space in the lookup table sent to tasks, so their count threshold scales with size.
COMMON_TOKEN_BYTES = 32

# Fixed-point resolution for weight averaging, which makes the result independent of summation order.
_RESOLUTION = 2.0**-32

# Each aggregation task sums this many networks' worth of weights.
_NETWORKS_PER_SUM = 4

_BATCHES_PER_COUNT = 8


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and training settings.

    The `token_units` most frequent tokens get their own embeddings, and the top `token_classes` of those each get their
    own class. All other units are grouped into `ending_classes` classes by their two-character suffix.

    Counts for tokens with a relative frequency of at least 1 / `common_tokens` (at most `common_tokens` of them) are
    sent to every task; other counts are joined. Training runs for one epoch, with texts hash-partitioned into shards of
    about `shard_tokens` tokens. Each round trains several shards in parallel and averages the results. There are at
    least `averagings` rounds, and more for larger corpora.
    """

    token_units: int = 4096
    ending_units: int = 256
    token_classes: int = 16
    ending_classes: int = 64
    context: int = 4
    dimensions: int = 16
    averagings: int = 3
    shard_tokens: int = 1 << 20
    common_tokens: int = 1 << 20


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, the flattened token indices into them, and the token count of each text."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    vocab = pa.concat_arrays([encoded.dictionary, pa.array([END_TOKEN])])
    return (
        vocab,
        np.insert(
            encoded.indices.to_numpy(), np.cumsum(word_counts), len(encoded.dictionary)
        ),
        word_counts + 1,
    )


@dataclass(frozen=True)
class UnitVocabulary:
    """Maps tokens to network units: `endings` shared suffix buckets, followed by one unit per token in `own`."""

    own: pa.Array
    endings: int

    def _by_ending(self, tokens: pa.Array) -> np.ndarray:
        suffixes = pc.utf8_slice_codeunits(tokens, -2).dictionary_encode()
        hashes = np.array(
            [zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()],
            np.int64,
        )
        return hashes[suffixes.indices.to_numpy()] % self.endings

    def of(self, tokens: pa.Array) -> np.ndarray:
        """Return the unit ID of each token."""
        indices = pc.index_in(tokens, self.own).fill_null(-1).to_numpy()
        return np.where(indices < 0, self._by_ending(tokens), self.endings + indices)

    def classes(self, num_shared: int, num_singletons: int) -> np.ndarray:
        """Return the class ID of each unit. The first `num_singletons` tokens each get their own class.

        The rest are sorted by suffix bucket and split evenly into `num_shared` classes, as large ones are slow to score.
        """
        num_shared = min(num_shared, self.endings)
        num_singletons = min(num_singletons, len(self.own))
        suffix_buckets = np.concatenate(
            (np.arange(self.endings), self._by_ending(self.own[num_singletons:]))
        )
        ranks = np.argsort(np.argsort(suffix_buckets, kind="stable"))
        return np.insert(
            ranks * num_shared // len(ranks),
            self.endings,
            num_shared + np.arange(num_singletons),
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate token counts a few batches at a time, which is far cheaper per row than Spark's aggregation."""

    def count_batch(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        vocab, token_ids, _ = _tokenize(batch["text"])
        return vocab, np.bincount(token_ids)

    for chunk in itertools.batched(
        map(count_batch, split_batches(batches)), _BATCHES_PER_COUNT
    ):
        tokens, counts = zip(*chunk)
        encoded = pa.concat_arrays(tokens).dictionary_encode()
        sums = np.bincount(encoded.indices.to_numpy(), np.concatenate(counts))
        yield pa.record_batch(
            {"token": encoded.dictionary, "count": sums.astype(np.int64)}
        )


def _smoothed_unit_counts(
    counts_df: DataFrame, unit_vocab: UnitVocabulary
) -> np.ndarray:
    """Return the sum of add-one smoothed token counts for each unit."""
    unit_counts = np.concatenate(
        (np.ones(unit_vocab.endings), np.zeros(len(unit_vocab.own)))
    )
    units_df = project(
        counts_df,
        "count",
        unit=map_text_batches(
            "token", lambda tokens: pa.array(unit_vocab.of(tokens)), "int"
        ),
    )
    for unit_id, count in (
        units_df.groupBy("unit").agg(F.sum(col("count") + 1)).collect()
    ):
        unit_counts[unit_id] += count
    return unit_counts


def _train_and_average_shards(
    network: LogBilinear,
    texts_df: DataFrame,
    dtype: np.dtype,
    num_shards: int,
    num_tokens: int,
) -> None:
    """Train a copy of the network on each `shard`, then update it in place with their token-weighted average.

    The `units` column holds each text's unit IDs, packed as values of type `dtype`.
    """
    num_blocks = min(math.ceil(num_shards / _NETWORKS_PER_SUM), network.state.size)
    block_sizes = np.diff(np.arange(num_blocks + 1) * network.state.size // num_blocks)

    def train_shard(shard: pa.Table) -> pa.Table:
        replica = copy.deepcopy(network)
        shard = shard.sort_by("hash")
        rng = np.random.default_rng(shard["hash"][0].as_py() % 2**64)
        packed, byte_lengths = from_binaries(shard["units"].combine_chunks())
        unit_ids = packed.view(dtype)
        replica.learn(unit_ids, byte_lengths // dtype.itemsize, rng)
        delta = (replica.state - network.state).ravel().astype(np.float64)
        weighted_delta = np.rint(
            delta * (len(unit_ids) / num_tokens / _RESOLUTION)
        ).astype(np.int64)
        return pa.table(
            {
                "block": np.arange(num_blocks),
                "values": to_binaries(weighted_delta, block_sizes).cast(pa.binary()),
            }
        )

    def sum_block(block: pa.Table) -> pa.Table:
        sums = (
            from_binaries(block["values"].combine_chunks())[0]
            .view(np.int64)
            .reshape(len(block), -1)
            .sum(axis=0)
        )
        return pa.table({"block": block["block"][:1], "values": [sums.tobytes()]})

    schema = "block bigint, values binary"
    deltas_df = (
        texts_df.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, schema)
    )
    block_sums = sorted(
        deltas_df.groupBy("block").applyInArrow(sum_block, schema).collect()
    )
    mean_delta = (
        np.frombuffer(b"".join(values for _, values in block_sums), np.int64)
        * _RESOLUTION
    )
    network.state += mean_delta.reshape(network.state.shape)


def _train(
    network: LogBilinear,
    unit_vocab: UnitVocabulary,
    docs_df: DataFrame,
    num_tokens: int,
    config: LanguageModelConfig,
) -> None:
    """Train for one epoch, in a deterministic order that is independent of the input partitioning."""
    dtype = np.min_scalar_type(unit_vocab.endings + len(unit_vocab.own))

    def encode(texts: pa.Array) -> pa.Array:
        vocab, token_ids, lengths = _tokenize(texts)
        return to_binaries(unit_vocab.of(vocab).astype(dtype)[token_ids], lengths)

    num_rounds = max(
        config.averagings, round((num_tokens / config.shard_tokens) ** (1 / 3))
    )
    num_shards = math.ceil(num_tokens / config.shard_tokens / num_rounds) or 1
    encoded_df = project(
        docs_df,
        hash=xxhash64("doc_id", "text"),
        units=map_text_batches("text", encode, "binary"),
    )
    bucket = pmod("hash", num_rounds * num_shards)
    shard_cols = {
        "turn": bucket % num_rounds,
        "shard": floor(bucket / num_rounds).cast("int"),
        "bytes": length("units"),
    }
    sharded_df = materialize(
        encoded_df.withColumns(shard_cols).sortWithinPartitions("turn")
    )
    for round_id, num_bytes in sorted(
        sharded_df.groupBy("turn").sum("bytes").collect()
    ):
        _train_and_average_shards(
            network,
            sharded_df.filter(col("turn") == round_id),
            dtype,
            num_shards,
            num_bytes // dtype.itemsize,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `counts` has a row per training `token`; `total` is their sum, `distinct` the vocabulary size."""

    counts: DataFrame
    total: int
    distinct: int
    common: pa.Table
    units: UnitVocabulary
    unit_masses: np.ndarray
    network: LogBilinear


def fit_language_model(
    docs_df: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Fit a model on all tokens in the `text` column. Empty input gives a uniform distribution over units.

    The result is independent of partitioning. `doc_id` is only used to spread duplicate texts across shards.
    """
    texts_df = ensure_parallelism(project(docs_df, "doc_id", text=to_valid_utf8()))
    partial_counts_df = texts_df.select("text").mapInArrow(
        _count_tokens, "token string, count bigint"
    )
    aggregated_df = partial_counts_df.groupBy("token").agg(
        F.sum("count").alias("count")
    )
    counts_df, vocab_size, num_tokens = materialize_with_metrics(
        aggregated_df, F.sum("count")
    )
    num_tokens = num_tokens or 0

    is_common = col("count") >= ceil(octet_length("token") / COMMON_TOKEN_BYTES) * (
        num_tokens / config.common_tokens
    )
    common = (
        counts_df.filter(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    unit_vocab = UnitVocabulary(
        pa.array(common["token"][: config.token_units].to_pylist(), pa.string()),
        config.ending_units,
    )
    unit_counts = _smoothed_unit_counts(counts_df, unit_vocab)
    classes = unit_vocab.classes(config.ending_classes, config.token_classes)

    network = LogBilinear(unit_counts, classes, config.context, config.dimensions)
    _train(network, unit_vocab, texts_df, num_tokens, config)
    return LanguageModel(
        counts_df, num_tokens, vocab_size, common, unit_vocab, unit_counts, network
    )


def _compute_partial_scores(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Sum the unit and common-token scores of each text, and list the `rare` tokens whose counts still need a join."""
    unit_vocab = model.units
    network = model.network
    log_unit_counts = np.log(model.unit_masses)
    common_tokens = model.common["token"].combine_chunks()
    common_counts = np.append(model.common["count"].to_numpy(), 0)

    def score_batch(texts: pa.Array) -> pa.Array:
        vocab, token_ids, lengths = _tokenize(texts)
        counts = common_counts[
            pc.index_in(vocab, common_tokens).fill_null(-1).to_numpy()
        ]
        unit_ids = unit_vocab.of(vocab)[token_ids]
        is_rare = (counts == 0)[token_ids]
        return to_struct_array(
            n_tokens=lengths,
            log_units=row_sums(
                network.log_probabilities(unit_ids, lengths)
                - log_unit_counts[unit_ids],
                lengths,
            )
            / np.log(10),
            log_counts=row_sums(np.log10(counts + 1)[token_ids], lengths),
            rare=to_lists(vocab.take(token_ids[is_rare]), row_sums(is_rare, lengths)),
        )

    sums = map_text_batches(
        "text",
        score_batch,
        "struct<n_tokens bigint, log_units double, log_counts double, rare array<string>>",
    )
    scored_df = project(
        ensure_parallelism(docs_df.select("doc_id", "text")), "doc_id", sums=sums
    )
    return materialize(
        project(scored_df, "doc_id", "sums.*", row=monotonically_increasing_id())
    )


def score_documents(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and two log10 probabilities for each text.

    `score` comes from the model, and `base_score` from an add-one smoothed unigram baseline. A null or empty text is
    scored as just the end token. Duplicate rows and null IDs are preserved, and other columns are ignored.
    """
    partial_df = _compute_partial_scores(docs_df, model)
    rare_df = project(partial_df, "row", token=explode("rare")).join(
        model.counts, "token"
    )
    rare_sums_df = rare_df.groupBy("row").agg(
        *named(rare_known=F.count("*"), rare_log_counts=F.sum(log10(col("count") + 1)))
    )
    log_counts = col("log_counts") + or_default("rare_log_counts", 0.0)
    common_sums_df = partial_df.withColumn(
        "n_common", col("n_tokens") - size("rare")
    ).drop("rare")
    return project(
        common_sums_df.join(rare_sums_df, "row", "left"),
        "doc_id",
        "n_tokens",
        n_known=col("n_common") + or_default("rare_known", 0),
        base_score=log_counts
        - col("n_tokens") * float(np.log10(model.total + model.distinct + 1)),
        score=log_counts + col("log_units"),
    )
