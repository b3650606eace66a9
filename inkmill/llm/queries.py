"""Queries that run the corpus operators with production settings on the tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic), `embeddings` (vec_id,
embedding) and `conversations` (conv_id, turn, role, text).
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    transform,
)

from inkmill.llm import (
    language_model,
    mixing,
    near_duplicates,
    packing,
    pii,
    search,
    tokens,
    toxicity,
)
from inkmill.llm.encoding import decode_token_ids, encode_documents
from inkmill.llm.fingerprints import fingerprint_documents
from inkmill.llm.frames import assign_fold, read_table, materialize
from inkmill.llm.licenses import scan_licenses
from inkmill.llm.phrases import collocations
from inkmill.llm.pii_rules import CERTAIN_PATTERNS
from inkmill.llm.prefix_trie import build_prefix_trie, with_ending_digests
from inkmill.operators.columns import project

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
CORPUS_MIX = mixing.MixConfig(mixing.cyclic_weights(3))


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for query `name`. It expects views named after the input tables."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text("utf-8")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the training sequence length."""
    documents = read_table(spark, data_dir, "documents")
    counts = tokens.count_tokens(
        documents, tokens.tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return counts.withColumn("over_limit", col("n_tokens") > packing.SEQUENCE_TOKENS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and flag one document per cluster to keep."""
    clusters = near_duplicates.duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return clusters.withColumn("keep", col("doc_id") == col("cluster_id"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds."""
    documents = read_table(spark, data_dir, "documents")
    held_out = assign_fold(7).eqNullSafe(2)
    model = language_model.fit_language_model(documents.filter(~held_out))
    scores = language_model.score_documents(documents, model)
    scores = scores.withColumns(
        {"held_out": held_out, "train_tokens": lit(model.total).cast("bigint")}
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 128-byte fingerprint per document for later similarity comparisons."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix. Source weights cycle through 1, 2, 3."""
    allocations = mixing.allocate_copies(
        read_table(spark, data_dir, "documents"), CORPUS_MIX
    )
    return allocations.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def pack_documents(
    documents: DataFrame, with_ids: bool, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences, returning each piece's position and token id CRC-32, plus `ids` if `with_ids`."""
    pieces = packing.split_token_pieces(
        documents, tokens.tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_ID
    )
    metadata_cols = ["doc_id", "piece", "start", "length", "ids_crc32"]
    payload_cols = ["ids"] if with_ids else []
    pieces = pieces.withColumn("ids_crc32", crc32("ids")).select(
        *metadata_cols, *payload_cols
    )
    packed = packing.pack_pieces(pieces, packing.estimate_shard_count(documents))
    return packed.select(*metadata_cols, "sequence_id", "offset", *payload_cols)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token training sequences, splitting only documents that exceed that length."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), False, tokenizer_dir
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th `vec_id`, with embeddings quantized to 1/256 steps."""
    vectors = materialize(
        search.quantize_embeddings(read_table(spark, data_dir, "embeddings"), 256)
    )
    return search.top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on four of five folds of the labelled documents, holding one out for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(assign_fold(5) != 0)
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those in the held-out fold."""
    scores = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return project(
        scores,
        "doc_id",
        held_out=assign_fold(5).eqNullSafe(0),
        score="score",
        predicted=predicted,
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with per-kind counts and a digest of the `CERTAIN_PATTERNS` matches."""
    documents = read_table(spark, data_dir, "documents")
    detections = pii.find_personal_data(documents, pii.fit_span_model(documents))
    certain_spans = F.filter("spans", lambda span: span.is_certain)
    counts = {
        f"n_{kind}": expr(
            f"bigint(size(filter(spans, span -> span.is_certain AND span.kind = '{kind}')))"
        )
        for kind, *_ in CERTAIN_PATTERNS
    }
    return project(
        detections,
        "doc_id",
        **counts,
        base_sha256=sha2(_format_spans(certain_spans), 256),
        spans=_format_spans(col("spans")),
    )


def file_licenses(
    spark: SparkSession, data_dir: str, table: str = "files"
) -> DataFrame:
    """Detect the licence of each file in `table` (doc_id, path, text), falling back to its parent directories."""
    return scan_licenses(read_table(spark, data_dir, table))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every conversation prefix with its conversation count and the bytes that prefix sharing would save."""
    return with_ending_digests(
        build_prefix_trie(read_table(spark, data_dir, "conversations"))
    )


def token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as token ids, tokenizing passages shared across documents only once."""
    tokenizer_file = tokens.tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of both results for comparison with another tokenizer."""
    decoded_text = decode_token_ids(
        "ids", tokens.tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    encoded = token_ids(spark, data_dir, tokenizer_dir)
    digests = {
        "ids_sha256": sha2("ids", 256),
        "decoded_sha256": sha2(decoded_text, 256),
    }
    return project(
        encoded, "doc_id", "n_tokens", **digests, reused_bytes="reused_bytes"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 2000 collocations of two to four words per language, among those occurring at least 30 times."""
    return collocations(read_table(spark, data_dir, "documents"))
