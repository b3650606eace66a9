"""Tokenize a corpus with chunk-level deduplication, so a chunk shared by several documents is encoded only once.

1. Split every text into content-defined chunks and shuffle only their digests to find duplicates.
2. Read each duplicate chunk from one source document and encode it.
3. Join its token ids to every document that contains it, then encode the remaining text and repair chunk boundaries.

Texts are joined to the tables from steps 2 and 3 on a key that is unique per distinct row. Unless Spark broadcasts
those tables, the texts are shuffled in compressed form, without skew, and only once for both joins.
"""

import hashlib
import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    ifnull,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
)

from inkmill.functions.text import ColumnOrName
from inkmill.llm.arrays import (
    from_binaries,
    from_lists,
    lengths_to_offsets,
    row_sums,
    runs,
    to_binaries,
    to_lists,
)
from inkmill.llm.batches import (
    BATCH_BYTES,
    ROW_BYTES,
    map_text_batches,
    to_struct_array,
    to_valid_utf8,
)
from inkmill.llm.chunks import (
    Encode,
    between,
    find_chunk_boundaries,
    merge_encoded_chunks,
)
from inkmill.llm.frames import materialize
from inkmill.llm.tokens import BytePairEncoder, byte_level_alphabet
from inkmill.operators.columns import named, project, struct_of
from inkmill.operators.keyed import lookup
from inkmill.operators.parallel import ensure_parallelism

CHUNK_BYTES = 512

_ID_DTYPE = np.dtype("<i4")
_DIGEST_BYTES = 16
_CHUNKS_SCHEMA = "array<struct<digest binary, start int, length int>>"


def _pack_ids(ids: pa.ListArray, dtype: np.dtype = _ID_DTYPE) -> pa.Array:
    values, counts = from_lists(ids)
    return to_binaries(np.ascontiguousarray(values, dtype), counts).cast(pa.binary())


def _unpack_ids(
    packed: pa.Array, dtype: np.dtype = _ID_DTYPE
) -> tuple[np.ndarray, np.ndarray]:
    data, lengths = from_binaries(packed)
    return data.view(dtype).astype(_ID_DTYPE, copy=False), lengths // dtype.itemsize


def _compress_texts(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(
            zstandard.ZstdCompressor(level=1).compress,
            texts.cast(pa.binary()).to_pylist(),
        ),
        pa.binary(),
    )


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield size-limited batches with each `document` decompressed into an added `text` column."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for span in zip(
            *runs(
                np.cumsum(batch["document"].field("size").to_numpy() + ROW_BYTES)
                // BATCH_BYTES
            )
        ):
            sub_batch = batch.slice(*span)
            texts = pa.array(
                map(decompress, sub_batch["document"].field("text").to_pylist()),
                pa.binary(),
            )
            yield sub_batch.append_column("text", texts.view(pa.string()))
            pa.default_memory_pool().release_unused()


def _chunk_texts(texts: pa.Array, average_bytes: int) -> pa.ListArray:
    """Split each text into chunks and return their digest, start and length, following `_CHUNKS_SCHEMA`."""
    chunk_offsets = find_chunk_boundaries(texts, average_bytes)
    text_offsets = lengths_to_offsets(from_binaries(texts)[1])
    counts = np.diff(np.searchsorted(chunk_offsets, text_offsets))
    chunks = between(texts, chunk_offsets).cast(pa.binary()).to_pylist()
    digests = pa.array(
        [hashlib.sha256(chunk).digest()[:_DIGEST_BYTES] for chunk in chunks],
        pa.binary(),
    )
    starts = chunk_offsets[:-1] - np.repeat(text_offsets[:-1], counts)
    return to_lists(
        to_struct_array(digest=digests, start=starts, length=np.diff(chunk_offsets)),
        counts,
    )


def _assemble_token_ids(
    encode: Encode, texts: pa.Array, reused_chunks: pa.ListArray, dtype: np.dtype
) -> pa.ListArray:
    """Return the token ids of each text, given its already encoded `reused_chunks` sorted by start offset."""
    chunks = reused_chunks.flatten()
    text_offsets = lengths_to_offsets(from_binaries(texts)[1])
    starts = (
        np.repeat(text_offsets[:-1], reused_chunks.value_lengths().fill_null(0))
        + chunks.field("start").to_numpy()
    )
    chunk_offsets = np.unique(
        np.concatenate(
            [text_offsets, starts, starts + chunks.field("length").to_numpy()]
        )
    )
    is_new = ~np.isin(chunk_offsets[:-1], starts)
    reused_ids = to_lists(*_unpack_ids(chunks.field("ids"), dtype))
    new_ids = encode(between(texts, chunk_offsets).filter(is_new))
    encoded_chunks = pa.concat_arrays([reused_ids, new_ids]).take(
        np.argsort(np.argsort(is_new, stable=True))
    )
    return merge_encoded_chunks(encode, texts, chunk_offsets, encoded_chunks)


def _find_duplicate_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return the occurrences of duplicate chunks in each `row`. One occurrence per chunk is flagged `is_source`."""
    chunks = map_text_batches(
        "text", lambda batch: _chunk_texts(batch, chunk_bytes), _CHUNKS_SCHEMA
    )
    occurrences = materialize(texts.select("row", inline(chunks)))
    position = struct("row", "start")
    shared_digests = (
        occurrences.groupBy("digest")
        .agg(*named(times=count("*"), source=F.min(position)))
        .filter("times > 1")
    )
    duplicates = lookup(occurrences, shared_digests, "digest", "inner")
    return materialize(
        project(
            duplicates, *occurrences.columns, is_source=col("source") == position
        ).distinct()
    )


def _encode_shared_chunks(
    documents: DataFrame, duplicates: DataFrame, encode: Encode, dtype: np.dtype
) -> DataFrame:
    """Encode each shared chunk from its source document and return its `digest` and `ids`."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _decompress_batches(batches):
            chunks = batch["wanted"].flatten()
            text_offsets = lengths_to_offsets(from_binaries(batch["text"])[1])
            starts = (
                np.repeat(text_offsets[:-1], batch["wanted"].value_lengths())
                + chunks.field("start").to_numpy()
            )
            bounds = np.column_stack(
                [starts, starts + chunks.field("length").to_numpy()]
            ).ravel()
            ids = encode(between(batch["text"], bounds)[::2])
            yield pa.record_batch(
                {"digest": chunks.field("digest"), "ids": _pack_ids(ids, dtype)}
            )

    source_chunks = sort_array(collect_list(struct("start", "length", "digest"))).alias(
        "wanted"
    )
    source_docs = documents.join(
        duplicates.filter("is_source").groupBy("row").agg(source_chunks), "row"
    ).dropDuplicates(["row"])
    return source_docs.mapInArrow(encode_batches, "digest binary, ids binary")


def encode_documents(
    documents: DataFrame, tokenizer_file: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `ids` for each row, matching the tokenizers library's output for its full `text`.

    `ids` are packed little-endian 32-bit integers, with no special tokens added. `reused_bytes` counts the bytes in
    shared chunks, which average about `chunk_bytes`. Null text is treated as empty and has no ids, and long text is
    never truncated. Duplicate rows and null document ids are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    encode = BytePairEncoder(tokenizer_file).encode
    dtype = np.min_scalar_type(
        max(_build_vocabulary(_load_tokenizer_config(tokenizer_file)))
    )
    row_key = expr(
        f"unhex(left(sha2(concat(ifnull(string(doc_id), ''), ':', text), 256), {2 * _DIGEST_BYTES}))"
    )
    texts = project(
        ensure_parallelism(documents.select("doc_id", "text")),
        "doc_id",
        text=to_valid_utf8(),
    )
    # The joins reuse one shuffle only if their inputs are identical: no null-key filter, and both read a whole struct.
    texts = texts.withColumn("row", ifnull(row_key, lit(b"")))
    compressed_text = map_text_batches("text", _compress_texts, "binary")
    document = struct_of(
        doc_id="doc_id", size=octet_length("text").cast("bigint"), text=compressed_text
    )
    compressed_docs = project(texts, "row", document=document)
    duplicates = _find_duplicate_chunks(texts, chunk_bytes)

    encoded_chunks = lookup(
        duplicates,
        _encode_shared_chunks(compressed_docs, duplicates, encode, dtype),
        "digest",
        "inner",
    )
    sorted_chunks = sort_array(collect_list(struct("start", "length", "ids")))
    reused_chunks = encoded_chunks.groupBy("row").agg(
        *named(reused=sorted_chunks, reused_bytes=F.sum("length"))
    )

    def assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _decompress_batches(batches):
            ids = _assemble_token_ids(encode, batch["text"], batch["reused"], dtype)
            token_columns = {
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "ids": _pack_ids(ids),
            }
            reused_bytes = batch["reused_bytes"].fill_null(0)
            yield pa.record_batch(
                {
                    "doc_id": batch["document"].field("doc_id"),
                    **token_columns,
                    "reused_bytes": reused_bytes,
                }
            )

    output_schema = f"doc_id {dict(texts.dtypes)['doc_id']}, n_tokens bigint, ids binary, reused_bytes bigint"
    return compressed_docs.join(reused_chunks, "row", "left").mapInArrow(
        assemble_batches, output_schema
    )


def _load_tokenizer_config(tokenizer_file: str) -> dict:
    return json.loads(Path(tokenizer_file).read_text("utf-8"))


def _build_vocabulary(config: dict) -> dict[int, str]:
    vocab = {token_id: token for token, token_id in config["model"]["vocab"].items()}
    return vocab | {token["id"]: token["content"] for token in config["added_tokens"]}


def _load_token_bytes(tokenizer_file: str) -> tuple[pa.Array, bytes]:
    """Return the decoded bytes of each token id, and the separator to insert between tokens."""
    config = _load_tokenizer_config(tokenizer_file)
    vocab = _build_vocabulary(config)
    decoder = (config["decoder"] or {}).get("type")
    if decoder not in (None, "ByteLevel") or len(vocab) != max(vocab) + 1:
        raise ValueError(
            f"{tokenizer_file} has a decoder other than the byte-level one, or gaps between its ids."
        )
    char_to_byte = (
        {char: byte for byte, char in enumerate(byte_level_alphabet())}
        if decoder
        else {}
    )

    def token_to_bytes(token: str) -> bytes:
        return (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )

    return pa.array(
        [token_to_bytes(vocab[token_id]) for token_id in range(len(vocab))]
    ), (b"" if decoder else b" ")


def decode_token_ids(ids: ColumnOrName, tokenizer_file: str) -> Column:
    """Decode packed `ids` to text as the tokenizers library does, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Unknown ids are skipped, and null decodes to ''.
    """
    token_bytes, separator = _load_token_bytes(tokenizer_file)

    @arrow_udf("binary")
    def decode_batch(packed: pa.Array) -> pa.Array:
        values, counts = _unpack_ids(packed)
        in_vocab = (values >= 0) & (values < len(token_bytes))
        return pc.binary_join(
            to_lists(token_bytes.take(values[in_vocab]), row_sums(in_vocab, counts)),
            separator,
        )

    return make_valid_utf8(decode_batch(ifnull(ids, lit(b""))).cast("string"))
