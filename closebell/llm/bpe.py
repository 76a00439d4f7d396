"""Byte-pair encoding with chunk-level deduplication, and decoding.

Chunks are counted across the corpus using only their digests. A chunk that appears in several documents
is encoded once, and its token ids are joined back to all of them. The texts themselves are compressed and
shuffled once, on a key that stays evenly distributed however many documents share a text.
"""

import struct
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, decoders

from closebell.llm.arrays import to_list_array, flatten_lists, run_boundaries
from closebell.llm.chunks import Encoder, digest_of, encode_with_reuse, split_chunks
from closebell.llm.columns import (
    limit_arrow_batch_bytes,
    to_valid_text,
    with_computed_columns,
)
from closebell.llm.pre_tokens import PreTokens
from closebell.llm.vocabulary import (
    PreTokenCache,
    Sections,
    Splitter,
    load_tokenizer,
    to_byte_symbols,
    from_byte_symbols,
)

CHUNK_BYTES = 1024
SALT_BUCKETS = 256
ID_BYTES = 4
TEXT_BYTES_PER_BATCH = 2**19


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = CHUNK_BYTES,
    as_bytes: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``shared_chunks`` (the number of pre-encoded chunks) per document.

    The ids match the tokenizer's output for the full, untruncated text. Special tokens are recognised but
    never added. Ids are returned as an array or, with ``as_bytes``, as little-endian 32-bit integers (the token
    file format). ``decode`` adds the same column as ``with_decoded_text`` without a second Python worker per task.

    Null and empty texts produce no tokens. Null ids and duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    limit_arrow_batch_bytes(spark)
    tokenizer = spark.sparkContext.broadcast(load_tokenizer(tokenizer_path))
    decoder = _broadcast_decoder(spark, tokenizer_path) if decode else None
    # The join key only routes rows. Chunks are matched by digest, so key collisions are harmless.
    join_key = xxhash64("doc_id", "text").alias("key")
    texts = documents.select(
        join_key, "doc_id", to_valid_text().cast("binary").alias("text")
    )
    compressed_texts = texts.mapInArrow(_compress, texts.schema).hint("shuffle_merge")

    chunk_refs = _chunk_references(texts, chunk_bytes)
    encoded_chunks = _encode_shared_chunks(
        chunk_refs, compressed_texts, tokenizer, chunk_bytes
    )
    chunks_by_key = (
        chunk_refs.join(encoded_chunks.hint("shuffle_merge"), ["digest", "salt"])
        .groupBy("key")
        .agg(collect_list(F.struct("digest", "ids")).alias("chunks"))
    )
    fields = f"token_ids {'binary' if as_bytes else 'array<int>'}, shared_chunks int{', decoded string' * decode}"
    output_schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(fields)])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = create_encoder(tokenizer.value)
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in _rebatch_by_uncompressed_size(batches):
            shared_chunks = batch["chunks"].flatten()
            ids_by_digest = dict(
                zip(
                    shared_chunks.field("digest").to_pylist(),
                    shared_chunks.field("ids").to_pylist(),
                    strict=True,
                )
            )
            counts = batch["chunks"].value_lengths().fill_null(0)
            chunked_texts = [
                split_chunks(text, chunk_bytes) if count else [text]
                for text, count in zip(
                    map(decompress, batch["text"].to_pylist()),
                    counts.to_pylist(),
                    strict=True,
                )
            ]
            encodings = encode_with_reuse(
                chunked_texts,
                {digest: decompress(ids) for digest, ids in ids_by_digest.items()},
                encode,
            )
            offsets = np.cumsum([0, *map(len, encodings)]) // ID_BYTES
            ids = to_list_array(offsets, np.frombuffer(b"".join(encodings), "<i4"))
            columns = [
                batch["doc_id"],
                pa.array(encodings) if as_bytes else ids,
                counts.cast(pa.int32()),
            ]
            yield pa.record_batch(
                [*columns, decoder(ids)] if decoder else columns, output_schema.names
            )

    return compressed_texts.join(chunks_by_key, "key", "left").mapInArrow(
        encode_batches, output_schema
    )


def with_decoded_text(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the ``token_ids`` array into a ``decoded`` column, including special tokens.

    A null array decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    decoder = _broadcast_decoder(encoded_df.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        return ([decoder(batch)] for batch in batches)

    return with_computed_columns(
        encoded_df, col("token_ids"), decode_batches, "decoded string"
    )


def create_encoder(tokenizer: Tokenizer) -> Encoder:
    """Return a function that encodes each text in a batch as packed 32-bit token ids."""
    splitter = Splitter(tokenizer)
    tokenize = tokenizer.model.tokenize

    def pack_ids(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}i", *ids)

    cache = PreTokenCache(
        lambda pre_token: pack_ids(
            [token.id for token in tokenize(to_byte_symbols(pre_token))]
        )
    )

    def encode_batch(pre_tokens: PreTokens) -> list[bytes]:
        ids = pa.array(list(map(cache.__getitem__, pre_tokens.distinct)), pa.binary())
        return pc.binary_join(
            to_list_array(pre_tokens.borders, ids.take(pre_tokens.places)), b""
        ).to_pylist()

    def encode_single(sections: Sections) -> bytes:
        return b"".join(
            b"".join(map(cache.__getitem__, pre_tokens)) + pack_ids(special_ids)
            for pre_tokens, special_ids in sections
        )

    return partial(splitter.apply, together=encode_batch, alone=encode_single)


def _broadcast_decoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[pa.ListArray], pa.Array]:
    """Broadcast the id-to-bytes lookup table and return a function that decodes lists of token ids."""
    tokenizer = load_tokenizer(tokenizer_path)
    is_byte_level = isinstance(tokenizer.decoder, decoders.ByteLevel)
    if tokenizer.decoder and not is_byte_level:
        raise ValueError(
            f"{tokenizer_path} has a decoder other than the byte-level one"
        )
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder()
    token_bytes = [None] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = (
            from_byte_symbols(token)
            if is_byte_level and token_id not in added_tokens
            else token.encode()
        )
    broadcast_tokens = spark.sparkContext.broadcast(pa.array(token_bytes, pa.binary()))

    def decode(id_lists: pa.ListArray) -> pa.Array:
        row_indices, ids = flatten_lists(id_lists)
        in_range = (ids >= 0) & (ids < len(broadcast_tokens.value))
        tokens = broadcast_tokens.value.take(ids[in_range].astype(np.int32))
        row_indices = row_indices[in_range][
            tokens.is_valid().to_numpy(zero_copy_only=False)
        ]
        tokens_by_row = to_list_array(
            np.searchsorted(row_indices, np.arange(len(id_lists) + 1)),
            tokens.drop_null(),
        )
        # A tokenizer without a decoder joins its tokens with spaces.
        texts = pc.binary_join(tokens_by_row, b"" if is_byte_level else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    return decode


def _rebatch_by_uncompressed_size(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches of compressed texts by their uncompressed size."""
    for batch in batches:
        sizes = [
            zstandard.frame_content_size(text) for text in batch["text"].to_pylist()
        ]
        for start, end in pairwise(
            run_boundaries(np.cumsum(sizes) // TEXT_BYTES_PER_BATCH)
        ):
            yield batch[start:end]


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor().compress
    for batch in batches:
        compressed = pa.array(map(compress, batch["text"].to_pylist()), pa.binary())
        yield batch.drop_columns("text").append_column("text", compressed)


def _chunk_references(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return distinct ``key`` and chunk ``digest`` pairs, with a ``salt`` to avoid skew on frequent chunks."""

    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[list]:
        for batch in batches:
            yield [
                [
                    sorted(set(map(digest_of, split_chunks(text, chunk_bytes))))
                    for text in batch.to_pylist()
                ]
            ]

    digests_df = with_computed_columns(
        texts, col("text"), compute_digests, "digests array<binary>"
    )
    chunk_refs = digests_df.select(
        "key",
        pmod("key", lit(SALT_BUCKETS)).alias("salt"),
        explode("digests").alias("digest"),
    )
    return (
        chunk_refs.filter(col("digest").isNotNull() & col("salt").isNotNull())
        .repartition("digest", "salt")
        .distinct()
    )


def _encode_shared_chunks(
    chunk_refs: DataFrame,
    compressed_texts: DataFrame,
    tokenizer: Broadcast,
    chunk_bytes: int,
) -> DataFrame:
    """Encode chunks found in multiple documents, returning compressed ``ids`` per ``digest`` and ``salt`` in use."""
    shared_chunks = (
        chunk_refs.groupBy("digest")
        .agg(
            F.count("*").alias("holders"),
            F.min("key").alias("key"),
            collect_set("salt").alias("salts"),
        )
        .filter(col("holders") > 1)
    )
    assignments = shared_chunks.groupBy("key").agg(
        collect_list(F.struct("digest", "salts")).alias("wanted")
    )

    def encode_assigned_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = create_encoder(tokenizer.value)
        compress = zstandard.ZstdCompressor().compress
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in _rebatch_by_uncompressed_size(batches):
            rows, chunks = [], []
            for text, requests in zip(
                map(decompress, batch["text"].to_pylist()),
                batch["wanted"].to_pylist(),
                strict=True,
            ):
                chunks_by_digest = {
                    digest_of(chunk): chunk for chunk in split_chunks(text, chunk_bytes)
                }
                matched = [
                    request
                    for request in requests
                    if request["digest"] in chunks_by_digest
                ]
                rows += matched
                chunks += [
                    chunks_by_digest[request["digest"]].decode() for request in matched
                ]
            if rows:
                ids = pa.array(map(compress, encode(chunks)), pa.binary())
                yield pa.RecordBatch.from_pylist(rows).append_column("ids", ids)

    source_texts = compressed_texts.join(assignments, "key").dropDuplicates(["key"])
    encoded_chunks = source_texts.mapInArrow(
        encode_assigned_chunks, "digest binary, salts array<long>, ids binary"
    )
    return encoded_chunks.select("digest", explode("salts").alias("salt"), "ids")
