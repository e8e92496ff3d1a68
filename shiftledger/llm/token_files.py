"""Store a tokenized corpus as one token ID array with Elias-Fano encoded document boundaries.

The output directory holds two Parquet tables, so Spark's committer keeps it consistent when tasks
fail:

- `chunks` has one row per batch of consecutive documents. `ids` holds their concatenated token IDs
  as little-endian integers of `id_bytes` bytes. `boundaries` encodes the start offset of each
  document in `doc_ids`, plus the end offset of the last. `offset` is the chunk's token offset
  within its `shard`, and each shard is one file.
- `shards` holds the global token offset of each shard. It is written last.
"""

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from shiftledger.llm.arrays import sizes_to_offsets, to_binary
from shiftledger.llm.elias_fano import EliasFano
from shiftledger.llm.tables import text_or_empty
from shiftledger.llm.tasks import (
    Batches,
    map_partitions,
    to_python_strings,
    to_utf8_bytes,
)
from shiftledger.llm.word_memo import WordEncodingCache

CHUNK_SCHEMA = (
    "shard int, offset long, n_tokens long, first_doc_id long, last_doc_id long, "
    f"doc_ids array<long>, id_bytes int, ids binary, boundaries {EliasFano.SCHEMA}"
)
SHARD_SCHEMA = "shard int, start long"

# Chunks are large rows, so row groups are kept small and their size is checked after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}
_WORD_END = "\n"
_WHITE_SPACE_PROBE = "It's  two\twords,\n\nor 3 4 \r\n more.\x0b\x0cEnd "
_NORMALIZATION_PROBE = (
    " The Éclair, A Tower and Käse. McCoy's U.S. e.g., Wait... Yes,no 3.5 X."
)


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
) -> None:
    """Tokenize each text, append `end_id`, and write the IDs to a new directory in `doc_id` order.

    `tokenizer_path` points to a `tokenizers` JSON file. Set `by_word` to cache encodings so that
    each distinct word is encoded roughly once. This requires a tokenizer that discards whitespace
    and encodes whitespace-separated words independently.

    Every row becomes a document, including duplicates, and empty documents contain only `end_id`.
    Null `doc_id` values sort last, and ties are broken by a hash of the text.
    """
    spark = docs_df.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word and not _drops_white_space(Tokenizer.from_str(definition)):
        raise ValueError(
            f"{tokenizer_path} encodes white space, so it cannot be used by word"
        )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    encode_fn = partial(
        _encode_shard, spark.sparkContext.broadcast(definition), end_id, by_word
    )
    chunks_df = map_partitions(sorted_df, encode_fn, CHUNK_SCHEMA)
    chunks_df.write.options(**_PARQUET_OPTIONS).parquet(f"{output_dir}/chunks")
    _compute_shard_offsets(_read_chunks(spark, output_dir)).write.parquet(
        f"{output_dir}/shards"
    )


def read_token_files(
    spark: SparkSession, input_dir: str, doc_id: int | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` are little-endian unsigned 32-bit integers. If `doc_id` is given, only chunks that may
    contain it are read, and only that document's boundaries are decoded.
    """
    shard_starts = dict(
        spark.read.schema(SHARD_SCHEMA).parquet(f"{input_dir}/shards").collect()
    )
    chunks_df = _read_chunks(spark, input_dir)
    if doc_id is not None:
        chunks_df = chunks_df.filter(
            F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id"))
        )
    decode_fn = partial(
        _decode_chunks, spark.sparkContext.broadcast(shard_starts), doc_id
    )
    return map_partitions(
        chunks_df, decode_fn, "doc_id long, start long, n_tokens long, ids binary"
    )


class _Encoder:
    """Encodes texts as packed token IDs, using two bytes per ID if the vocabulary fits."""

    def __init__(self, definition: str, end_id: int, by_word: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_bytes = (
            2 if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16 else 4
        )
        self._end = self._packed([end_id])
        self._memo = None
        if by_word:
            self._memo = WordEncodingCache(self._encode_words)
            self._simplifies = _is_normalization_invariant(self._tokenizer)
            self._tokenizer.add_special_tokens(
                [AddedToken(_WORD_END, normalized=False)]
            )

    def documents(self, texts: pa.Array) -> list[bytes]:
        if self._memo:
            words = pc.ascii_split_whitespace(
                _normalize_texts(texts) if self._simplifies else texts
            )
            packed = self._memo.packed_ids(words)
        else:
            packed = map(self._packed, self._ids(to_python_strings(texts)))
        return [ids + self._end for ids in packed]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in delimited groups to amortize the tokenizer's per-input overhead."""
        delimited_words = [word.decode(errors="replace") + _WORD_END for word in words]
        word_groups = [
            "".join(delimited_words[start : start + 64])
            for start in range(0, len(words), 64)
        ]
        ids = np.fromiter(chain.from_iterable(self._ids(word_groups)), np.int64)
        is_delimiter = ids == self._tokenizer.token_to_id(_WORD_END)
        packed = self._packed(ids[~is_delimiter])
        ends = (np.flatnonzero(is_delimiter) - np.arange(len(words))) * self.id_bytes
        return [packed[start:end] for start, end in pairwise([0, *ends.tolist()])]

    def _ids(self, texts: list[str]) -> Iterator[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return (encoding.ids for encoding in encodings)

    def _packed(self, ids: Sequence[int]) -> bytes:
        return np.array(ids, f"<u{self.id_bytes}").tobytes()


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str, end_id: int, by_word: bool) -> _Encoder:
    """Return one encoder per Python worker, so that its word cache is reused across tasks."""
    return _Encoder(definition, end_id, by_word)


def _encode_shard(
    definition: Broadcast, end_id: int, by_word: bool, batches: Batches
) -> Iterator:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = _get_cached_encoder(definition.value, end_id, by_word)
    shard, offset = TaskContext.get().partitionId(), 0
    for batch in batches:
        encoded_docs = encoder.documents(batch["text"])
        doc_offsets = sizes_to_offsets(
            [len(ids) // encoder.id_bytes for ids in encoded_docs]
        )
        id_range = pc.min_max(batch["doc_id"]).as_py()
        metadata = (
            shard,
            offset,
            doc_offsets[-1],
            id_range["min"],
            id_range["max"],
            batch["doc_id"].to_pylist(),
        )
        payload = (
            encoder.id_bytes,
            b"".join(encoded_docs),
            EliasFano.encode(doc_offsets),
        )
        yield [[value] for value in metadata + payload]
        offset += doc_offsets[-1]


def _decode_chunks(
    shard_starts: Broadcast, doc_id: int | None, batches: Batches
) -> Iterator:
    chunks = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for chunk in chunks:
        doc_ids, first_index = chunk["doc_ids"], 0
        if doc_id is not None:
            if doc_id not in doc_ids:
                continue
            doc_ids, first_index = [doc_id] * doc_ids.count(doc_id), doc_ids.index(
                doc_id
            )
        doc_offsets = EliasFano(**chunk["boundaries"]).select(
            first_index, first_index + len(doc_ids) + 1
        )
        ids = np.frombuffer(chunk["ids"], f"<u{chunk['id_bytes']}")[
            doc_offsets[0] : doc_offsets[-1]
        ]
        starts = shard_starts.value[chunk["shard"]] + chunk["offset"] + doc_offsets[:-1]
        yield doc_ids, starts, np.diff(doc_offsets), to_binary(
            ids.astype("<u4"), doc_offsets - doc_offsets[0]
        )


def _read_chunks(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(CHUNK_SCHEMA).parquet(f"{input_dir}/chunks")


def _compute_shard_offsets(chunks_df: DataFrame) -> DataFrame:
    """Compute each shard's global token offset, collecting only one count per shuffle partition."""
    shard_sizes = dict(sorted(chunks_df.groupBy("shard").sum("n_tokens").collect()))
    starts = list(accumulate(shard_sizes.values(), initial=0))[:-1]
    table = pa.table(
        {
            "shard": pa.array(list(shard_sizes), "int32"),
            "start": pa.array(starts, "int64"),
        }
    )
    return chunks_df.sparkSession.createDataFrame(table).coalesce(1)


def _drops_white_space(tokenizer: Tokenizer) -> bool:
    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return encode(_WHITE_SPACE_PROBE) == [
        token for word in _WHITE_SPACE_PROBE.split() for token in encode(word)
    ]


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase word-initial letters and split off periods and commas to increase cache hits.

    Only ASCII letters are considered. An uppercase letter is preserved if the next character could
    be a combining mark (U+0300 or above).
    """
    encoded = to_utf8_bytes(texts)
    data = np.frombuffer(bytearray().join(encoded), "u1")
    offsets = sizes_to_offsets(list(map(len, encoded)))
    is_letter = (data | 0x20) - ord("a") < 26
    is_initial = (data[:-2] == ord(" ")) & is_letter[1:-1] & (data[2:] < 0xCC)
    data[1:-1] |= is_initial * np.uint8(0x20)
    punct_indices = (
        np.flatnonzero(
            is_letter[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
        )
        + 1
    )
    normalized = np.insert(data, punct_indices, ord(" "))
    return to_binary(
        normalized, offsets + np.searchsorted(punct_indices, offsets)
    ).view(pa.string())


def _is_normalization_invariant(tokenizer: Tokenizer) -> bool:
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " ".join([_NORMALIZATION_PROBE, *added_tokens, ""])
    probe_variants = [probe, *to_python_strings(_normalize_texts(pa.array([probe])))]
    original, normalized = tokenizer.encode_batch_fast(
        probe_variants, add_special_tokens=False
    )
    return original.ids == normalized.ids
