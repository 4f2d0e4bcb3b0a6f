"""Vectorized byte-level BPE encoding and decoding.

Each task reads its texts in large blocks and concatenates the distinct words of a block. An
inverted index maps each merge to the positions where its token pair occurs. Merges are applied in
rank order to all their positions at once, and only the two adjacent pairs at each position are
re-indexed. Each distinct word is encoded once per block, and no shuffle is needed.

Token ids are stored as a binary column of little-endian unsigned 32-bit integers, the format that
trainers memory-map. `unpack_token_ids` converts it to an array column.
"""

import base64
import heapq
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tickloom.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    list_array,
    concat_ranges,
    run_offsets,
    rebatch_by_text_size,
)
from tickloom.llm.documents import select_texts

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. The public tokenizer's regex engine treats them as
# symbols, and this encoder must produce the same ids for the same text.
NEWER_CHARACTERS = """
    558 58b-58c 88f c5c cdc 208f 209d-209f a7ce-a7cf a7d2 a7d4 a7dd a7e2 a7f1 ab6c-ab6d 107bb-107bf
    10940-10959 10ec5-10ec7 10ed9-10eee 11b0a 11db0-11ddb 11de0-11de9 11df1 1246f 12475-1247f
    12550-12686 16ea0-16eb8 16ebb-16ed3 16ff2-16ff6 187f8-187ff 18cd6-18cda 18d09-18d20 18d80-18df2
    18e00-19191 191a0-191d2 1b123-1b128 1b168 1d6a6 1df1f-1df24 1df2b-1df81 1df90-1df96 1dfcd-1dfff
    1e6c0-1e6de 1e6e0-1e6e2 1e6e4-1e6e5 1e6e7-1e6ed 1e6f0-1e6f4 1e6fe-1e6ff 2b73a-2b73f 2b81e
    2cea2-2cead 323b0-33479 3d000-3fc3f
""".split()

# Bytes of text processed per pass over the merges.
BLOCK_BYTES = 8 << 20

ID_TYPE = np.dtype("<u4")

# Bytes of input text per output batch.
_OUTPUT_BYTES = 512 << 10

_NONE = -1
_NEWER_RANGES = "".join(
    "-".join(chr(int(endpoint, 16)) for endpoint in span.split("-"))
    for span in NEWER_CHARACTERS
)
# The leading range check rejects the common alphabets before the lookbehind runs.
_NEWER = re.compile(f"[{_NEWER_RANGES[0]}-{_NEWER_RANGES[-1]}](?<=[{_NEWER_RANGES}])")


class Vocabulary:
    """Vocabulary of a trained BPE model. A token's id is the rank of the merge that produces it."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._pattern = regex.compile(pattern)
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

        id_to_token = {rank: token for token, rank in ranks.items()}
        tokens = [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 1)]
        self._lengths = np.array([len(token) for token in tokens])
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)

        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (np.iinfo(np.int64).max, _NONE)]
        ).T.copy()

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a `.tiktoken` file, which has one base64-encoded token and its rank per line."""
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def split(self, text: str) -> list[str]:
        """Pre-tokenize `text` into pattern matches, each of which is encoded independently."""
        masked, n_masked = (text, 0) if text.isascii() else _NEWER.subn("\ufffd", text)
        if n_masked:
            return [
                text[match.start() : match.end()]
                for match in self._pattern.finditer(masked)
            ]
        return self._pattern.findall(text, concurrent=False)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each token pair, or -1 if the pair has no merge."""
        pairs = left.astype(np.int64) << 32 | right
        idx = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[idx] == pairs, self._merged[idx], _NONE).astype(
            np.int32
        )

    def spell(self, ids: np.ndarray) -> bytes:
        """Decode token `ids` to bytes."""
        if len(ids) and ids.max() >= len(self._lengths):
            raise ValueError(f"Token id {ids.max()} is not in the vocabulary.")
        return self._bytes[
            concat_ranges(self._starts[ids], self._lengths[ids])
        ].tobytes()


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `n_tokens` and the packed `token_ids`.

    Each match of the vocabulary's pattern is encoded independently, with no special tokens. Null
    or empty text yields no tokens, and invalid UTF-8 is replaced with U+FFFD. Every row is encoded
    independently, even if its `doc_id` is null.
    """
    return _encode_as(docs, vocabulary, block_bytes, token_ids=np.ndarray.tobytes)


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the output of `encode` plus a `decoded` column with the round-tripped bytes.

    Equivalent to `encode` followed by `decode`, but uses one Python worker per task instead of two.
    """
    serializers = {"token_ids": np.ndarray.tobytes, "decoded": vocabulary.spell}
    return _encode_as(docs, vocabulary, block_bytes, **serializers)


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode packed `token_ids` to bytes. Nulls are preserved; an unknown id raises an error."""

    @arrow_udf("binary")
    def decode_batch(packed: pa.Array) -> pa.Array:
        decoded = (
            (
                vocabulary.spell(np.frombuffer(ids.as_py(), ID_TYPE))
                if ids.is_valid
                else None
            )
            for ids in packed
        )
        return pa.array(decoded, pa.binary())

    return decode_batch(token_ids)


def unpack_token_ids(token_ids: Column) -> Column:
    """Convert packed `token_ids` to an integer array. Nulls are preserved."""

    @arrow_udf("array<int>")
    def unpack(packed: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed)
        ids = list_array(
            data.view(ID_TYPE).astype(np.int32), offsets // ID_TYPE.itemsize
        )
        return pc.if_else(packed.is_valid(), ids, None)

    return unpack(token_ids)


def apply_merges(
    words: Sequence[bytes], vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of `words` and per-word offsets. No word may be empty."""
    offsets = lengths_to_offsets([len(word) for word in words])
    linked_list = _TokenLinkedList(
        np.frombuffer(b"".join(words), np.uint8), offsets, vocabulary
    )
    while linked_list.pending_ranks:
        linked_list.apply_next_merge()
    token_indices = np.flatnonzero(linked_list.tokens != _NONE)
    return linked_list.tokens[token_indices].astype(ID_TYPE), np.searchsorted(
        token_indices, offsets
    )


def _encode_as(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int,
    **serializers: Callable[[np.ndarray], bytes],
) -> DataFrame:
    """Tokenize each document into `doc_id`, `n_tokens` and one binary column per serializer."""

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, block_bytes):
            encoded = _encode_texts(block["text"], vocabulary)
            for batch in rebatch_by_text_size([block], _OUTPUT_BYTES):
                ids = list(islice(encoded, batch.num_rows))
                columns = {
                    "doc_id": batch["doc_id"],
                    "n_tokens": pa.array(map(len, ids), pa.int64()),
                    **{
                        name: pa.array(map(fn, ids), pa.binary())
                        for name, fn in serializers.items()
                    },
                }
                yield pa.record_batch(columns)

    schema = ", ".join(
        ["doc_id long", "n_tokens long", *(f"{name} binary" for name in serializers)]
    )
    sanitized_df = select_texts(docs).select(
        "doc_id", make_valid_utf8("text").alias("text")
    )
    return sanitized_df.mapInArrow(encode_blocks, schema)


def _encode_texts(block: pa.Array, vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    word_to_id = defaultdict(count().__next__)
    split_docs = (vocabulary.split(text.as_py()) for text in block)
    doc_word_ids = [
        np.fromiter(map(word_to_id.__getitem__, doc), np.int32, len(doc))
        for doc in split_docs
    ]
    words = [word.encode() for word in word_to_id]
    word_to_id.clear()
    tokens, offsets = apply_merges(words, vocabulary)
    lengths = np.diff(offsets)
    return (tokens[concat_ranges(offsets[ids], lengths[ids])] for ids in doc_word_ids)


class _TokenLinkedList:
    """Words as doubly linked lists of tokens, with an inverted index of positions by merge rank."""

    _INDEXED_AT_ONCE = 1 << 18

    def __init__(self, data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.tokens = vocabulary.byte_ids[data]
        all_positions = np.arange(len(data), dtype=np.int32)
        self.before = all_positions - 1
        self.after = all_positions + 1
        self.before[offsets[:-1]] = self.after[offsets[1:] - 1] = _NONE
        # Merge rank of the pair starting at each position. Index entries that disagree are stale.
        self.awaited = np.full(len(data), _NONE, np.int32)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.pending_ranks: list[int] = []
        for start in range(0, len(data), self._INDEXED_AT_ONCE):
            self._index_pairs(all_positions[start : start + self._INDEXED_AT_ONCE])

    def apply_next_merge(self) -> None:
        rank = heapq.heappop(self.pending_ranks)
        candidates = np.concatenate(self.positions.pop(rank))
        left = self._without_overlaps(
            np.sort(candidates[self.awaited[candidates] == rank])
        )
        if not len(left):
            return
        right = self.after[left]
        successors = self.after[right]
        self.tokens[left], self.after[left] = rank, successors
        self.tokens[right] = self.awaited[right] = self.awaited[left] = _NONE
        self.before[successors[successors != _NONE]] = left[successors != _NONE]

        # Skip predecessors that were also merged, since they are already in `left`.
        predecessors = self.before[left]
        needs_reindex = (predecessors != _NONE) & (
            predecessors != np.append(_NONE, left[:-1])
        )
        self._index_pairs(np.concatenate([predecessors[needs_reindex], left]))

    def _without_overlaps(self, sorted_positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs. In a run such as `aaaaa`, keep every other pair from the left."""
        overlaps = self.after[sorted_positions[:-1]] == sorted_positions[1:]
        if not overlaps.any():
            return sorted_positions
        indices = np.arange(len(sorted_positions))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return sorted_positions[(indices - run_starts) % 2 == 0]

    def _index_pairs(self, starts: np.ndarray) -> None:
        starts = starts[self.after[starts] != _NONE]
        ranks = self.vocabulary.merged(
            self.tokens[starts], self.tokens[self.after[starts]]
        )
        self.awaited[starts] = ranks
        order = np.argsort(ranks)[np.count_nonzero(ranks == _NONE) :]
        starts, ranks = starts[order], ranks[order]
        offsets = run_offsets(ranks).tolist()
        for rank, run_start, run_end in zip(
            ranks[offsets[:-1]].tolist(), offsets, offsets[1:]
        ):
            if rank not in self.positions:
                heapq.heappush(self.pending_ranks, rank)
            self.positions.setdefault(rank, []).append(starts[run_start:run_end])
