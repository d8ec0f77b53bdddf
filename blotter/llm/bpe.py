"""Byte-level BPE using dynamic programming over prefixes.

Dropping the last token of an encoding leaves the encoding of the remaining bytes, and a token
sequence is a valid encoding if and only if every adjacent pair is (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). So of all tokens that end a prefix, exactly one can follow
the last token of the preceding bytes. A table of these last tokens encodes every prefix at once:
an append only adds entries, and an edit preserves all entries before the first changed byte.
"""

import base64
import os
import sys
from collections.abc import Callable, Container, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from blotter.llm.texts import (
    TextBatch,
    iter_text_chunks,
    sizes_to_offsets,
    release_unused_memory,
)

# Pre-tokenization pattern of the 50,000-token byte vocabularies. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible leading bytes of a UTF-8 whitespace character.
_SPACE_LEAD_BYTES = [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]

_CHUNK_BYTES = 2 * 2**20
# Per-task size limit for each of the word, piece and token pair caches. Only affects performance.
_MAX_REMEMBERED = 300_000
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

Ranks = dict[bytes, int]


def read_ranks(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> Ranks:
    """Read a file of base64-encoded tokens and their ranks. `folder` defaults to $TOKENIZER_DIR."""
    lines = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def encode(
    docs: DataFrame,
    ranks: Ranks,
    *,
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Add a column of token ids, encoding each match of `pattern` separately.

    There are no special tokens, and a null or empty text produces no tokens. Runtime is linear in
    the text length, regardless of piece length. Rows are encoded independently, `ids_col`
    overwrites any existing column of that name, and empty input returns an empty DataFrame.
    """
    pre_tokenizer = PreTokenizer(pattern)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (ranks, build_merge_pairs(ranks))
    )

    @arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _Encoder(PrefixTable(*broadcast_vocab.value), pre_tokenizer).encode(
            batches
        )
        release_unused_memory()

    return docs.withColumn(ids_col, encode_texts(text_col))


def reencode(
    docs: DataFrame, ranks: Ranks, *, text_col: str = "text", ids_col: str = "token_ids"
) -> DataFrame:
    """Incrementally update token ids after the text has been appended to or edited.

    The existing ids must come from `encode` with `SPLIT_PATTERN`. The result matches a full
    encoding, but only the words from the first to the last change are re-encoded. Rows with null
    or out-of-vocabulary ids are re-encoded in full.
    """
    sc = docs.sparkSession.sparkContext
    pre_tokenizer = PreTokenizer(SPLIT_PATTERN)
    broadcast_vocab, broadcast_decode_table = map(
        sc.broadcast, [(ranks, build_merge_pairs(ranks)), _build_decode_table(ranks)]
    )

    @arrow_udf("array<int>")
    def update_ids(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = _Encoder(PrefixTable(*broadcast_vocab.value), pre_tokenizer)
        for texts, old_ids in batches:
            yield _reencode_batch(
                encoder, broadcast_decode_table.value, TextBatch(texts), old_ids
            )

    return docs.withColumn(ids_col, update_ids(text_col, ids_col))


def decode(
    rows: DataFrame,
    ranks: Ranks,
    *,
    ids_col: str = "token_ids",
    bytes_col: str = "decoded",
) -> DataFrame:
    """Add a binary column with the decoded token ids.

    A null array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    """
    broadcast_decode_table = rows.sparkSession.sparkContext.broadcast(
        _build_decode_table(ranks)
    )

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return _decode(broadcast_decode_table.value, ids)

    return rows.withColumn(bytes_col, decode_ids(ids_col))


class PreTokenizer:
    """Splits text into regex matches, using the same character classes as tiktoken.

    `regex` may support a newer Unicode version than Arrow and tiktoken. Characters from the newer
    version are treated as unassigned, so upgrading `regex` does not change their token ids.
    """

    def __init__(self, pattern: str):
        self._compiled = regex.compile(pattern)
        if self._compiled.groups:
            raise ValueError("The split pattern must not have capturing groups.")
        self.pattern = pattern
        self._stand_ins = dict.fromkeys(_find_newer_code_points(), sys.maxunicode)

    def __call__(self, text: str) -> list[str]:
        masked = text if text.isascii() else text.translate(self._stand_ins)
        if masked == text:
            return self._compiled.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self._compiled.finditer(masked)
        ]


@cache
def _find_newer_code_points() -> tuple[int, ...]:
    """Return code points that are visible in `regex` but unassigned in Arrow's Unicode tables."""
    all_chars = (
        np.arange(sys.maxunicode, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    visible = pa.array(regex.findall(r"[^\p{C}\p{Z}]", all_chars))
    return tuple(
        map(ord, visible.filter(pc.invert(pc.utf8_is_printable(visible))).to_pylist())
    )


class PrefixTable:
    """Stores the last token of every prefix of a byte string, with incremental append and edit."""

    def __init__(
        self, ranks: Ranks, merge_pairs: dict[int, tuple[int, int]] | None = None
    ):
        self._ranks = ranks
        self._halves = build_merge_pairs(ranks) if merge_pairs is None else merge_pairs
        self._merges = {pair: token for token, pair in self._halves.items()}
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._endings = _build_suffix_index(ranks, self._halves)
        self._valid: dict[tuple[int, int], bool] = {}
        self._data, self._last = b"", []

    def append(self, data: bytes) -> None:
        """Append bytes, computing entries only for the new positions."""
        self._data = data = self._data + data
        last_tokens = self._last
        suffix_index = self._endings
        pair_cache = self._valid
        for end in range(len(last_tokens) + 1, len(data) + 1):
            start = end - 1
            while start and data[start - 1 : end] in suffix_index:
                start -= 1
            for token, length in suffix_index[data[start:end]]:
                if length == end:
                    break
                pair = last_tokens[end - length - 1], token
                if (is_valid := pair_cache.get(pair)) is None:
                    is_valid = self._remember(pair)
                if is_valid:
                    break
            last_tokens.append(token)

    def edit(self, data: bytes) -> None:
        """Replace the bytes, reusing the entries for the common prefix."""
        prefix_length = 0
        for old_byte, new_byte in zip(self._data, data):
            if old_byte != new_byte:
                break
            prefix_length += 1
        self._data = data[:prefix_length]
        del self._last[prefix_length:]
        self.append(data[prefix_length:])

    def tokens(self, n_bytes: int | None = None) -> list[int]:
        """Return the token ids for the first `n_bytes`, or for all bytes by default."""
        end = len(self._data) if n_bytes is None else n_bytes
        if (exact_match := self._ranks.get(self._data[:end])) is not None:
            return [exact_match]
        tokens = []
        while end:
            tokens.append(self._last[end - 1])
            end -= self._lengths[tokens[-1]]
        return tokens[::-1]

    def _remember(self, pair: tuple[int, int]) -> bool:
        if len(self._valid) > _MAX_REMEMBERED:
            self._valid.clear()
        self._valid[pair] = self._stay_apart(*pair)
        return self._valid[pair]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are a valid encoding of their combined bytes.

        Undoes their merges in reverse order, checking for an earlier merge across the boundary.
        Equal-rank merges apply left to right, so 0.5 is added to the right rank as a tie-breaker.
        """
        undone_rank = float("inf")
        while self._merges.get((left, right), undone_rank) >= undone_rank:
            left_pair = self._halves.get(left)
            right_pair = self._halves.get(right)
            if right_pair and (not left_pair or right >= left):
                undone_rank, right = right + 0.5, right_pair[0]
            elif left_pair:
                undone_rank, left = left, left_pair[1]
            else:
                return True
        return False


def build_merge_pairs(ranks: Ranks) -> dict[int, tuple[int, int]]:
    """Map each token id to the pair merged to form it, omitting tokens that no merge produces."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    merge_pairs = {}
    for token, rank in ranks.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            candidates = (left + right for left, right in pairwise(parts))
            merges = [
                (ranks[pair], i) for i, pair in enumerate(candidates) if pair in ranks
            ]
            if not merges:
                break
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            if any(len(part) > 1 and ranks[part] > rank for part in parts):
                raise ValueError(
                    f"The token {token!r} is ranked before one of its halves."
                )
            merge_pairs[rank] = ranks[parts[0]], ranks[parts[1]]
    return merge_pairs


def _build_suffix_index(ranks: Ranks, merged_ids: Container[int]) -> dict[bytes, tuple]:
    """Map every token suffix to the `(token, length)` pairs it ends with, longest first."""
    reachable = {
        token: rank
        for token, rank in ranks.items()
        if len(token) == 1 or rank in merged_ids
    }
    suffixes = {token[start:] for token in reachable for start in range(len(token))}
    suffix_index: dict[bytes, tuple] = {}
    for suffix in sorted(suffixes, key=len):
        exact_match = ((reachable[suffix], len(suffix)),) if suffix in reachable else ()
        suffix_index[suffix] = exact_match + suffix_index.get(suffix[1:], ())
    return suffix_index


class _EncodingCache:
    """Per-task cache from byte strings to token ids, stored in Arrow to save memory."""

    def __init__(self) -> None:
        self._known = pa.schema(
            {"key": pa.large_binary(), "ids": _TOKEN_IDS_TYPE}
        ).empty_table()

    def look_up(
        self, keys: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids for each key, calling `encode_fn` on the distinct cache misses."""
        dict_array = keys.cast(pa.large_binary()).dictionary_encode()
        key_indices = pc.index_in(self._known["key"], dict_array.dictionary)
        hits = key_indices.drop_null().to_numpy()
        misses = np.setdiff1d(
            np.arange(len(dict_array.dictionary)), hits, assume_unique=True
        )
        new_keys = dict_array.dictionary.take(misses)
        new_entries = pa.table({"key": new_keys, "ids": encode_fn(new_keys)})
        ids = pa.concat_tables(
            [self._known.filter(key_indices.is_valid()), new_entries]
        )["ids"].combine_chunks()
        if len(self._known) < _MAX_REMEMBERED:
            self._known = pa.concat_tables([self._known, new_entries])
        return ids.take(np.argsort(np.append(hits, misses))[dict_array.indices])


class _Encoder:
    """Splits texts into words, pieces and then tokens, caching word and piece encodings."""

    def __init__(self, table: PrefixTable, pre_tokenizer: PreTokenizer):
        self._table = table
        self._splitter = pre_tokenizer
        self._words = _EncodingCache()
        self._pieces = _EncodingCache()

    def encode(self, columns: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Yield token ids in chunks, since the ids use more memory than the input texts."""
        for column in columns:
            for (texts,) in iter_text_chunks([column], _CHUNK_BYTES):
                yield self._encode_texts(texts)

    def _encode_texts(self, texts: TextBatch) -> pa.Array:
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[texts.bounds] = True
        if self._splitter.pattern == SPLIT_PATTERN:
            is_boundary[_find_word_starts(texts.data)] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(texts.data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        ids = self._words.look_up(words, self._encode_words)
        return _concat_lists(ids, word_offsets.searchsorted(texts.bounds))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_pieces = [
            self._splitter(word.decode(errors="replace")) for word in _to_numpy(words)
        ]
        pieces = pa.array(word_pieces, pa.list_(pa.string()))
        return _concat_lists(
            self._pieces.look_up(pieces.flatten(), self._encode_pieces), pieces.offsets
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces in sorted order, so each reuses the prefix it shares with the last."""
        order = pc.sort_indices(pieces)
        table = self._table
        ids = []
        offsets = [0]
        for piece in _to_numpy(pieces.take(order)):
            table.edit(piece)
            ids.extend(table.tokens())
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())).take(
            np.argsort(order)
        )


def _reencode_batch(
    encoder: _Encoder, decode_table: pa.Array, texts: TextBatch, old_ids: pa.Array
) -> pa.Array:
    token_lengths = pc.binary_length(decode_table).fill_null(0).to_numpy()
    old_texts = TextBatch(_decode(decode_table, old_ids))
    prefix_ids = []
    changed_spans = []
    suffix_ids = []
    old_rows, new_rows = (
        np.split(batch.data, batch.bounds[1:-1]) for batch in (old_texts, texts)
    )
    for old, new, row_ids in zip(old_rows, new_rows, old_ids):
        ids = row_ids.values.to_numpy() if len(old) else np.empty(0, np.int32)
        start, end = _find_changed_span(old, new)
        token_start, token_end = sizes_to_offsets(token_lengths[ids]).searchsorted(
            [start, end + len(old) - len(new)]
        )
        prefix_ids.append(ids[:token_start])
        changed_spans.append(new[start:end].tobytes())
        suffix_ids.append(ids[token_end:])
    changed_ids = pa.concat_arrays(
        encoder.encode([pa.array(changed_spans, pa.binary())])
    )
    updated_ids = [
        np.concatenate(parts)
        for parts in zip(prefix_ids, _to_numpy(changed_ids), suffix_ids)
    ]
    return pa.array(updated_ids, _TOKEN_IDS_TYPE)


def _find_changed_span(old: np.ndarray, new: np.ndarray) -> tuple[int, int]:
    """Return the word-aligned byte range in `new` between the common prefix and common suffix."""
    n = min(len(old), len(new))
    prefix_length = np.append(old[:n] != new[:n], True).argmax()
    suffix_length = np.append(
        old[::-1][: n - prefix_length] != new[::-1][: n - prefix_length], True
    ).argmax()
    word_starts = _find_word_starts(new)
    before = word_starts[word_starts + 1 < prefix_length]
    after = word_starts[word_starts >= len(new) - suffix_length]
    return before.max(initial=0), after.min(initial=len(new))


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return offsets of spaces not followed by whitespace, where `SPLIT_PATTERN` always splits."""
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    return spaces[
        np.isin(data[spaces + 1], _SPACE_LEAD_BYTES, invert=True, kind="table")
    ]


def _concat_lists(lists: pa.Array, offsets: pa.Array | np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _to_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _build_decode_table(ranks: Ranks) -> pa.Array:
    """Return the tokens indexed by id, with a trailing null sentinel for unknown ids."""
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 2)],
        pa.binary(),
    )


def _decode(decode_table: pa.Array, ids: pa.Array, n_rows: int = 256) -> pa.Array:
    unknown_id = len(decode_table) - 1
    decoded = [pa.array([], pa.binary())]
    for start in range(0, len(ids), n_rows):
        batch = ids[start : start + n_rows]
        flat_ids = batch.flatten().fill_null(unknown_id).to_numpy()
        tokens = decode_table.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = sizes_to_offsets(
            batch.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        decoded.append(pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b""))
    return pa.concat_arrays(decoded)
