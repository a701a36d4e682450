"""Byte-level BPE encoding and decoding for a given vocabulary, using contiguous rank arrays.

Each word is a row of tokens with a merge rank for every adjacent pair. Each step scans for the
lowest-ranked pair, merges it and updates the neighbouring ranks, until no merge applies. Words with
the same number of tokens are stacked into one matrix so that each step is vectorized.
"""

import heapq
import json
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from chronatlas.llm import arrays
from chronatlas.llm.documents import map_texts, unique_column_name
from chronatlas.llm.pretokenizer import pretokenize

SHORT_WORD_BYTES = 48
_NO_MERGE = np.iinfo(np.int32).max
_SLICE_BYTES = 1 << 20


class Vocabulary(NamedTuple):
    """Tokenizer lookup tables. ``pairs`` holds each merge's packed id pair, sorted ascending."""

    spellings: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_by_rank: np.ndarray
    specials: dict[bytes, int]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each (``left``, ``right``) token pair."""
        pairs = (left.astype(np.int64) << 32 | right).ravel()
        distinct, codes = arrays.factorize(pairs)
        return self.pair_ranks[arrays.find_sorted(self.pairs, distinct)][codes].reshape(
            left.shape
        )


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Read a byte-level BPE tokenizer from the JSON format of the ``tokenizers`` library."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "end_of_word_suffix", "ignore_merges")),
        *(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file maps printable bytes to themselves and all other bytes to code points from 256 up.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    byte_decoder = dict(zip([*printable, *range(256, 512)], printable + non_printable))
    token_to_id = model["vocab"]
    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_bytes = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in token_to_id.items()
    }
    id_to_bytes |= {token_id: token for token, token_id in special_tokens.items()}
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    pairs = np.array(
        [token_to_id[left] << 32 | token_to_id[right] for left, right in merges],
        np.int64,
    )
    return Vocabulary(
        pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        ),
        np.array(
            [
                token_to_id[chr(code)]
                for code in sorted(byte_decoder, key=byte_decoder.get)
            ],
            np.int32,
        ),
        np.sort(pairs),
        np.append(np.argsort(pairs), _NO_MERGE).astype(np.int32),
        np.array([token_to_id[left + right] for left, right in merges], np.int32),
        special_tokens,
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row, returning its ``keep`` columns and ``tokens`` (little-endian uint32 ids).

    ``text`` is never truncated. Null or empty text yields no tokens, and invalid UTF-8 is encoded
    as replacement characters. Special tokens in the text map to their ids; none are inserted.
    Duplicate rows are preserved, a ``keep`` column named ``tokens`` is replaced, and there is no
    shuffle. With ``round_trip``, the same task also decodes the tokens into a ``decoded`` column.
    """
    get_vocabulary = _broadcast_vocabulary(docs, vocabulary)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        tokens = encode_texts(texts, get_vocabulary())
        return (
            [tokens, decode_tokens(tokens, get_vocabulary())]
            if round_trip
            else [tokens]
        )

    text_column = unique_column_name(docs, "text")
    sanitized_docs = docs.withColumn(text_column, make_valid_utf8("text"))
    schema = "tokens binary, decoded string" if round_trip else "tokens binary"
    return map_texts(
        sanitized_docs, encode_batch, schema, keep, [text_column], _SLICE_BYTES
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``tokens``, returning its ``keep`` columns and ``text``.

    Special tokens are included. Null or empty tokens decode to an empty string, unknown ids are
    skipped, and a truncated UTF-8 sequence becomes the replacement character.
    """
    get_vocabulary = _broadcast_vocabulary(df, vocabulary)
    return map_texts(
        df,
        lambda tokens: [decode_tokens(tokens, get_vocabulary())],
        "text string",
        keep,
        ["tokens"],
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode a batch of texts, running BPE once per distinct word."""
    words, bounds = pretokenize(texts, list(vocabulary.specials))
    dict_encoded = words.dictionary_encode()
    word_tokens = _encode_words(dict_encoded.dictionary, vocabulary).take(
        dict_encoded.indices
    )
    tokens, token_bounds = arrays.from_binary_array(word_tokens, "<u4")
    return arrays.to_binary_array(tokens, token_bounds[bounds])


def decode_tokens(tokens: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode a batch of token sequences into strings."""
    ids, bounds = arrays.from_binary_array(tokens, "<u4")
    token_bytes = vocabulary.spellings.take(
        pa.array(ids, mask=ids >= len(vocabulary.spellings))
    )
    data, byte_bounds = arrays.from_binary_array(token_bytes, np.uint8)
    texts = arrays.to_binary_array(data, byte_bounds[bounds]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _broadcast_vocabulary(
    df: DataFrame, vocabulary: Vocabulary
) -> Callable[[], Vocabulary]:
    broadcast = df.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    return lambda: Vocabulary(*broadcast.value)


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each word, overwriting its byte ids in place since tokens never outnumber bytes."""
    data, bounds = arrays.from_binary_array(words, np.uint8)
    ids = vocabulary.byte_ids[data]
    starts = bounds[:-1]
    counts = np.diff(bounds)
    for token, token_id in vocabulary.specials.items():
        if (word_idx := pc.index(words, token).as_py()) >= 0:
            ids[starts[word_idx]], counts[word_idx] = token_id, 1
    is_long = counts > SHORT_WORD_BYTES
    _merge_short_words(ids, starts, counts, vocabulary)
    for word_idx in np.flatnonzero(is_long):
        merged = _merge_long_word(
            ids[starts[word_idx] : bounds[word_idx + 1]], vocabulary
        )
        ids[starts[word_idx] : starts[word_idx] + len(merged)], counts[word_idx] = (
            merged,
            len(merged),
        )
    return arrays.to_binary_array(
        ids[arrays.ranges(starts, counts)], arrays.lengths_to_bounds(counts)
    )


def _merge_short_words(
    ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary
) -> None:
    """Merge in place, one pair per word per step, adding words as the matrix narrows to fit."""
    lengths = counts.copy()
    max_width = lengths.max(where=lengths <= SHORT_WORD_BYTES, initial=1)
    words = np.empty(0, np.int64)
    tokens, ranks = np.empty((0, max_width), np.int32), np.empty(
        (0, max_width - 1), np.int32
    )
    for width in range(max_width, 1, -1):
        new_words = np.flatnonzero(lengths == width)
        new_tokens = ids[starts[new_words, None] + np.arange(width)]
        words, tokens = np.concatenate([words, new_words]), np.vstack(
            [tokens, new_tokens]
        )
        ranks = np.vstack(
            [ranks, vocabulary.ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
        )

        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
        done = min_ranks == _NO_MERGE
        ids[starts[words[done], None] + np.arange(width)], counts[words[done]] = (
            tokens[done],
            width,
        )
        words, tokens, ranks, merge_pos, min_ranks = (
            a[~done] for a in (words, tokens, ranks, merge_pos, min_ranks)
        )

        keep_mask = np.arange(width) != merge_pos[:, None]
        tokens = tokens[keep_mask].reshape(len(words), width - 1)
        ranks = ranks[keep_mask[:, :-1]].reshape(len(words), width - 2)
        tokens[np.arange(len(merge_pos)), merge_pos] = vocabulary.merged_by_rank[
            min_ranks
        ]
        for boundary in (merge_pos - 1, merge_pos):
            rows = np.flatnonzero((boundary >= 0) & (boundary < width - 2))
            left = boundary[rows]
            ranks[rows, left] = vocabulary.ranks(
                tokens[rows, left], tokens[rows, left + 1]
            )
    ids[starts[words]], counts[words] = tokens[:, 0], 1


def _merge_long_word(ids: np.ndarray, vocabulary: Vocabulary) -> list[int]:
    """Merge in the same order as ``_merge_short_words``, using a heap to avoid quadratic scans."""
    tokens, pairs = ids.tolist(), vocabulary.pairs
    ranks = [*vocabulary.ranks(ids[:-1], ids[1:]).tolist(), _NO_MERGE]
    prev_pos = list(range(-1, len(tokens)))
    next_pos = list(range(1, len(tokens) + 1))
    heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE)

    def update_rank(pos: int) -> None:
        ranks[pos] = _NO_MERGE
        if next_pos[pos] < len(tokens):
            pair = tokens[pos] << 32 | tokens[next_pos[pos]]
            if (pair_idx := pairs.searchsorted(pair)) < len(pairs) and pairs[
                pair_idx
            ] == pair:
                ranks[pos] = int(vocabulary.pair_ranks[pair_idx])
                heapq.heappush(heap, (ranks[pos], pos))

    while heap:
        rank, pos = heapq.heappop(heap)
        if ranks[pos] == rank:
            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos] = (
                int(vocabulary.merged_by_rank[rank]),
                None,
            )
            ranks[removed_pos], next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                _NO_MERGE,
                next_pos[removed_pos],
                pos,
            )
            update_rank(pos)
            if pos:
                update_rank(prev_pos[pos])
    return [token for token in tokens if token is not None]
