r"""Vectorised pre-tokenization of a batch of texts for byte-level BPE.

The splits match the standard pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chronatlas.llm import arrays

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_ASCII_CHAR_CLASSES = bytes(
    _LETTER * byte.isalpha() + _NUMBER * byte.isdigit() + _SPACE * byte.isspace()
    for byte in (bytes([value]) for value in range(256))
)


def pretokenize(
    texts: pa.Array, special_tokens: Sequence[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Return all pieces in order and their per-text bounds. Each special token is one piece."""
    data, text_bounds = arrays.from_binary_array(texts, np.uint8)
    special_spans = _find_special_token_spans(
        data.tobytes(), text_bounds, special_tokens
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_bounds] = is_boundary[special_spans] = True

    char_classes = _classify_bytes(data)
    is_space = char_classes == _SPACE
    split_mask = is_boundary.copy()
    split_mask[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        data[:-1] != ord(" ")
    )
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    is_ascii = data[:-1] < 0x80
    split_mask[:-2] |= is_last_space & is_ascii
    multibyte_spaces = np.flatnonzero(is_last_space & ~is_ascii) - 1
    split_mask[multibyte_spaces - (data[multibyte_spaces] < 0xC0)] = True
    _split_contractions(data, split_mask, is_boundary)
    split_mask[
        arrays.ranges(special_spans[:, 0] + 1, np.diff(special_spans).ravel() - 1)
    ] = False

    piece_bounds = np.flatnonzero(split_mask)
    return arrays.to_binary_array(data, piece_bounds), np.searchsorted(
        piece_bounds, text_bounds
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the UTF-8 character it belongs to."""
    char_classes = np.frombuffer(
        bytearray(data).translate(_ASCII_CHAR_CLASSES), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    bounds = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
    characters = arrays.to_binary_array(data[non_ascii], bounds).cast(pa.string())
    predicates = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    masks = [
        predicate(characters).to_numpy(zero_copy_only=False) for predicate in predicates
    ]
    char_classes[non_ascii] = np.repeat(
        np.select(masks, [_LETTER, _NUMBER, _SPACE], _OTHER), np.diff(bounds)
    )
    return char_classes


def _find_special_token_spans(
    joined: bytes, bounds: np.ndarray, special_tokens: Sequence[bytes]
) -> np.ndarray:
    spans = []
    if present := sorted(
        (token for token in special_tokens if token in joined), key=len, reverse=True
    ):
        pattern = re.compile(b"|".join(map(re.escape, present)))
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            spans += [match.span() for match in pattern.finditer(joined, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2)


def _split_contractions(
    data: np.ndarray, split_mask: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & split_mask[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        split_mask[matches + 1], split_mask[matches + 1 + len(suffix)] = False, True
