"""Extract raw JSON from FeatureCollections without parsing or reserializing their values.

Quotes, braces and colons are enough to locate object and member boundaries. They are found in a
vectorized scan over a batch of documents, and members are returned as Arrow slices, so no Python
object is allocated per feature or coordinate. Results for a document that is not valid JSON are
undefined, but the other documents in the batch are unaffected.
"""

import json
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FEATURE_MEMBERS = ("id", "geometry", "properties")

_LINE_BREAK = re.compile(rb"[\r\n]\s*")
_WHITESPACE = " \t\r\n"
_QUOTE, _OPEN, _CLOSE, _COLON = _MARKS = b'"{}:'
_BACKSLASH = ord("\\")


def find_delimiters(data: bytes, delimiters: bytes) -> np.ndarray:
    """Return the byte offsets of all ``delimiters`` in ``data``, excluding escaped quotes."""
    match_table = bytes(code in delimiters or code == _BACKSLASH for code in range(256))
    offsets = np.flatnonzero(np.frombuffer(data.translate(match_table), bool))
    if _BACKSLASH not in data:
        return offsets
    codes = np.frombuffer(data, np.uint8)
    is_delimiter = codes[offsets] != _BACKSLASH
    backslashes = offsets[~is_delimiter]
    run_starts = np.maximum.accumulate(
        backslashes * (np.diff(backslashes, prepend=-2) > 1)
    )
    escaped = backslashes[(backslashes - run_starts) % 2 == 0] + 1
    is_delimiter[
        np.searchsorted(offsets, escaped[codes.take(escaped, mode="clip") == _QUOTE])
    ] = False
    return offsets[is_delimiter]


class _NestingLevel:
    """An index of the JSON objects at one nesting depth and their members."""

    def __init__(
        self, data: bytes, codes: np.ndarray, offsets: np.ndarray, starts: np.ndarray
    ):
        self._data = data
        self.opens = offsets[codes == _OPEN]
        self.closes = offsets[codes == _CLOSE] + 1
        colons = np.flatnonzero(codes == _COLON)
        self.owner = np.cumsum(codes == _OPEN)[colons] - 1
        self.start = starts[colons]
        self.colon = offsets[colons]
        self.end = starts[colons + 1]
        keys = _extract_text_ranges(data, self.start, self.colon).dictionary_encode()
        self.names = [_decode_name(key) for key in keys.dictionary.to_pylist()]
        self.name_no = keys.indices.to_numpy()

    def is_named(self, *names: str) -> np.ndarray:
        return np.array([name in names for name in self.names], bool)[self.name_no]

    def member(self, name: str) -> np.ndarray:
        """Return the index of each object's last member called ``name``, or -1 if absent."""
        indices = np.full(len(self.opens), -1)
        matches = np.flatnonzero(self.is_named(name))
        np.maximum.at(indices, self.owner[matches], matches)
        return indices

    def values(self, indices: np.ndarray) -> pa.Array:
        """Return the raw JSON values of the members at ascending ``indices``, with null for -1."""
        present = indices[indices >= 0]
        texts = _extract_text_ranges(
            self._data, self.colon[present] + 1, self.end[present], ","
        )
        return texts.take(pa.array(np.cumsum(indices >= 0) - 1, mask=indices < 0))

    def others(self, *names: str) -> pa.Array:
        """Return the raw JSON of each object's members except ``names``, or null if none remain."""
        is_other = ~self.is_named(*names)
        texts = _extract_text_ranges(
            self._data, self.start[is_other], self.end[is_other], ","
        )
        grouped = _build_list_array(texts, self.owner[is_other], len(self.opens))
        joined = pc.binary_join(grouped, ", ")
        return pc.if_else(pc.equal(joined, ""), None, joined)


class Collections:
    """A structural index over a batch of UTF-8 encoded FeatureCollections."""

    def __init__(self, docs: Sequence[bytes]):
        docs = [_LINE_BREAK.sub(b"", doc) if b"\n" in doc else doc for doc in docs]
        *delimiter_arrays, depths, is_object = self._scan(docs)
        if not is_object.all():
            docs = [
                doc if is_valid else b"{}" for doc, is_valid in zip(docs, is_object)
            ]
            *delimiter_arrays, depths, _ = self._scan(docs)
        self._marks = delimiter_arrays
        self._depths = depths
        self._top, self._inner = top, inner = self._level(1), self._level(2)
        self._list = top.member("features")
        parent_member = np.searchsorted(top.colon, inner.opens) - 1
        doc_indices = np.searchsorted(top.opens, inner.opens) - 1
        self._features = np.flatnonzero(
            (parent_member == self._list[doc_indices]) & (parent_member >= 0)
        )
        self.owner = doc_indices[self._features]
        self.n_features = np.bincount(self.owner, minlength=len(docs))

    def features(self) -> dict[str, pa.Array]:
        """Return each feature's ``FEATURE_MEMBERS`` as raw JSON, with the rest in ``others``.

        Only line breaks and indentation are dropped. ``owner`` maps each feature to its collection.
        """
        inner = self._inner
        columns = {
            name: inner.values(inner.member(name)[self._features])
            for name in FEATURE_MEMBERS
        }
        return columns | {"others": inner.others(*FEATURE_MEMBERS).take(self._features)}

    def describe(self) -> dict[str, pa.Array | np.ndarray]:
        """Return summary metadata for each collection.

        ``n_drawn`` counts the features with a geometry, ``envelope`` is the raw JSON of all members
        except ``features``, and ``last_member`` is the name of the last top-level member.
        """
        top, n_docs = self._top, len(self.n_features)
        geometries = self._inner.values(self._inner.member("geometry")[self._features])
        has_geometry = (
            pc.not_equal(geometries, "null")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        n_members = np.bincount(top.owner, minlength=n_docs)
        last_indices = pa.array(np.cumsum(n_members) - 1, mask=n_members == 0)
        return {
            "lists_objects": self._lists_objects(),
            "n_features": self.n_features,
            "n_drawn": np.bincount(self.owner[has_geometry], minlength=n_docs),
            "property_names": self._property_names(),
            "envelope": top.others("features"),
            "last_member": pa.array(top.names, pa.string())
            .take(top.name_no)
            .take(last_indices),
        }

    def _level(self, depth: int) -> _NestingLevel:
        indices = np.flatnonzero(self._depths == depth)
        return _NestingLevel(self._data, *(array[indices] for array in self._marks))

    def _scan(self, docs: Sequence[bytes]) -> tuple[np.ndarray, ...]:
        """Locate braces and colons outside strings, and flag documents with one root object."""
        self._data = b"\n".join([*docs, b""])
        offsets = find_delimiters(self._data, _MARKS)
        codes = np.frombuffer(self._data, np.uint8)[offsets]
        doc_starts = np.cumsum([0, *(len(doc) + 1 for doc in docs)])

        def cumsum_per_doc(deltas: np.ndarray) -> np.ndarray:
            bounds = np.searchsorted(offsets, doc_starts)
            totals = np.cumsum(np.append(0, deltas))
            return totals[1:] - np.repeat(totals[bounds[:-1]], np.diff(bounds))

        is_quote = codes == _QUOTE
        in_string = (cumsum_per_doc(is_quote) & 1).astype(bool)
        string_starts = np.maximum.accumulate(offsets * (is_quote & in_string))
        unquoted = np.flatnonzero(~(is_quote | in_string))
        codes, offsets = codes[unquoted], offsets[unquoted]
        prev_ends = np.append(0, offsets[:-1] + 1)[: len(offsets)]
        starts = np.where(
            codes == _COLON, np.maximum(string_starts[unquoted], prev_ends), offsets
        )
        deltas = (codes == _OPEN).astype(np.int64) - (codes == _CLOSE)
        depths = cumsum_per_doc(deltas) + (codes == _CLOSE)

        doc_indices = np.searchsorted(doc_starts, offsets, "right") - 1
        balance, n_roots, n_outside_root = (
            np.bincount(doc_indices, weights, len(docs))
            for weights in (deltas, (deltas == 1) & (depths == 1), depths < 1)
        )
        return (
            codes,
            offsets,
            starts,
            depths,
            (balance == 0) & (n_roots == 1) & (n_outside_root == 0),
        )

    def _lists_objects(self) -> np.ndarray:
        """Return whether each ``features`` member is absent, null, or an array of only objects."""
        top, has_features = self._top, self.n_features > 0
        list_members = self._list[self._list >= 0]
        starts = np.sort(
            np.append(top.colon[list_members] + 1, self._inner.closes[self._features])
        )
        ends = np.sort(
            np.append(top.end[list_members], self._inner.opens[self._features])
        )
        doc_indices = np.searchsorted(top.opens, starts, "right") - 1
        gaps = _build_list_array(
            _extract_text_ranges(self._data, starts, ends),
            doc_indices,
            len(has_features),
        )
        pattern = r"^(|null|\[\s*\]|\[x(,x)*\])\s*,?$"
        is_valid = pc.match_substring_regex(pc.binary_join(gaps, "x"), pattern)
        return is_valid.to_numpy(zero_copy_only=False)

    def _property_names(self) -> pa.Array:
        inner = self._inner
        property_level = self._level(3)
        members = inner.member("properties")[self._features]
        is_object = pc.starts_with(inner.values(members), "{").fill_null(False)
        is_object = is_object.to_numpy(zero_copy_only=False)
        doc_by_object = np.full(len(property_level.opens) + 1, -1)
        object_indices = np.searchsorted(
            property_level.opens, inner.colon[members[is_object]]
        )
        doc_by_object[object_indices] = self.owner[is_object]
        packed_keys = np.unique(
            doc_by_object[property_level.owner] << 32 | property_level.name_no
        )
        packed_keys = packed_keys[packed_keys >= 0]
        names = pa.array(property_level.names, pa.string()).take(
            packed_keys & 0xFFFFFFFF
        )
        return _build_list_array(names, packed_keys >> 32, len(self.n_features))


def _extract_text_ranges(
    data: bytes, starts: np.ndarray, ends: np.ndarray, trim_chars: str = ""
) -> pa.Array:
    """Return ascending ranges of ``data`` as strings, trimmed of whitespace and ``trim_chars``."""
    offsets = np.maximum.accumulate(np.append(0, np.column_stack([starts, ends])))
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    with_gaps = pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
    return pc.ascii_trim(
        with_gaps.take(np.arange(1, len(with_gaps), 2)), _WHITESPACE + trim_chars
    )


def _build_list_array(
    values: pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.Array:
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _decode_name(key: str) -> str | None:
    try:
        return json.decoder.scanstring(key, 1)[0].encode(errors="replace").decode()
    except ValueError:
        return None
