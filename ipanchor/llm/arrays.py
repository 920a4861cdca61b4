"""NumPy steps that several operators take on a batch of texts inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# The multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], dtype=np.uint64)
# What is known so far of the characters beyond ASCII. Unicode bounds its size.
_SEPARATOR_CACHE: dict[bytes, bool] = {}


class Bytes:
    """Texts laid end to end as ``data``. Text ``i`` is the units from ``bounds[i]`` to the next."""

    def __init__(self, texts: pa.Array):
        flat = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = flat.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            flat.offset : flat.offset + len(flat) + 1
        ]
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = self.bounds = offsets - offsets[0]

    def values(self) -> np.ndarray:
        """A number for each unit, the same for equal units."""
        return self.data

    def byte_range(
        self, first: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``data`` some non-empty ranges of units lie."""
        return first, stop

    def text_of(self, units: np.ndarray) -> np.ndarray:
        """The index of the text that holds each of ``units``."""
        return np.searchsorted(self.bounds, units, side="right") - 1


class Words(Bytes):
    """The same texts with words as their units: the runs between ASCII white space."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        inside = self._in_word(self.data)
        after = np.append(inside, False)
        before = np.append(False, inside)
        joined = after & before
        joined[self.offsets] = False
        self.starts = np.flatnonzero(after & ~joined)
        self.ends = np.flatnonzero(before & ~joined)
        self.bounds = np.searchsorted(self.starts, self.offsets)

    @staticmethod
    def _in_word(data: np.ndarray) -> np.ndarray:
        return (data != SPACE) & ~between(data, "\t", "\r")

    def values(self) -> np.ndarray:
        eights = uint64_windows(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(eights[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long = np.flatnonzero(lengths > 8)
        parts = (lengths[long] - 1) // 8
        word = np.repeat(long, parts)
        skipped = 8 * concat_ranges(np.ones_like(long), parts)
        rest = eights[self.starts[word] + skipped]
        rest &= _LOW_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
        np.add.at(hashes, word, mix64(mix64(rest) + skipped.view(np.uint64)))
        return mix64(hashes + lengths.view(np.uint64))

    def byte_range(
        self, first: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[first], self.ends[stop - 1]


class Terms(Words):
    """Lower-case runs of letters, marks and digits. Byte positions refer to the folded texts."""

    def __init__(self, texts: pa.Array):
        super().__init__(pc.utf8_lower(_replace_non_ascii_separators(Bytes(texts))))

    @staticmethod
    def _in_word(data: np.ndarray) -> np.ndarray:
        return between(data, "a", "z") | between(data, "0", "9") | (data > 127)

    def spaced(self) -> pa.Array:
        """Each text as its terms with one space before, between and after them."""
        padded = np.insert(self.data, np.repeat(self.offsets, 2)[1:-1], SPACE)
        firsts = self.offsets[:-1] + 2 * np.arange(len(self.offsets) - 1)
        inside = self._in_word(padded)
        kept = inside | np.roll(inside, 1)
        kept[firsts] = True
        data = np.maximum(padded * inside, SPACE)[kept]
        ends = lengths_to_offsets(self.ends - self.starts + 1)[self.bounds] + np.arange(
            len(self.bounds)
        )
        return binary_array(data, ends)


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Which bytes lie in a range of ASCII characters."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that every bit depends on all the others."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_A)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_B)
    return values ^ (values >> 31)


def ngram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit polynomial hash of every ``length`` consecutive values, built by doubling."""
    if len(values) < length:
        return np.empty(0, np.uint64)
    singles = (values + np.uint64(1)) * np.uint64(_MIX_A)
    hashes, covered = singles, 1
    for bit in f"{length:b}"[1:]:
        hashes = (
            hashes[:-covered] * np.uint64(pow(_GOLDEN, covered, 2**64))
            + hashes[covered:]
        )
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_GOLDEN) + singles[covered:]
            covered += 1
    return hashes


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Each row scaled to length one. A row of zeros stays as it is."""
    lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(lengths > 0, lengths, 1)[:, None]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of rows that agree in all ``keys``."""
    edge = np.ones(len(keys[0]) + 1, bool)
    edge[1:-1] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        edge[1:-1] |= key[1:] != key[:-1]
    edges = np.flatnonzero(edge)
    return edges[:-1], edges[1:] - edges[:-1]


def merge_spans(
    text: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join the spans of a text that overlap or touch. Positions run on from text to text."""
    order = np.argsort(start, kind="stable")
    text = text[order]
    start = start[order]
    reach = np.maximum.accumulate(end[order])
    first, count = find_runs(text, np.cumsum(start > np.roll(reach, 1)))
    return text[first], start[first], reach[first + count - 1]


def span_lists(
    units: Bytes, text: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Array:
    """Sorted spans as one list for each text, counted from the start of that text."""
    base = units.bounds[text]
    spans = pa.StructArray.from_arrays([start - base, end - base], ["start", "end"])
    return pa.ListArray.from_arrays(
        np.searchsorted(text, np.arange(len(units.bounds))), spans
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_batch_slices(
    texts: pa.Array, max_bytes: int, max_rows: int
) -> Iterator[slice]:
    """Cut a batch into slices that fit both limits. A longer text is a slice of its own."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        fitting = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = max(start + 1, min(fitting, start + max_rows))
        yield slice(start, stop)
        start = stop


def _replace_non_ascii_separators(texts: Bytes) -> pa.Array:
    """The texts with spaces over each character beyond ASCII that is no letter, mark or digit.

    Unicode classes are slow to compile and to match, so each character is judged only once.
    """
    data = texts.data.copy()
    wide = np.flatnonzero(texts.data > 127)
    bounds = np.append(np.flatnonzero(data[wide] >= 0xC0), len(wide))
    characters = binary_array(data[wide], bounds).dictionary_encode()
    distinct = characters.dictionary.to_numpy(False).tolist()
    if new := [each for each in distinct if each not in _SEPARATOR_CACHE]:
        verdicts = pc.match_substring_regex(pa.array(new, pa.string()), r"[^\pL\pM\pN]")
        _SEPARATOR_CACHE.update(zip(new, verdicts.to_pylist()))
    separates = np.fromiter(map(_SEPARATOR_CACHE.get, distinct), bool)[
        characters.indices.to_numpy()
    ]
    data[wide[np.repeat(separates, np.diff(bounds))]] = SPACE
    buffers = [None, pa.py_buffer(texts.offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(texts.offsets) - 1, buffers)
