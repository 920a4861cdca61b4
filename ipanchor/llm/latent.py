"""A latent semantic space for short passages, from a randomised SVD (Halko et al., 2011)."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ipanchor.llm import arrays
from ipanchor.llm.arrays import Terms, normalize_rows
from ipanchor.llm.frames import (
    map_texts,
    broadcast_model,
    materialize_and_clean_shuffle,
    total,
    sum_over_partitions,
)

_OVERSAMPLING = 8
# A basis is cast to double precision one slice at a time.
_NUM_SLICES = 32
# Gather this many vectors at a time so that they stay in the CPU cache.
_GATHER_SIZE = 1024
# Each batch updates nearly the whole accumulator, so it needs about one passage per row of it.
_BATCH_PASSAGES = 30_000
# A term that occurs in at least one in this many blocks carries little information.
_COMMON_TERM_THRESHOLD = 50
_NO_TASK = -1


@dataclass(frozen=True)
class LatentSettings:
    """Settings for fitting a latent space.

    A text is split into *blocks* of words, and each pair of adjacent blocks is a *passage*.
    Both the term weights and the SVD are computed on the full corpus.
    """

    block_words: int = 10
    term_bits: int = 15
    rank: int = 128
    power_steps: int = 1

    @property
    def no_term(self) -> int:
        """The padding id for blocks. All real terms hash to smaller ids."""
        return 2**self.term_bits


@dataclass(frozen=True)
class LatentSpace:
    """An embedding for each hashed term, with a norm equal to the term's IDF weight."""

    settings: LatentSettings
    vectors: np.ndarray

    def passages(
        self, terms: Terms, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's first word index and unit vector. A short text is one passage."""
        starts, stops, blocks = _split_into_blocks(self.settings, terms, hashes)
        block_sums = self._add_up(blocks)
        has_next_block = starts + self.settings.block_words < stops
        first_blocks = np.flatnonzero(has_next_block | ~np.roll(has_next_block, 1))
        vectors = block_sums.take(first_blocks + 1, axis=0, mode="clip")
        vectors[~has_next_block[first_blocks]] = 0
        vectors += block_sums.take(first_blocks, axis=0)
        vectors *= _inverse_row_norms(vectors)
        return starts[first_blocks], vectors

    def embed(
        self, hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return unit vectors for the passages at ``starts``, each truncated at its stop."""
        width = 2 * self.settings.block_words
        return normalize_rows(
            self._add_up(_term_rows(self.settings, hashes, starts, stops, width))
        )

    def _add_up(self, rows: np.ndarray) -> np.ndarray:
        sums = self.vectors.take(rows[:, 0], axis=0)
        buffer = np.empty_like(sums)
        for column in rows.T[1:]:
            sums += self.vectors.take(column, axis=0, out=buffer, mode="clip")
        return sums


def fit_latent_space(
    docs: DataFrame, settings: LatentSettings = LatentSettings()
) -> LatentSpace:
    """Fit term vectors on the ``text`` of ``docs``; co-occurring terms get similar directions.

    A term's direction is its row of the right singular vectors of the TF-IDF passage matrix.
    Unscaled, the rows of rare terms would be negligible, though those identify a passage best.
    The rows are therefore rescaled, and whitened so that broad features such as the language do
    not make all passages similar. An out-of-vocabulary term gets a random direction.
    """
    passages_df, (*block_freqs, num_blocks) = _extract_passages_and_counts(
        docs, settings
    )
    idf = np.append(
        np.log1p(
            (num_blocks + 1) / _COMMON_TERM_THRESHOLD / (np.array(block_freqs) + 1)
        ),
        0,
    ).astype("f4")

    directions = _compute_term_directions(passages_df, idf, settings)
    covariance = _distributed_product(
        passages_df, idf, directions, _add_covariance, settings.rank
    )
    variances, axes = np.linalg.eigh(covariance)
    whitening = axes / np.sqrt(variances.clip(0) + 0.05 * variances.mean() + 1)
    directions = normalize_rows(directions @ whitening)
    directions *= idf[:, None]
    return LatentSpace(settings, directions)


def randomised_svd(
    passages_df: DataFrame,
    idf: np.ndarray,
    random_basis: np.ndarray,
    rank: int,
    power_steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top right singular vectors and values of the TF-IDF matrix A of ``passages_df``.

    A stays on the executors. Each pass multiplies a thin basis by A and then by its transpose
    there. Only the sum is collected, and it has the size of the basis regardless of the number of
    passages. All ``terms`` values must have the same length, as arrays or packed into bytes.
    """
    sketch = _distributed_product(
        passages_df, idf, random_basis, _add_gram_product, len(idf)
    )
    for _ in range(power_steps):
        sketch, _ = _left_svd(sketch)
        sketch = _distributed_product(
            passages_df, idf, sketch, _add_gram_product, len(idf)
        )
    vectors, values = _left_svd(sketch)
    return vectors[:, :rank], np.sqrt(values[:rank])


def _compute_term_directions(
    passages_df: DataFrame, idf: np.ndarray, settings: LatentSettings
) -> np.ndarray:
    shape = len(idf), settings.rank + _OVERSAMPLING
    random_basis = np.random.default_rng(0).standard_normal(shape, np.float32)
    singular_vectors, _ = randomised_svd(
        passages_df, idf, random_basis, settings.rank, settings.power_steps
    )
    is_unseen = ~singular_vectors.any(axis=1)
    singular_vectors[is_unseen] = random_basis[is_unseen, : settings.rank]
    return normalize_rows(singular_vectors)


def _left_svd(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a tall matrix's left singular vectors and values, with zeros beyond its rank."""
    chunks = (chunk.astype(np.float64) for chunk in np.array_split(matrix, _NUM_SLICES))
    eigenvalues, right_vectors = np.linalg.eigh(
        sum(chunk.T @ chunk for chunk in chunks)
    )
    values = np.sqrt(eigenvalues.clip(0))[::-1]
    right_vectors = right_vectors[:, ::-1]
    scale = np.divide(
        1, values, out=np.zeros_like(values), where=values > 1e-5 * values[0]
    )
    return matrix @ (right_vectors * scale).astype(np.float32), values


def _distributed_product(
    passages_df: DataFrame,
    idf: np.ndarray,
    basis: np.ndarray,
    accumulate: Callable,
    num_rows: int,
) -> np.ndarray:
    """Return the sum built by calling ``accumulate(sums, terms, idf, projected)`` on every batch.

    ``projected`` is A @ basis, computed before the rows of A are scaled to unit length.
    """
    broadcast = broadcast_model(passages_df.sparkSession, (idf, basis))
    shape = (num_rows, basis.shape[1])

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        weights, vectors = broadcast.value
        partial_sums = np.zeros(shape, np.float32)
        vectors = vectors * weights[:, None]
        for terms in _rebatch_passages(batches, len(weights) - 1):
            accumulate(
                partial_sums, terms, weights, _sum_selected_vectors(vectors, terms)
            )
        return partial_sums.ravel()

    product = sum_over_partitions(
        passages_df, multiply_partition, num_rows * basis.shape[1], np.float32
    )
    broadcast.destroy()
    return product.reshape(shape)


def _rebatch_passages(
    batches: Iterable[pa.RecordBatch], padding_id: int
) -> Iterator[np.ndarray]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(
            _deserialize_passages(batch["terms"], padding_id).reshape(len(batch), -1)
        )
        if sum(map(len, buffer)) >= _BATCH_PASSAGES:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _deserialize_passages(passages: pa.Array, padding_id: int) -> np.ndarray:
    if isinstance(passages, (pa.ListArray, pa.LargeListArray)):
        return passages.flatten().to_numpy()
    return arrays.Bytes(passages).data.view(np.min_scalar_type(padding_id))


def _sum_selected_vectors(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the vectors selected by each row of ``indices``."""
    sums = np.empty((len(indices), vectors.shape[1]), np.float32)
    ones = np.ones(indices.shape[1], np.float32)
    step = max(1, _GATHER_SIZE // indices.shape[1])
    for start in range(0, len(indices), step):
        gathered = vectors.take(indices[start : start + step].T, axis=0)
        np.matmul(
            ones,
            gathered.reshape(len(ones), -1),
            out=sums[start : start + step].ravel(),
        )
    return sums


def _add_gram_product(
    sums: np.ndarray, terms: np.ndarray, idf: np.ndarray, projected: np.ndarray
) -> None:
    """Add this batch's A.T @ A @ basis to ``sums``, processing equally frequent terms together."""
    projected *= _inverse_row_norms(idf.take(terms)) ** 2
    bits = len(terms).bit_length()
    dtype = np.min_scalar_type(len(idf) << bits)
    packed_keys = (
        terms.astype(dtype) << bits | np.arange(len(terms), dtype=dtype)[:, None]
    ).ravel()
    packed_keys.sort()
    bounds = packed_keys.searchsorted(np.arange(len(idf) + 1, dtype=dtype) << bits)
    passage_ids = packed_keys & 2**bits - 1
    counts = np.diff(bounds)
    active_terms = np.flatnonzero((counts > 0) & (idf != 0))
    active_terms = active_terms[np.argsort(counts[active_terms], kind="stable")]
    for run_start, run_length in zip(*arrays.find_runs(counts[active_terms])):
        term_ids = active_terms[run_start : run_start + run_length]
        updates = _sum_selected_vectors(
            projected,
            passage_ids.take(bounds[term_ids, None] + np.arange(counts[term_ids[0]])),
        )
        updates *= idf[term_ids, None]
        sums[term_ids] += updates


def _add_covariance(
    sums: np.ndarray, _terms: np.ndarray, _idf: np.ndarray, projected: np.ndarray
) -> None:
    projected *= _inverse_row_norms(projected)
    sums += projected.T @ projected


def _inverse_row_norms(rows: np.ndarray) -> np.ndarray:
    """Return the inverse L2 norm of each row as a column vector, using 1 for all-zero rows."""
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    return 1 / np.where(norms > 0, norms, 1)[:, None]


def _extract_passages_and_counts(
    docs: DataFrame, settings: LatentSettings
) -> tuple[DataFrame, np.ndarray]:
    """Materialize the distinct passages' ``terms`` and count the blocks per term, in one pass.

    These passages do not overlap. The last count is the total number of blocks.
    """
    passage_settings = replace(settings, block_words=2 * settings.block_words)
    size = settings.no_term + 1

    def encode_partition(text_batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for terms in map(Terms, text_batches):
            hashes = terms.values()
            blocks, passages = (
                _split_into_blocks(config, terms, hashes)[-1]
                for config in (settings, passage_settings)
            )
            counts[:-1] += np.bincount(blocks.ravel(), minlength=size)[:-1]
            counts[-1] += len(blocks)
            yield _serialize_passages(
                passages.astype(np.min_scalar_type(settings.no_term)), _NO_TASK
            )
        yield _serialize_passages(counts[None], TaskContext.get().partitionId())

    def sum_counts(batch: pa.RecordBatch) -> np.ndarray:
        return (
            arrays.Bytes(batch["terms"])
            .data.view(np.int64)
            .reshape(-1, size)
            .sum(axis=0)
        )

    # Counts are tagged with the partition id so that distinct() keeps equal counts from two tasks.
    encoded_df = materialize_and_clean_shuffle(
        map_texts(docs, encode_partition, "terms binary, task int").distinct()
    )
    counts = total(
        encoded_df.filter(f"task != {_NO_TASK}").select("terms"), sum_counts, size
    )
    # Each task returns a partial sum as large as the basis, so use at most one task per core.
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        encoded_df.filter(f"task = {_NO_TASK}").select("terms").coalesce(num_cores),
        counts,
    )


def _serialize_passages(rows: np.ndarray, task: int) -> pa.RecordBatch:
    offsets = np.arange(len(rows) + 1) * rows.shape[1] * rows.itemsize
    terms = arrays.binary_array(rows.ravel(), offsets)
    return pa.record_batch({"terms": terms, "task": np.full(len(rows), task, np.int32)})


def _split_into_blocks(
    settings: LatentSettings, terms: Terms, hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each block's first word index, the end index of its text, and its row of term ids."""
    block_counts = -(-np.diff(terms.bounds) // settings.block_words)
    offsets = (
        arrays.concat_ranges(np.zeros_like(block_counts), block_counts)
        * settings.block_words
    )
    starts = np.repeat(terms.bounds[:-1], block_counts) + offsets
    stops = np.repeat(terms.bounds[1:], block_counts)
    return (
        starts,
        stops,
        _term_rows(settings, hashes, starts, stops, settings.block_words),
    )


def _term_rows(
    settings: LatentSettings,
    hashes: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the distinct term ids in ``width`` words from each start, padded with ``no_term``."""
    positions = starts[:, None] + np.arange(width)
    rows = (hashes.take(positions, mode="clip") >> 64 - settings.term_bits).view(
        np.int64
    )
    rows[positions >= stops[:, None]] = settings.no_term
    rows.sort(axis=1)
    rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = settings.no_term
    return rows
