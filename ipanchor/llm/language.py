"""Identify the language of a text with a nearest-centroid classifier (several per language)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ipanchor.llm import arrays
from ipanchor.llm.arrays import Bytes, Terms
from ipanchor.llm.frames import (
    annotate,
    hash_to_unit_interval,
    sanitize_text,
    broadcast_model,
    sum_over_texts,
)

UNDETERMINED = "und"

_K_MEANS_ITERATIONS = 15
# Texts are compared within bands of similar distinct n-gram count, with this many per doubling.
_BANDS_PER_DOUBLING = 2
_MIN_TEXTS_PER_BAND = 5
# Up to this many distinct n-grams, a text is rejected only if it shares none with any language.
_SHORT_TEXT_NGRAMS = 64


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for a language model. Only the centroids are fitted on a sample."""

    gram_bytes: tuple[int, ...] = (2, 4)
    feature_bits: int = 13
    centroids_per_language: int = 4
    sample_per_language: int = 1000
    # Reject a text below this fraction of the baseline cosine for its language and length.
    min_relative_cosine: float = 0.5
    max_languages: int = 500


@dataclass(frozen=True)
class LanguageModel:
    """Unit ``centroids`` in TF-IDF space, their languages, and the baseline cosines (``usual``)."""

    settings: LanguageSettings
    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    # Per language: the length bands and the mean cosine of the training texts in each band.
    usual: dict[str, tuple[list[float], list[float]]]

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's nearest-centroid language, cosine similarity and length band."""
        counts = _count_ngrams(self.settings, texts)
        cosines = np.c_[
            _tfidf_vectors(counts, self.idf) @ self.centroids.T, np.zeros(len(texts))
        ]
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_index = np.where(has_letter, cosines.argmax(axis=1), len(self.languages))
        score = np.clip(cosines[np.arange(len(texts)), best_index].round(5), 0, 1)
        band = _BANDS_PER_DOUBLING * np.log2(1 + np.count_nonzero(counts, axis=1))
        return (
            np.array([*self.languages, UNDETERMINED], object)[best_index],
            score,
            band,
        )

    def decide(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``lang_pred``, ``score`` and ``rejected`` for ``identify_languages``."""
        language, score, band = self.nearest(texts)
        rejected = ~pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        for lang in self.usual.keys() & set(language):
            rejected |= (language == lang) & (score <= self._least_cosine(lang, band))
        return language, score, rejected

    def _least_cosine(self, language: str, band: np.ndarray) -> np.ndarray:
        """Return the rejection threshold for each length band.

        It is a fraction of the baseline cosine, less a noise margin that shrinks for longer texts.
        """
        bands, cosines = self.usual[language]
        ngrams, min_ngrams = (2 ** (b / _BANDS_PER_DOUBLING) for b in (band, bands[0]))
        # Below the shortest training band, the cosine scales with the n-gram count's square root.
        baseline = np.interp(band, bands, cosines) * np.sqrt(
            np.minimum(1, ngrams / min_ngrams)
        )
        margin = np.sqrt(np.minimum(1, _SHORT_TEXT_NGRAMS / ngrams))
        return self.settings.min_relative_cosine * baseline * (1 - margin)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its cosine similarity as ``score``, and a ``rejected`` flag.

    A text is rejected if even the nearest centroid is too far away: it is in an unknown language,
    or is not natural language. Its ``lang_pred`` is still the nearest language, with ties broken
    by name. A null text or one without letters is ``und``, scores 0 and is rejected. A model with
    no trained languages labels all other texts ``und`` too, but does not reject them.
    Each row is classified independently on its full text, so ids and duplicates have no effect.
    """
    broadcast = broadcast_model(docs.sparkSession, model)
    schema = "lang_pred string, score double, rejected boolean"
    return annotate(docs, lambda texts: broadcast.value.decide(texts), schema)


def fit_language_model(
    labelled_df: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    The IDF weights and baseline cosines are computed on all remaining rows.
    """
    train_df = labelled_df.select(
        sanitize_text().alias("text"), F.col("lang").cast("string")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    lang_counts = dict(
        train_df.groupBy("lang").count().take(settings.max_languages + 1)
    )
    if len(lang_counts) > settings.max_languages:
        raise ValueError(f"lang has more than {settings.max_languages} values")
    doc_freqs = sum_over_texts(
        train_df,
        lambda texts: np.count_nonzero(_count_ngrams(settings, texts), axis=0),
        2**settings.feature_bits,
    )
    idf = (1 + np.log((1 + sum(lang_counts.values())) / (1 + doc_freqs))).astype(
        np.float32
    )

    centroid_rows = sorted(
        _fit_centroids(train_df, lang_counts, settings, idf).collect()
    )
    centroids = np.array([row.centroid for row in centroid_rows], np.float32).reshape(
        -1, len(idf)
    )
    model = LanguageModel(
        settings, idf, [row.lang for row in centroid_rows], centroids, usual={}
    )
    return replace(model, usual=_compute_baseline_cosines(train_df, model))


def _fit_centroids(
    train_df: DataFrame,
    lang_counts: dict[str, int],
    settings: LanguageSettings,
    idf: np.ndarray,
) -> DataFrame:
    """Cluster a sample of each language, downsampling before the shuffle and capping after it."""
    sample_size = settings.sample_per_language
    fractions = F.create_map(
        *(
            F.lit(x)
            for lang, n in lang_counts.items()
            for x in (lang, 2 * sample_size / n)
        )
    )
    hashed_df = train_df.withColumn("lot", hash_to_unit_interval("text"))
    downsampled_df = hashed_df.filter(
        F.col("lot") < fractions.cast("map<string, double>")[F.col("lang")]
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    sample_df = (
        downsampled_df.distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= sample_size)
    )

    def cluster_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = np.zeros((sample_size, len(idf)), np.float32)
        num_rows = 0
        for batch in batches:
            for chunk in arrays.iter_batch_slices(batch["text"], 2**18, 256):
                counts = _count_ngrams(settings, batch["text"][chunk])
                vectors[batch["place"][chunk].to_numpy() - 1] = _tfidf_vectors(
                    counts, idf
                )
            num_rows += len(batch)
        centroids = _spherical_k_means(
            vectors[:num_rows], settings.centroids_per_language
        )
        lang = pa.repeat(batch["lang"][0], len(centroids))
        yield pa.record_batch({"lang": lang, "centroid": list(centroids)})

    return sample_df.groupBy("lang").applyInArrow(
        cluster_language, "lang string, centroid array<float>"
    )


def _compute_baseline_cosines(
    train_df: DataFrame, model: LanguageModel
) -> dict[str, tuple[list, list]]:
    broadcast = broadcast_model(train_df.sparkSession, model)
    schema = "nearest string, score double, band double"
    scored_df = annotate(train_df, lambda texts: broadcast.value.nearest(texts), schema)
    band_stats_df = (
        scored_df.filter("nearest = lang")
        .groupBy("lang", F.floor("band"))
        .agg(
            F.avg("band").alias("band"),
            F.avg("score").alias("score"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") >= _MIN_TEXTS_PER_BAND)
    )
    baselines = {}
    for row in sorted(band_stats_df.select("lang", "band", "score").collect()):
        for values, value in zip(baselines.setdefault(row.lang, ([], [])), row[1:]):
            values.append(value)
    return baselines


def _spherical_k_means(vectors: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` unit centroids. The input is in random order, so the first ``k`` are seeds."""
    centroids = vectors[:k]
    for _ in range(_K_MEANS_ITERATIONS):
        labels = (vectors @ centroids.T).argmax(axis=1)
        centroids = arrays.normalize_rows(
            (np.unique(labels)[:, None] == labels) @ vectors
        )
    return centroids


def _count_ngrams(settings: LanguageSettings, texts: pa.Array) -> np.ndarray:
    """Count the hashed byte n-grams in the lower-cased words of each text."""
    text_bytes = Bytes(Terms(texts).spaced())
    bits = settings.feature_bits
    row_offsets = np.repeat(np.arange(len(texts)), np.diff(text_bytes.offsets)) << bits
    flat_indices = []
    for n in settings.gram_bytes:
        features = (arrays.ngram_hashes(text_bytes.data, n) >> 64 - bits).view(np.int64)
        start_row_offsets = row_offsets[: len(features)]
        flat_indices.append(
            (start_row_offsets | features)[start_row_offsets == row_offsets[n - 1 :]]
        )
    return np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) << bits
    ).reshape(len(texts), -1)


def _tfidf_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return unit-length TF-IDF rows. Square-root TF keeps repeated phrases from dominating."""
    return arrays.normalize_rows(np.sqrt(counts, dtype=np.float32) * idf)
