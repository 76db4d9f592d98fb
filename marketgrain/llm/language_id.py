"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character 1- to 3-grams from its lowercased words.
Spherical k-means fits several centroids per language to cover different scripts or registers. A text is assigned the
language of the centroid with the highest cosine similarity. The prediction is rejected when that similarity is well
below the typical value for training texts of the same language and length.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketgrain.errors import InputError
from marketgrain.llm.rows import nest_row, unnest_row, uniform
from marketgrain.llm.workers import ship_library
from marketgrain.operators.aggregates import summarize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS

# Caps the broadcast model at 256 MB.
MAX_CENTROIDS = 1024

_SLICE_CHARACTERS = 1 << 20
_KMEANS_ITERATIONS = 10
_TEXTS_PER_CENTROID = 8

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, unit centroids (one per column), their languages, and median cosines by language and text size."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    usual_cosines: dict[str, tuple[list[float], list[float]]]

    def identify(self, text: str | None, tolerance: float) -> tuple[str, float, bool]:
        """Return the predicted language, its cosine similarity, and whether the prediction is rejected."""
        features, counts = ngram_counts(text)
        if not features.size or not self.languages:
            return UNDETERMINED, 0.0, True
        cosines = _normalized_tfidf(features, counts, self.idf) @ self.centroids.take(
            features, axis=0
        )
        language = self.languages[cosines.argmax()]
        cosine = min(float(cosines.max()), 1.0)
        expected_cosine = np.interp(
            _sqrt_ngram_count(counts), *self.usual_cosines[language]
        )
        return language, cosine, bool(cosine < tolerance * expected_cosine**2)


def fit_language_model(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    texts_per_language: int = 1000,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on full texts labelled by ``lang``, ignoring rows with a null label or no letters.

    Document frequencies are computed over all labelled rows. Centroids are fitted on a seeded sample of at most
    ``texts_per_language`` texts per language, with each language fitted in a single task.
    """
    ship_library(labelled.sparkSession)
    rows = labelled.where("lang IS NOT NULL").select(
        "lang", "text", uniform(F.lit(seed), "doc_id").alias("draw")
    )
    max_languages = MAX_CENTROIDS // centroids_per_language
    lang_counts = dict(rows.groupBy("lang").count().take(max_languages + 1))
    if len(lang_counts) > max_languages:
        raise InputError(
            f"lang has over {max_languages} values; use fewer centroids per language or fewer labels"
        )
    idf = _compute_idf(rows)

    # Downsample first to keep the shuffle close to the sample size; row_number then enforces the exact limit.
    fractions = {
        lang: 2 * texts_per_language / count for lang, count in lang_counts.items()
    }
    fraction = F.map_from_arrays(
        F.lit(list(fractions)).cast("array<string>"), F.lit(list(fractions.values()))
    )[F.col("lang")]
    downsampled = rows.where(F.col("draw") < fraction).mapInArrow(
        _count_ngrams, "lang string, draw double, ngrams binary"
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy("draw", "ngrams")
    )
    sample = downsampled.withColumn("place", row_number).where(
        F.col("place") <= texts_per_language
    )

    def fit(texts: pa.Table) -> pa.Table:
        return _fit_language(texts, idf, centroids_per_language)

    schema = "lang string, centroids binary, sizes array<double>, cosines array<double>"
    fitted = sorted(sample.groupBy("lang").applyInArrow(fit, schema).collect())
    centroids = [
        np.frombuffer(row.centroids, np.float32).reshape(NUM_FEATURES, -1)
        for row in fitted
    ]
    return LanguageModel(
        idf=idf,
        centroids=np.hstack([np.empty((NUM_FEATURES, 0), np.float32), *centroids]),
        languages=tuple(
            row.lang
            for row, lang_centroids in zip(fitted, centroids)
            for _ in range(lang_centroids.shape[1])
        ),
        usual_cosines={row.lang: (row.sizes, row.cosines) for row in fitted},
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, tolerance: float = 0.4
) -> DataFrame:
    """Append ``lang_pred``, ``score`` (cosine similarity) and ``rejected``, based only on each row's full text.

    A prediction is rejected when its score is below ``tolerance`` times the square of the expected cosine for that
    language and text size. Squaring relaxes the threshold for short texts, whose scores vary most. Rejected rows still
    report the nearest language.

    Texts that are null or have no letters are labelled ``und``, scored 0 and rejected, as are all texts when the model
    is empty. Ties between languages are broken alphabetically. Duplicate rows get identical results. Other columns are
    preserved unless their names collide with an output column, and empty input returns no rows.
    """
    ship_library(documents.sparkSession)
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    prediction_type = pa.struct(
        {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
    )

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model_bc.value.identify(text, tolerance) for text in _decode_texts(texts)],
            prediction_type,
        )

    # Mark as nondeterministic so Spark does not evaluate the UDF again for a downstream filter on the result.
    predictions = nest_row(documents, verdict=identify.asNondeterministic()("text"))
    return unnest_row(
        predictions,
        **{field.name: F.col("verdict")[field.name] for field in prediction_type},
    )


def ngram_counts(text: str | None) -> SparseVector:
    """Return a text's n-gram feature indices and counts, or empty arrays if it has no letters."""
    if not text or not any(map(str.isalpha, text)):
        return np.empty(0, np.intp), np.empty(0, np.intp)
    return reduce(
        _add_vectors,
        (np.unique(hashes, return_counts=True) for hashes in _hash_ngrams(f" {text} ")),
    )


def _add_vectors(one: SparseVector, other: SparseVector) -> SparseVector:
    features, counts = map(np.concatenate, zip(one, other))
    totals = np.bincount(features, counts).astype(np.intp)
    return np.flatnonzero(totals), totals[totals > 0]


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    """Decode texts lazily. Spark strings may contain invalid UTF-8 bytes, which are treated as non-letters."""
    return (str(text.as_buffer() or b"", "utf-8", "replace") for text in texts)


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield n-gram hashes per slice to bound memory. An n-gram crossing a boundary belongs to the slice it ends in."""
    overlap = np.empty(0, np.uint32)
    for start in range(0, len(text), _SLICE_CHARACTERS):
        code_points = np.frombuffer(
            text[start : start + _SLICE_CHARACTERS].encode("utf-32-le"), np.uint32
        )
        codes = np.concatenate(
            [overlap, _build_character_table().take(code_points, mode="clip")]
        )
        keep_mask = codes != ord(" ")
        keep_mask[1:] |= keep_mask[:-1]
        keep_mask[0] = True
        codes = codes[keep_mask]
        hashes = []
        state = np.zeros(len(codes) + 1, np.uint32)
        for offset in range(MAX_NGRAM_LENGTH):
            state = (state[:-1] + codes[offset:]) * np.uint32(2654435761)
            hashes.append(state[max(len(overlap) - offset, 0) :])
        yield np.concatenate(hashes) >> (32 - FEATURE_BITS)
        overlap = codes[1 - MAX_NGRAM_LENGTH :]


@cache
def _build_character_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space.

    The table extends through the last Unicode plane that contains letters.
    """
    characters = map(chr, range(0x40000))
    normalized = "".join(
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in characters
    )
    return np.frombuffer(normalized.encode("utf-32-le"), np.uint32)


def _normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = np.sqrt(counts, dtype=np.float32) * idf.take(features)
    return weights / np.sqrt(weights @ weights)


def _sqrt_ngram_count(counts: np.ndarray) -> float:
    """Return the square root of the n-gram count. For short texts, cosine similarity grows about linearly with it."""
    return float(counts.sum()) ** 0.5


def _compute_idf(rows: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for text in _decode_texts(batch["text"]):
                doc_freqs[ngram_counts(text)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = rows.select("text").mapInArrow(
        count_doc_freqs, "feature long, texts long"
    )
    totals = summarize(partial_counts, "feature", texts=F.sum("texts")).toArrow()
    doc_freqs = np.zeros(NUM_FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    # Every text is padded with a leading space, so the maximum document frequency equals the number of texts.
    return np.log1p((1 + doc_freqs.max()) / (1 + doc_freqs)).astype(np.float32)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text with its serialized n-gram counts, whose size is bounded regardless of text length."""
    for batch in batches:
        ngrams = [
            np.array(ngram_counts(text), np.uint32).tobytes() or None
            for text in _decode_texts(batch["text"])
        ]
        yield batch.select(["lang", "draw"]).append_column(
            "ngrams", pa.array(ngrams, pa.binary())
        ).drop_null()


def _fit_language(sample: pa.Table, idf: np.ndarray, max_centroids: int) -> pa.Table:
    distinct = dict.fromkeys(sample.sort_by("place")["ngrams"].to_pylist())
    count_vectors = [
        np.frombuffer(ngrams, np.uint32).reshape(2, -1) for ngrams in distinct
    ]
    vectors = [
        (features, _normalized_tfidf(features, counts, idf))
        for features, counts in count_vectors
    ]
    centroids = _spherical_kmeans(
        vectors, min(max_centroids, max(len(vectors) // _TEXTS_PER_CENTROID, 1))
    )

    cosines = _cosine_similarities(vectors, centroids).max(axis=1)
    sizes = np.array([_sqrt_ngram_count(counts) for _, counts in count_vectors])
    size_buckets = np.log2(sizes).astype(int)
    bucket_masks = [size_buckets == bucket for bucket in np.unique(size_buckets)]
    return pa.table(
        {
            "lang": sample["lang"][:1],
            "centroids": [centroids.tobytes()],
            "sizes": [[0.0, *(float(np.median(sizes[mask])) for mask in bucket_masks)]],
            "cosines": [
                [0.0, *(float(np.median(cosines[mask])) for mask in bucket_masks)]
            ],
        }
    )


def _spherical_kmeans(vectors: list[SparseVector], num_clusters: int) -> np.ndarray:
    """Return unit centroids, one per column.

    Clusters are initialized round-robin because farthest-point initialization would select junk texts as seeds.
    """
    assignments = np.arange(len(vectors)) % num_clusters
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((NUM_FEATURES, num_clusters), np.float32)
        for (features, weights), cluster in zip(vectors, assignments):
            sums[features, cluster] += weights
        sums = sums.take(np.unique(assignments), axis=1)
        centroids = sums / np.linalg.norm(sums, axis=0)
        prev_assignments = assignments
        assignments = _cosine_similarities(vectors, centroids).argmax(axis=1)
        if np.array_equal(prev_assignments, assignments):
            break
    return centroids


def _cosine_similarities(
    vectors: list[SparseVector], centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [weights @ centroids.take(features, axis=0) for features, weights in vectors]
    )
