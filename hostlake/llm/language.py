"""Language identification by the nearest of several centroids per language.

A text is a unit vector of TF-IDF weights over its hashed character n-grams. Each language's training vectors are
clustered, so that its prose, lists and other styles get a centroid each, and a text goes to the centroid with the
greatest cosine. A text further away than that language's own texts of its length are is rejected as unknown.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    create_map,
    lit,
    percentile,
    when,
    xxhash64,
)

from hostlake.llm.corpus import decode_texts, apply_text_udf, hash_to_unit_interval
from hostlake.llm.words import build_character_table, to_code_points, split_into_chunks

UNDETERMINED = "und"
BUCKETS = 2**15
LONGEST_NGRAM = 4

_LETTERS = build_character_table(r"\p{L}")
_LETTERS_AND_MARKS = build_character_table(r"[\p{L}\p{M}]")
_NUM_LENGTH_BANDS = BUCKETS.bit_length() + 1
_KMEANS_ITERATIONS = 6


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, a centroid per column with its language, and the rejection radius per language and band.

    A text's *band* is the bit length of its number of distinct n-grams. Short texts are far from every centroid.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: dict[str, np.ndarray]


def fit_languages(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    coverage: float = 0.99,
    margin: float = 0.2,
    max_centroids: int = 1024,
) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``docs``; rows without a language or a letter are passed over.

    Document frequencies and radii come from all rows. Only the centroids are fitted on a sample, of at most
    ``sample_per_language`` distinct texts. A radius is the cosine distance within which ``coverage`` of the
    language's texts lie, widened by ``margin`` of the way to the greatest distance.

    Every task gets the model, at 128 KiB a centroid. Needing more than ``max_centroids`` is an error, so no language
    is ever left out. An empty table gives a model without languages.
    """
    labelled = docs.select("lang", "text").where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    drawn = labelled.withColumn("draw", xxhash64("text"))
    sizes = dict(
        drawn.groupBy("lang").agg(approx_count_distinct("draw")).head(max_centroids + 1)
    )
    if len(sizes) * centroids_per_language > max_centroids:
        raise ValueError(
            f"{centroids_per_language} centroids for each language are more than {max_centroids}"
        )
    if not sizes:
        return LanguageModel(
            np.ones(BUCKETS, np.float32), np.zeros((BUCKETS, 0), np.float32), [], {}
        )

    idf = _inverse_document_frequencies(labelled)
    shares = create_map(
        *(
            lit(x)
            for lang, size in sizes.items()
            for x in (lang, 1.2 * sample_per_language / size)
        )
    )
    sample = drawn.where(
        hash_to_unit_interval(col("draw")) <= shares[col("lang")]
    ).dropDuplicates(["lang", "draw"])

    def cluster(texts: pa.Table) -> pa.Table:
        return _fit_centroids(
            texts.sort_by("draw").slice(0, sample_per_language),
            idf,
            centroids_per_language,
        )

    found = (
        sample.groupBy("lang")
        .applyInArrow(cluster, "lang string, centroid array<float>")
        .toArrow()
        .sort_by("lang")
    )
    centroids = (
        found["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, BUCKETS)
        .T.copy()
    )
    unlimited = LanguageModel(idf, centroids, found["lang"].to_pylist(), {})
    return LanguageModel(
        idf,
        centroids,
        unlimited.languages,
        _fit_rejection_radii(labelled, unlimited, coverage, margin),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, language, nearest, cosine, rejected`` for every row of ``docs``, from its whole text alone.

    ``language`` is ``nearest`` unless the text is ``rejected`` as too far from it, and then ``und``. A null or
    empty text, one without a letter, and any text under a model that learned nothing have ``und`` for both, a
    cosine of 0, and are rejected. Ties go to the language that sorts first. Null and repeated ids pass through,
    and other columns are ignored.
    """
    found = docs.select("doc_id", _predict_language(model).alias("found")).select(
        "doc_id", "found.*"
    )
    language = when(col("rejected"), UNDETERMINED).otherwise(col("nearest"))
    return found.select(
        "doc_id", language.alias("language"), "nearest", "cosine", "rejected"
    )


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Within a task: the buckets of a text's n-grams and their counts. Whatever lies between words is one space."""
    grams = [np.empty(0, np.uint16)]
    for part in split_into_chunks(text):
        points = to_code_points(f" {part.lower()} ")
        if (
            _LETTERS.take(points[:64], mode="clip").any()
            or _LETTERS.take(points, mode="clip").any()
        ):
            in_word = _LETTERS_AND_MARKS.take(points, mode="clip")
            symbols = (points * in_word)[
                in_word | np.concatenate(([True], in_word[:-1]))
            ] + np.uint32(1)
            hashes = np.zeros(len(symbols) + 1, np.uint32)
            for size in range(LONGEST_NGRAM):
                hashes = (hashes[:-1] + symbols[size:]) * np.uint32(0x9E3779B1)
                grams.append(
                    (hashes >> np.uint32(33 - BUCKETS.bit_length())).astype(np.uint16)
                )
    return np.unique(np.concatenate(grams), return_counts=True)


def _tfidf_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = ngram_counts(text)
    weights = (1 + np.log(counts.astype(np.float32))) * idf.take(buckets)
    return buckets, weights / (np.sqrt(weights @ weights) or 1)


def _inverse_document_frequencies(labelled: DataFrame) -> np.ndarray:
    """Each task counts into one array, whose extra last bucket counts the documents."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            documents[BUCKETS] += len(batch)
            for text in decode_texts(batch["text"]):
                documents[ngram_counts(text)[0]] += 1
        yield pa.record_batch(
            {"bucket": np.flatnonzero(documents), "documents": documents[documents > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count, "bucket long, documents long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    frequencies = np.bincount(totals["bucket"], totals["documents"], BUCKETS + 1)
    return (
        1 + np.log((1 + frequencies[BUCKETS]) / (1 + frequencies[:BUCKETS]))
    ).astype(np.float32)


def _fit_centroids(sample: pa.Table, idf: np.ndarray, count: int) -> pa.Table:
    """Spherical k-means over one language's sample. It starts from a split by length; empty clusters are dropped."""
    vectors = sorted(
        (_tfidf_vector(text, idf) for text in decode_texts(sample["text"])),
        key=lambda vector: len(vector[0]),
    )
    clusters = np.arange(len(vectors)) * count // len(vectors)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((count, BUCKETS), np.float32)
        for cluster, (buckets, weights) in zip(clusters, vectors, strict=True):
            sums[cluster][buckets] += weights
        sums = sums[np.unique(clusters)]
        centroids = np.ascontiguousarray(
            sums.T / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)
        )
        clusters = [
            (weights @ centroids.take(buckets, axis=0)).argmax()
            for buckets, weights in vectors
        ]
    return pa.table(
        {
            "lang": sample["lang"].slice(0, len(sums)),
            "centroid": list(centroids.T.copy()),
        }
    )


def _fit_rejection_radii(
    labelled: DataFrame, model: LanguageModel, coverage: float, margin: float
) -> dict[str, np.ndarray]:
    """Distances are counted in thousandths, which keeps the exact percentile's state small."""
    found = labelled.select("lang", _predict_language(model).alias("found"))
    distance = when(
        col("found.nearest") == col("lang"), ceil(1000 * (1 - col("found.cosine")))
    )
    reaches = found.groupBy("lang", "found.band").agg(
        (percentile(distance, coverage) / 1000).alias("reach")
    )
    return {
        lang: margin
        + (1 - margin)
        * np.interp(np.arange(_NUM_LENGTH_BANDS), bands["band"], bands["reach"], left=1)
        for lang, bands in reaches.toArrow()
        .drop_null()
        .sort_by("band")
        .to_pandas()
        .groupby("lang")
    }


def _predict_language(model: LanguageModel) -> Column:
    return apply_text_udf(
        partial(_classify, model=model),
        "nearest string, cosine double, band int, rejected boolean",
    )


def _classify(text: str, model: LanguageModel) -> tuple[str, float, int, bool]:
    buckets, weights = _tfidf_vector(text, model.idf)
    if not len(buckets) or not model.languages:
        return UNDETERMINED, 0.0, 0, True
    cosines = weights @ model.centroids.take(buckets, axis=0)
    best = cosines.argmax()
    band = len(buckets).bit_length()
    language = model.languages[best]
    cosine = min(1.0, float(cosines[best]))
    return (
        language,
        cosine,
        band,
        language in model.radii and bool(1 - cosine > model.radii[language][band]),
    )
