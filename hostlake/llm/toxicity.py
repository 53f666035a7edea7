"""Toxicity scoring by compression distance, using zstandard dictionaries trained on toxic and ordinary text.

Each window of a text is compressed twice, and its *gain* is the number of bytes that the toxic dictionary saves over
the ordinary one. Gains in excess of a calibrated threshold are summed to give the document's toxicity signal.

An insult is only a few bytes of a page, so two steps reduce the noise from accidental substring matches. First, each
word is replaced with a hash code for its stem and another for the full word, so only whole stems and words can match.
Second, because toxic documents are mostly ordinary prose, the toxic dictionary is trained only on their
discriminative words and is concatenated with the ordinary dictionary for compression.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    log1p,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from hostlake.llm.corpus import decode_texts, apply_text_udf, to_uint64_arrays
from hostlake.llm.tokens import release_freed_memory
from hostlake.llm.words import WHOLE_WORD, hash_words
from hostlake.operators.key_filter import may_match
from hostlake.session import ScratchSpace, materialize

WINDOW_WORDS = 16
STEM_CHARS = 5
GAIN_THRESHOLDS = (0, 1, 2, 3, 4, 6, 8, 12)
ORDINARY_DICTIONARY_BYTES = 2**12
TOXIC_DICTIONARY_BYTES = 2**15

_WINDOW_CODES = 2 * WINDOW_WORDS
_CODE_SALTS = np.array([0x5851F42D4C957F2D, 0], dtype=np.uint64)
_MIN_TOXIC_ODDS = 2.5
_WILSON_Z_SCORE = 3

# Padding to meet the trainer's minimum sample count. No word has this code, so it adds no signal.
_PADDING_SAMPLES = [b"\xff" * 8] * 8


@dataclass(frozen=True)
class SampleSize:
    """Per-class limits on the training sample's document count and total word count. Documents are not truncated."""

    documents: int = 4000
    words: int = 2_000_000


@dataclass(frozen=True)
class Dictionaries:
    """Zstandard dictionaries trained on ordinary and toxic text."""

    ordinary: bytes
    toxic: bytes


@dataclass(frozen=True)
class Calibration:
    """The per-window gain threshold, and logistic regression coefficients for excess gain and window count."""

    threshold: int
    intercept: float
    per_excess: float = 0.0
    per_window: float = 0.0

    def score(self, gains: Column) -> Column:
        """Return the probability that a text is toxic, given its ``compression_gains``."""
        excess = gains["excess"][GAIN_THRESHOLDS.index(self.threshold)]
        logit = (
            self.intercept
            + self.per_excess * log1p(excess)
            + self.per_window * log1p(gains["windows"])
        )
        return 1 / (1 + exp(-logit))


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries and calibration, reusable for scoring other corpora."""

    dictionaries: Dictionaries
    calibration: Calibration


def score_toxicity(
    docs: DataFrame, labels: DataFrame, sample_size: SampleSize = SampleSize()
) -> DataFrame:
    """Train on the labelled rows of ``docs`` and return ``doc_id`` and a ``score`` from 0 to 1 for every row.

    Each text is compressed in full, in a single pass with no shuffle. A score depends only on the text. Null and empty
    texts have no excess gain. Null and duplicate ids are preserved, and other columns are ignored. Labels with a null
    ``doc_id`` or ``toxic`` are dropped, and conflicting labels resolve to toxic. Training requires labels for both
    classes; otherwise every score is 0. Empty input produces an empty result.
    """
    gains = compression_gains(train_dictionaries(docs, labels, sample_size))
    doc_gains = materialize(docs.select("doc_id", gains.alias("measures")))
    calibration = calibrate(doc_gains.join(_deduplicate_labels(labels), "doc_id"))
    return doc_gains.select("doc_id", calibration.score(col("measures")).alias("score"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_size: SampleSize = SampleSize()
) -> ToxicityModel:
    """Fit the model used by ``score_toxicity``. Only labelled texts are shuffled and compressed."""
    dictionaries = train_dictionaries(docs, labels, sample_size)
    texts = docs.select("doc_id", "text")
    unique_labels = _deduplicate_labels(labels)
    labelled = texts.where(may_match(texts, unique_labels, "doc_id")).join(
        unique_labels, "doc_id"
    )
    return ToxicityModel(
        dictionaries,
        calibrate(labelled.withColumn("measures", compression_gains(dictionaries))),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` whose text scores below ``threshold``, preserving all columns."""
    return docs.where(
        model.calibration.score(compression_gains(model.dictionaries)) < threshold
    )


def train_dictionaries(
    docs: DataFrame, labels: DataFrame, sample_size: SampleSize
) -> Dictionaries:
    """Train on all windows of the sampled ordinary texts and all discriminative words of the sampled toxic texts.

    Texts are deduplicated within each class.
    """
    with ScratchSpace() as scratch:
        sampled_labels = broadcast(
            _sample_labels_per_class(labels, sample_size.documents)
        )
        texts = (
            docs.select("doc_id", "text")
            .join(sampled_labels, "doc_id")
            .select("toxic", "text")
            .distinct()
        )
        codes = apply_text_udf(
            lambda text: encode_words(text).view(np.int64), "array<long>"
        )
        encoded = scratch.write(
            texts.select(
                "toxic", xxhash64("toxic", "text").alias("draw"), codes.alias("codes")
            )
        )
        sample = _limit_to_word_budget(encoded, sample_size.words)
        return Dictionaries(
            _train_dictionary(sample.where(~col("toxic")), ORDINARY_DICTIONARY_BYTES),
            _train_dictionary(
                scratch.write(_select_toxic_words(sample)), TOXIC_DICTIONARY_BYTES
            ),
        )


def compression_gains(dictionaries: Dictionaries) -> Column:
    """Compute the number of ``windows`` in ``text`` and their total ``excess`` over each of ``GAIN_THRESHOLDS``."""
    result_type = pa.struct({"windows": pa.int64(), "excess": pa.list_(pa.int64())})

    def compute_gains(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ordinary = _make_compressor(dictionaries.ordinary)
        toxic = _make_compressor(dictionaries.toxic + dictionaries.ordinary)
        thresholds = np.array(GAIN_THRESHOLDS)[:, None]
        for texts in batches:
            gains = (
                window_gains(text, ordinary, toxic) for text in decode_texts(texts)
            )
            yield pa.array(
                [
                    (len(gain), np.maximum(gain - thresholds, 0).sum(axis=1))
                    for gain in gains
                ],
                result_type,
            )

    return arrow_udf(compute_gains, "windows long, excess array<long>")("text")


def calibrate(labelled: DataFrame) -> Calibration:
    """Select the threshold and logistic regression that best predict ``toxic`` from ``measures``, using all rows.

    Rows are aggregated into log-scale bins, so the data collected to the driver does not grow with the row count.
    """
    exploded = labelled.select(
        "toxic",
        "measures.windows",
        posexplode("measures.excess").alias("choice", "excess"),
    )
    bins = [
        (F.round(8 * log1p(name)) / 8).alias(name) for name in ("excess", "windows")
    ]
    histogram = exploded.groupBy("choice", "toxic", *bins).count().toArrow().to_pandas()
    if histogram["toxic"].nunique() < 2:
        return Calibration(GAIN_THRESHOLDS[0], -np.inf)
    fits = []
    for threshold_idx, group in histogram.sort_values(list(histogram)).groupby(
        "choice"
    ):
        features = np.column_stack(
            [np.ones(len(group)), group["excess"], group["windows"]]
        )
        loss, weights = _fit_logistic_regression(
            features, group["toxic"].to_numpy(float), group["count"].to_numpy(float)
        )
        fits.append((loss, GAIN_THRESHOLDS[threshold_idx], *weights.tolist()))
    return Calibration(*min(fits)[1:])


def encode_words(text: str) -> np.ndarray:
    """Encode each word as two 64-bit hash codes, one for its stem and one for the full word. Runs on executors."""
    return (hash_words(text, (STEM_CHARS, WHOLE_WORD)) ^ _CODE_SALTS).ravel()


def window_gains(
    text: str, ordinary: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor
) -> np.ndarray:
    """Compute the compression gain of each window. Runs on executors.

    Windows are padded because zstandard does not search for matches in the last bytes of its input.
    """
    encoded = encode_words(text).tobytes()
    window_bytes = 8 * _WINDOW_CODES
    padding = bytes(32)
    windows = (
        encoded[start : start + window_bytes] + padding
        for start in range(0, len(encoded), window_bytes)
    )
    return np.array(
        [
            len(ordinary.compress(window)) - len(toxic.compress(window))
            for window in windows
        ],
        np.int64,
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _sample_labels_per_class(labels: DataFrame, max_per_class: int) -> DataFrame:
    """Deterministically sample up to ``max_per_class`` labels from each class."""
    classes = (
        _deduplicate_labels(labels).where(col("toxic") == is_toxic)
        for is_toxic in (True, False)
    )
    return reduce(
        DataFrame.union,
        (df.orderBy(xxhash64("doc_id")).limit(max_per_class) for df in classes),
    )


def _limit_to_word_budget(sample: DataFrame, max_words: int) -> DataFrame:
    """Select texts greedily in ``draw`` order, skipping any that exceed their class's remaining word budget."""
    remaining = dict.fromkeys((True, False), 2 * max_words)
    excluded = []
    for sample_key, is_toxic, num_codes in sorted(
        sample.select("draw", "toxic", size("codes")).collect()
    ):
        if num_codes <= remaining[is_toxic]:
            remaining[is_toxic] -= num_codes
        else:
            excluded.append(sample_key)
    return sample.where(~col("draw").isin(excluded))


def _select_toxic_words(sample: DataFrame) -> DataFrame:
    """Return each toxic text's ``codes`` that significantly raise the odds of toxicity, by the Wilson lower bound."""
    num_toxic, num_total = sample.agg(count_if("toxic"), count("*")).first()
    min_share = (
        _MIN_TOXIC_ODDS
        * num_toxic
        / ((_MIN_TOXIC_ODDS - 1) * num_toxic + num_total or 1)
    )
    doc_codes = sample.select(
        "toxic", "draw", explode(array_distinct("codes")).alias("code")
    )
    hits = count_if("toxic")
    doc_freq = count("*")
    z_squared = _WILSON_Z_SCORE**2
    lower_bound = (
        hits
        + z_squared / 2
        - _WILSON_Z_SCORE * sqrt(hits * (1 - hits / doc_freq) + z_squared / 4)
    ) / (doc_freq + z_squared)
    toxic_codes = (
        doc_codes.groupBy("code")
        .agg(lower_bound.alias("share"))
        .where(col("share") > min_share)
    )
    ranked = sort_array(collect_list(struct("share", "code")), asc=False)
    return (
        doc_codes.where("toxic")
        .join(toxic_codes, "code")
        .groupBy("draw")
        .agg(ranked["code"].alias("codes"))
    )


def _train_dictionary(texts: DataFrame, dict_size: int) -> bytes:
    """Train a zstandard dictionary, fetching samples in the trainer's byte format to avoid an extra copy.

    ``texts`` must be read directly from files. Spark considers a query finished once its iterator is created, and
    would clean up shuffle files before they have been read.
    """

    def serialize_codes(codes: pa.Array) -> pa.Array:
        return pa.array(
            [doc_codes.tobytes() for doc_codes in to_uint64_arrays(codes)], pa.binary()
        )

    serialized = texts.where(size("codes") > 0).select(
        "draw", arrow_udf(serialize_codes, "binary")("codes")
    )
    samples = [
        bytes(codes) for _, codes in sorted(serialized.toLocalIterator())
    ] + _PADDING_SAMPLES
    dictionary = zstandard.train_dictionary(
        dict_size, samples, k=32, d=8, split_point=1.0
    ).as_bytes()
    del samples
    release_freed_memory()
    return dictionary


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with a raw-content dictionary, as entropy tables would bias every window's compressed size."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=17,
        hash_log=17,
        chain_log=16,
        search_log=3,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.center(len(content) + 16), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit by Newton's method and return the loss and weights. A small L2 penalty prevents divergence if separable."""
    weights = np.zeros(features.shape[1])
    l2_penalty = 0.1
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (counts * (labels - probs)) - l2_penalty * weights
        )
        weights += step / max(1, np.abs(step).max())
    logits = features @ weights
    return float(counts @ (np.logaddexp(0, logits) - labels * logits)), weights
