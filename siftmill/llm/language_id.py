"""Language identification by logistic regression on the TF-IDF of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, struct, xxhash64

from siftmill.llm import arrays
from siftmill.llm.ftrl import Ftrl, fit_temperature, softmax
from siftmill.llm.tables import (
    limit_arrow_batch_size,
    map_batches,
    checkpoint_and_release_shuffles,
    text_or_empty,
)
from siftmill.llm.texts import code_points, is_space, chunk_slices, iter_chunks
from siftmill.operators.ordering import top_per_group

UNDETERMINED = "und"

# N-grams of one to three characters are hashed into a feature index of _FEATURE_BITS bits.
_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Every Nth example is held out from training and used to calibrate the scores.
_CALIBRATE_EVERY = 5


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has one row per feature and one column per language."""

    languages: Sequence[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def classify(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return the most likely language of each text, with its calibrated probability."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        logits = _logits(*tf_idf(texts, self.idf), self.weights).astype(np.float64)
        probs = softmax(logits / self.temperature)
        return [
            (
                (self.languages[label], score)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, label, score in zip(
                texts, probs.argmax(1), probs.max(1), strict=True
            )
        ]


def predict(model: LanguageModel) -> Column:
    """Return a struct of ``lang`` and ``score`` (0 to 1), predicted only from the full ``text``.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model
    has no languages. Ties go to the first language in code point order.
    """
    result_type = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def classify(texts: pa.Array) -> pa.Array:
        chunks = (
            model.classify(texts[rows].to_pylist()) for rows in chunk_slices(texts)
        )
        return pa.array(
            [prediction for chunk in chunks for prediction in chunk], result_type
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of its result.
    return arrow_udf(classify, "lang string, score double").asNondeterministic()(
        text_or_empty()
    )


def filter_by_confidence(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language scores at least ``min_score``.

    Texts without letters are always dropped. A model with no languages keeps all other rows.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    limit_arrow_batch_size(docs.sparkSession)
    scored = docs.select(struct("*").alias("document"), predict(model).alias("verdict"))
    score = col("verdict.score")
    return scored.filter((score > 0) & (score >= min_score)).select("document.*")


def train(
    docs: DataFrame, examples_per_language: int = 1000, learner: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns.

    Document frequencies come from all labelled texts. Weights and temperature are fitted on a
    deduplicated, hash-based sample of at most ``examples_per_language`` texts per language.
    Texts are not truncated. Rows with no label or no letters are skipped, and empty input
    produces a model with no languages. Extra columns are ignored.
    """
    labelled = docs.select(text_or_empty(), col("lang").cast("string"))
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled = labelled.withColumn("draw", xxhash64("text", "lang"))
    # Take the minimum hash per stratum to avoid shuffling a whole language into one partition.
    stratum = pmod(xxhash64("draw"), lit(examples_per_language))
    min_hashes = labelled.groupBy("lang", stratum.alias("stratum")).agg(
        F.min("draw").alias("draw")
    )
    sample_keys = checkpoint_and_release_shuffles(
        top_per_group(min_hashes, ["lang"], "draw", examples_per_language, "place")
    )
    languages = sorted(
        row.lang for row in sample_keys.select("lang").distinct().collect()
    )
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, 0)), 1.0)

    idf = _compute_idf(labelled)
    sample = labelled.join(broadcast(sample_keys), ["lang", "draw"]).dropDuplicates(
        ["lang", "draw"]
    )
    examples = checkpoint_and_release_shuffles(_build_examples(sample, languages, idf))
    is_holdout = col("place") % _CALIBRATE_EVERY == 0
    weights = learner.fit(examples.filter(~is_holdout), _NUM_FEATURES, len(languages))
    return LanguageModel(
        languages, idf, weights, _calibrate(examples.filter(is_holdout), weights)
    )


def term_frequencies(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct features and counts, as ragged arrays with shared offsets."""
    # Padding prevents n-grams from spanning two texts.
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    codes, offsets = code_points([padding + text for text in [*texts, ""]])
    codes = np.where(is_space(codes), np.uint32(ord(" ")), codes)
    size = offsets[-2]
    base_keys = np.arange(len(texts) + 1) << _FEATURE_BITS
    base_keys = base_keys.astype(np.min_scalar_type(base_keys[-1]))
    key_prefixes = np.repeat(base_keys[:-1], np.diff(offsets[:-1]))
    hashes, keys = np.zeros(size, np.uint32), []
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + codes[shift : shift + size]) * _HASH_MULTIPLIER
        keys.append(key_prefixes | hashes >> np.uint32(32 - _FEATURE_BITS))
    keys = np.sort(np.concatenate(keys))
    runs = arrays.run_offsets(keys)
    distinct_keys = keys[runs[:-1]]
    features = (distinct_keys % _NUM_FEATURES).astype(np.int32)
    return features, np.diff(runs), np.searchsorted(distinct_keys, base_keys)


def tf_idf(
    texts: Sequence[str], idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return features, values and offsets for ``(1 + log count) * idf``, L2-normalised per text."""
    features, counts, offsets = term_frequencies(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(np.add.reduceat(values**2, offsets[:-1]))
    return features, values / np.repeat(norms, np.diff(offsets)), offsets


def _logits(
    features: np.ndarray, values: np.ndarray, offsets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return np.add.reduceat(
        weights.take(features, axis=0) * values[:, None], offsets[:-1]
    )


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    """Compute each feature's smoothed IDF. An extra trailing counter holds the document count."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
        for chunk in iter_chunks(batches):
            np.add.at(doc_freqs, term_frequencies(chunk["text"].to_pylist())[0], 1)
            doc_freqs[-1] += len(chunk)
        nonzero = np.flatnonzero(doc_freqs)
        yield [nonzero, doc_freqs[nonzero]]

    partial_counts = map_batches(
        labelled.select("text"), count_documents, "feature bigint, texts bigint"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _build_examples(
    sample: DataFrame, languages: Sequence[str], idf: np.ndarray
) -> DataFrame:
    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_chunks(batches):
            *columns, offsets = tf_idf(chunk["text"].to_pylist(), idf)
            labels = list(map(languages.index, chunk["lang"].to_pylist()))
            list_arrays = (arrays.to_list_array(column, offsets) for column in columns)
            yield [chunk["draw"], chunk["place"], labels, *list_arrays]

    schema = (
        "draw bigint, place int, label int, features array<int>, values array<float>"
    )
    return map_batches(sample, featurise, schema)


def _calibrate(examples: DataFrame, weights: np.ndarray) -> float:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            features, offsets = arrays.from_list_array(batch["features"])
            logits = _logits(
                features, arrays.from_list_array(batch["values"])[0], offsets, weights
            )
            yield [batch["label"], arrays.matrix_to_list_array(logits)]

    scored = map_batches(examples, score, "label int, logits array<float>").toArrow()
    logits = arrays.from_list_array(scored["logits"])[0].reshape(-1, weights.shape[1])
    return fit_temperature(logits, scored["label"].to_numpy())
