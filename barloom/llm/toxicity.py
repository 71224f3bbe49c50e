"""Score toxicity with non-negative positive-unlabelled learning (Kiryo, Niu, du Plessis and Sugiyama, 2017).

Training needs confirmed toxic texts, unlabelled texts and the fraction of those that are toxic (the class prior), but
no clean examples. The risk on clean texts is estimated as the risk on unlabelled texts minus the toxic contribution.
A negative estimate means the model is overfitting, so the gradient step is reversed.

The features are the frequencies of all terms (words or stems) that are significantly over-represented in the toxic
examples. Every unlabelled text is used: the texts are hash-partitioned into shards, each shard trains a linear
classifier in NumPy, and the weights are averaged.

Texts are not truncated. Null and empty texts have no words and score the same as a text with no vocabulary terms.
Training texts are deduplicated so that ordinary words in a heavily duplicated text are not mistaken for predictive
ones; duplicates get the same score. If there are no toxic examples or no unlabelled texts, every score is the prior.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import mix64, sizes_to_offsets, find_run_bounds, chunk_by_bytes
from barloom.llm.frames import group_round_robin, text_or_empty
from barloom.llm.scratch import ScratchSpace
from barloom.llm.words import normalised_words, word_hashes
from barloom.operators.skew import lookup_join

_TERM_BITS = 40
# Word prefixes of these lengths are also terms, so that learned weights generalise to other forms of a word.
_STEM_BYTES = (5, 7)
# Smoothing added to each text's length, to limit the weight of a single word in a very short text.
_EXTRA_TERMS = 150
_VECTOR_SCHEMA = "features array<int>, values array<float>"


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training the classifiers.

    Attributes:
        max_examples: Maximum number of toxic examples randomly sampled for the gradient, capped because every shard
            needs a copy. Term statistics always cover all examples.
        min_evidence: Minimum G-test statistic for a term to count as over-represented in the toxic examples.
        min_gain: Minimum increase in toxic probability over the prior given a term, as a fraction of ``1 - prior``.
            In a large corpus, even common words with no predictive power pass ``min_evidence``.
        shard_rows: Target number of unlabelled texts per shard; each shard trains one classifier.
        steps: Number of full-batch Adam steps.
    """

    max_examples: int = 20_000
    min_evidence: float = 8.0
    min_gain: float = 0.1
    shard_rows: int = 50_000
    steps: int = 300
    learning_rate: float = 0.05
    weight_decay: float = 1e-5


def _term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term hash and count of each distinct term in each text, sorted by row and term."""
    words_by_text = [
        normalised_words(text.lower().encode()) for text in texts.to_pylist()
    ]
    words = list(chain.from_iterable(words_by_text))
    prefixes = np.array(words, "S8").view("<u8")
    stems = (
        mix64(prefixes << np.uint64(64 - 8 * length) | np.uint64(length))
        for length in _STEM_BYTES
    )
    terms = (np.stack([word_hashes(words), *stems]) >> np.uint64(64 - _TERM_BITS)).view(
        np.int64
    )
    row_term_keys = np.sort(
        np.repeat(np.arange(len(words_by_text)), list(map(len, words_by_text)))
        << _TERM_BITS
        | terms,
        axis=None,
    )
    bounds = find_run_bounds(row_term_keys)
    return *np.divmod(row_term_keys[bounds[:-1]], 1 << _TERM_BITS), np.diff(bounds)


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in chunk_by_bytes(batch.column(0), 16 << 20):
            terms = np.concatenate(
                [_term_counts(chunk)[1] for chunk in chunk_by_bytes(texts)]
            )
            yield pa.record_batch(
                list(np.unique(terms, return_counts=True)), ["term", "texts"]
            )


def _vectorise(texts: pa.Array, vocabulary: np.ndarray) -> pa.Array:
    """Encode texts as sparse vectors holding the square root of each vocabulary term's frequency per 100 terms."""
    vectors = []
    for chunk in chunk_by_bytes(texts):
        rows, terms, counts = _term_counts(chunk)
        lengths = np.bincount(rows, counts, len(chunk)) + _EXTRA_TERMS
        features = np.searchsorted(vocabulary, terms)
        in_vocabulary = np.append(vocabulary, -1)[features] == terms
        values = np.sqrt(
            100 * counts[in_vocabulary] / lengths[rows[in_vocabulary]]
        ).astype(np.float32)
        offsets = pa.array(
            sizes_to_offsets(np.bincount(rows[in_vocabulary], minlength=len(chunk))),
            pa.int32(),
        )
        list_arrays = [
            pa.ListArray.from_arrays(offsets, entries)
            for entries in (features[in_vocabulary].astype(np.int32), values)
        ]
        vectors.append(pa.StructArray.from_arrays(list_arrays, ["features", "values"]))
    return pa.concat_arrays(vectors)


class _SparseMatrix:
    """A matrix with one sparse vector per row and an implicit last column of ones for the bias."""

    def __init__(self, vectors: pa.Array, width: int) -> None:
        self._height, self._width = len(vectors), width
        self._rows = pc.list_parent_indices(vectors.field("features")).to_numpy()
        self._features = vectors.field("features").flatten().to_numpy().astype(np.intp)
        self._values = vectors.field("values").flatten().to_numpy()

    def scores(self, weights: np.ndarray) -> np.ndarray:
        margins = (
            np.bincount(
                self._rows, weights[self._features] * self._values, self._height
            )
            + weights[-1]
        )
        return 0.5 + 0.5 * np.tanh(margins / 2)

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score, which is the sigmoid loss of labelling these rows clean, and its gradient."""
        scores = self.scores(weights)
        margin_grads = scores * (1 - scores) / self._height
        gradient = np.bincount(
            self._features, margin_grads[self._rows] * self._values, self._width
        )
        return scores.mean(), np.append(gradient, margin_grads.sum())


def _fit(
    toxic: _SparseMatrix,
    unlabelled: _SparseMatrix,
    prior: float,
    initial_weights: np.ndarray,
    settings: TrainingSettings,
) -> np.ndarray:
    """Minimise the mean of the two class risks, so that the minority and majority classes are weighted equally."""
    weights = initial_weights.copy()
    momentum = np.zeros_like(initial_weights)
    variance = np.zeros_like(initial_weights)
    for step in range(1, settings.steps + 1):
        (toxic_score, toxic_grad), (unlabelled_score, unlabelled_grad) = (
            toxic.mean_score(weights),
            unlabelled.mean_score(weights),
        )
        clean_risk = unlabelled_score - prior * toxic_score
        clean_grad = (unlabelled_grad - prior * toxic_grad) / (1 - prior)
        gradient = clean_grad - toxic_grad if clean_risk >= 0 else -clean_grad
        gradient[:-1] += settings.weight_decay * weights[:-1]
        momentum += 0.1 * (gradient - momentum)
        variance += 0.001 * (gradient**2 - variance)
        scale = np.sqrt(variance / (1 - 0.999**step)) + 1e-8
        weights -= settings.learning_rate * momentum / (1 - 0.9**step) / scale
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier: the sorted hashes of the vocabulary terms, and their weights followed by the bias."""

    vocabulary: np.ndarray
    weights: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column from 0 to 1, where higher means the text is more likely to be toxic."""
        vocabulary = self.vocabulary
        weights = self.weights

        @F.arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                _SparseMatrix(_vectorise(texts, vocabulary), len(vocabulary)).scores(
                    weights
                )
            )

        return documents.withColumn("score", score_texts(text_or_empty()))


def train_toxicity_model(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train on two ``text`` tables. ``prior`` is the toxic fraction of ``unlabelled`` rows, including duplicates."""
    scratch = ScratchSpace(toxic.sparkSession, "toxicity")
    hash_counts = [
        scratch.keep(_with_text_hash(df).groupBy("lot").count())
        for df in (toxic, unlabelled)
    ]
    distinct_counts = [counts_df.count() for counts_df in hash_counts]
    if all(distinct_counts):
        deduplicated = map(_deduplicate_texts, (toxic, unlabelled), hash_counts)
        model = _train(
            *deduplicated,
            *distinct_counts,
            _clip_probability(_adjust_prior_for_duplicates(prior, *hash_counts)),
            settings,
        )
    else:
        model = ToxicityModel(
            np.zeros(0, np.int64), np.array([_log_odds(_clip_probability(prior))])
        )
    scratch.discard(*hash_counts)
    return model


def _clip_probability(probability: float) -> float:
    return min(max(probability, 1e-6), 1 - 1e-6)


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _with_text_hash(rows: DataFrame) -> DataFrame:
    """Select ``text`` and its hash, ``lot``, which is the key for deduplication, sampling and sharding."""
    return rows.select(
        F.xxhash64(text_or_empty()).alias("lot"), text_or_empty().alias("text")
    )


def _deduplicate_texts(rows: DataFrame, tally: DataFrame) -> DataFrame:
    """Return distinct ``lot`` and ``text`` rows. Only texts whose hash count in ``tally`` exceeds 1 are compared."""
    duplicate_hashes = tally.filter("count > 1").select("lot")
    unique_df, duplicates_df = (
        lookup_join(_with_text_hash(rows), duplicate_hashes, ["lot"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(duplicates_df.distinct())


def _adjust_prior_for_duplicates(
    prior: float, toxic_counts: DataFrame, unlabelled_counts: DataFrame
) -> float:
    """Convert the toxic fraction of the unlabelled rows to the toxic fraction of their distinct texts.

    A row whose text occurs n times has weight 1/n, and the toxic examples estimate how often toxic rows are duplicated.
    An example that is absent from the unlabelled rows gives no such information and is treated as an average row.
    """
    mean_copies = unlabelled_counts.agg(F.avg("count")).first()[0]
    examples = toxic_counts.join(
        unlabelled_counts.withColumnRenamed("count", "copies"), "lot", "left"
    )
    weight = F.coalesce(mean_copies / F.col("copies"), F.lit(1.0))
    return (
        prior * examples.agg(F.sum(weight * F.col("count")) / F.sum("count")).first()[0]
    )


def _train(
    toxic: DataFrame,
    unlabelled: DataFrame,
    n_toxic: int,
    n_unlabelled: int,
    prior: float,
    settings: TrainingSettings,
) -> ToxicityModel:
    """Train a model on toxic and unlabelled DataFrames returned by :func:`_deduplicate_texts`."""
    vocabulary = _select_vocabulary(
        toxic, unlabelled, n_toxic, n_unlabelled, prior, settings
    )
    initial_weights = np.append(np.zeros(len(vocabulary)), _log_odds(prior))

    @F.arrow_udf(_VECTOR_SCHEMA)
    def vectorise(texts: pa.Array) -> pa.Array:
        return _vectorise(texts, vocabulary)

    def to_vectors(rows: DataFrame) -> DataFrame:
        return rows.select("lot", vectorise("text").alias("vector"))

    toxic_sample = (
        to_vectors(toxic)
        .orderBy("lot")
        .limit(settings.max_examples)
        .toArrow()["vector"]
        .combine_chunks()
    )
    toxic_broadcast = toxic.sparkSession.sparkContext.broadcast(toxic_sample)

    def fit_shard(rows: pa.Table) -> pa.Table:
        shard_matrix = _SparseMatrix(
            rows.sort_by("lot")["vector"].combine_chunks(), len(vocabulary)
        )
        weights = _fit(
            _SparseMatrix(toxic_broadcast.value, len(vocabulary)),
            shard_matrix,
            prior,
            initial_weights,
            settings,
        )
        return pa.table(
            {
                "feature": np.arange(len(weights)),
                "share": weights * len(rows) / n_unlabelled,
            }
        )

    n_shards = math.ceil(n_unlabelled / settings.shard_rows)
    sharded = to_vectors(unlabelled).withColumn(
        "shard", F.pmod("lot", F.lit(n_shards)).cast("int")
    )
    shard_weights = group_round_robin(sharded, "shard", n_shards).applyInArrow(
        fit_shard, "feature long, share double"
    )
    averaged_weights = sorted(shard_weights.groupBy("feature").sum("share").collect())
    return ToxicityModel(
        vocabulary, np.array([weight for _, weight in averaged_weights])
    )


def _select_vocabulary(
    toxic: DataFrame,
    unlabelled: DataFrame,
    n_toxic: int,
    n_unlabelled: int,
    prior: float,
    settings: TrainingSettings,
) -> np.ndarray:
    """Return the terms whose document frequency is significantly higher in toxic examples than in unlabelled texts."""

    def count_documents_per_term(rows: DataFrame, output_col: str) -> DataFrame:
        partial_counts = rows.select("text").mapInArrow(
            _document_frequencies, "term long, texts long"
        )
        return partial_counts.groupBy("term").agg(F.sum("texts").alias(output_col))

    def relative_entropy(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    toxic_rate = F.col("toxic") / n_toxic
    unlabelled_rate = (F.zeroifnull("unlabelled") + 0.5) / (n_unlabelled + 1)
    g_statistic = (
        2
        * n_toxic
        * (
            relative_entropy(toxic_rate, unlabelled_rate)
            + relative_entropy(1 - toxic_rate, 1 - unlabelled_rate)
        )
    )
    counts = count_documents_per_term(toxic, "toxic").join(
        count_documents_per_term(unlabelled, "unlabelled"), "term", "left"
    )
    gain = (prior * toxic_rate / unlabelled_rate - prior) / (1 - prior)
    selected_terms = counts.filter(
        (gain >= settings.min_gain) & (g_statistic >= settings.min_evidence)
    )
    return np.sort(selected_terms.select("term").toArrow()["term"].to_numpy())
