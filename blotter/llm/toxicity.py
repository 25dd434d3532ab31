"""Toxicity classifier using two Kneser-Ney language models, for toxic and non-toxic text.

A text is scored by its per-word log-likelihood ratio between the models. Each model backs off from
its class's bigram counts to its class's continuation counts, then to the pooled continuation counts
of both classes, so an n-gram unseen in one class gets a low but nonzero probability there.

The vocabulary contains the words and prefixes whose frequencies differ significantly between the
classes. All other words map to a single out-of-vocabulary (OOV) token. Modelling them individually
would only add spurious correlations with the topics and languages of the training data, which
would outweigh a few insults in a long text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.text_batches import (
    wrap_pieces,
    slices,
    slices_by_label,
    tokenize_words,
)
from blotter.llm.training import bounded_sample, broadcast_model
from blotter.operators.frames import unique_column_name, with_column_evaluated_once
from blotter.runtime.session import register_pickle_by_value
from blotter.runtime.workspace import scratch_tables

register_pickle_by_value(__name__)

TOXICITY_THRESHOLD = 0.7
DISCOUNT = 0.75

# Prefix lengths, in bytes, considered for the vocabulary in addition to whole words.
STEM_LENGTHS = range(3, 13)

_SHARED_TOKEN = 0
_WORD_BIGRAM_SCHEMA = "label boolean, previous binary, word binary, count long"


class StemVocabulary:
    """Vocabulary of discriminative stems. A stem with a trailing space matches a whole word."""

    def __init__(self, stem_scores: dict[bytes, float]):
        def has_no_higher_scoring_prefix(stem: bytes) -> bool:
            return all(
                stem_scores.get(stem[:end], 0) <= stem_scores[stem]
                for end in range(len(stem))
            )

        stems = sorted(filter(has_no_higher_scoring_prefix, stem_scores))
        self.stems = pa.array(stems, pa.large_binary())
        self.lengths = sorted({len(stem) for stem in stems})
        self.n_tokens = len(stems) + 1

    def tokens(self, words: pa.Array) -> np.ndarray:
        """Map each word to the token id of its most discriminative stem, or to the OOV token."""
        terminated_words = wrap_pieces(words, after=b" ")
        token_ids = np.full(len(words), _SHARED_TOKEN, np.int64)
        for length in self.lengths:
            stem_indices = pc.index_in(
                pc.binary_slice(terminated_words, 0, length), self.stems
            ).fill_null(-1)
            token_ids = np.where(
                stem_indices.to_numpy() >= 0, stem_indices.to_numpy() + 1, token_ids
            )
        return token_ids


class KneserNey:
    """Interpolated bigram model for one class, with ``shared`` as the final backoff distribution.

    ``bigrams`` has one row per (``previous``, ``token``) pair, with its ``count`` and ``kinds``,
    the number of distinct word bigrams that map to it. Continuation counts are sums of ``kinds``.
    """

    def __init__(self, bigrams: pa.Table, shared: np.ndarray):
        vocab_size = len(shared)
        bigrams = bigrams.sort_by([("previous", "ascending"), ("token", "ascending")])
        previous, token, counts, type_counts = (
            bigrams[name].to_numpy() for name in ("previous", "token", "count", "kinds")
        )
        continuation_counts = np.bincount(token, type_counts, vocab_size)
        discount_mass = DISCOUNT * np.count_nonzero(continuation_counts)
        self.lower = (
            np.maximum(continuation_counts - DISCOUNT, 0) + discount_mass * shared
        ) / continuation_counts.sum()
        context_counts = np.bincount(previous, counts, vocab_size)
        n_successors = np.bincount(previous, minlength=vocab_size)
        self.backoff = np.where(
            context_counts > 0,
            DISCOUNT * n_successors / np.maximum(context_counts, 1),
            1.0,
        )
        self.seen = previous * vocab_size + token
        self.own = (counts - DISCOUNT) / context_counts[previous]

    def probability(self, previous: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each token given the previous token."""
        bigram_keys = previous * len(self.lower) + token
        indices = np.minimum(
            np.searchsorted(self.seen, bigram_keys), len(self.seen) - 1
        )
        discounted_probs = np.where(
            self.seen[indices] == bigram_keys, self.own[indices], 0.0
        )
        return discounted_probs + self.backoff[previous] * self.lower[token]


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration of log-likelihood ratios, using arcsinh to dampen extreme values."""

    scale: float = 1.0
    slope: float = 1.0
    intercept: float = 0.0

    def probability(self, ratios: np.ndarray) -> np.ndarray:
        """Return the probability of toxicity for each log-likelihood ratio."""
        logit = self.slope * np.arcsinh(ratios / self.scale) + self.intercept
        return np.exp(-np.logaddexp(0, -logit))

    @classmethod
    def fit(cls, ratios: np.ndarray, is_toxic: np.ndarray) -> "Calibration":
        """Fit by Platt scaling. Label smoothing keeps the slope finite on separable classes."""
        scale = max(float(np.median(np.abs(ratios))), 1e-3)
        features = np.column_stack([np.arcsinh(ratios / scale), np.ones(len(ratios))])
        targets = np.where(
            is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
        )

        def loss(weights: np.ndarray) -> float:
            logits = features @ weights
            return np.sum(np.logaddexp(0, logits) - targets * logits)

        weights, improvement = np.zeros(2), np.inf
        while improvement > 1e-9:
            predictions = cls(scale, *weights).probability(ratios)
            hessian = (features.T * (predictions * (1 - predictions))) @ features
            step = np.linalg.pinv(hessian) @ (features.T @ (targets - predictions))
            while (improvement := loss(weights) - loss(weights + step)) < 0:
                step /= 2
            weights += step
        return cls(scale, *weights)


@dataclass(frozen=True)
class ToxicityModel:
    """Stem vocabulary and per-class language models. An untrained model scores every text as 0."""

    stems: StemVocabulary | None = None
    toxic: KneserNey | None = None
    ordinary: KneserNey | None = None
    calibration: Calibration = Calibration()

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's per-word log-likelihood ratio of toxic to non-toxic.

        The ratio is NaN if the text has no words or the model is untrained.
        """
        if self.stems is None:
            return np.full(len(texts), np.nan)
        words = tokenize_words(texts)
        token_ids = self.stems.tokens(words.distinct)[words.index]
        bigrams = words.preceding(token_ids, _SHARED_TOKEN), token_ids
        ratios = np.log(
            self.toxic.probability(*bigrams) / self.ordinary.probability(*bigrams)
        )
        return words.sum_by_text(ratios) / np.where(
            words.per_text > 0, words.per_text, np.nan
        )


def _count_word_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for label, texts in slices_by_label(batches):
        words = tokenize_words(texts)
        dictionary = pa.concat_arrays(
            [words.distinct.cast(pa.binary()), pa.array([b""])]
        )
        word_ids = words.index.astype(np.int64)
        previous_ids = words.preceding(word_ids, at_start=len(dictionary) - 1)
        bigram_keys, counts = np.unique(
            previous_ids * len(dictionary) + word_ids, return_counts=True
        )
        previous_words, current_words = (
            dictionary.take(ids) for ids in np.divmod(bigram_keys, len(dictionary))
        )
        columns = [
            pa.repeat(label, len(bigram_keys)),
            previous_words,
            current_words,
            pa.array(counts),
        ]
        yield pa.record_batch(columns, ["label", "previous", "word", "count"])


def _log_likelihood_ratio(
    class_count: Column, other_count: Column, odds: float
) -> Column:
    """Return the log-likelihood ratio against the null hypothesis of a rate ratio <= ``odds``."""

    def term(count: Column, expected_share: float) -> Column:
        return F.when(
            count > 0,
            count * F.log(count / (class_count + other_count) / expected_share),
        ).otherwise(0.0)

    return F.when(
        class_count > odds * other_count,
        term(class_count, odds / (1 + odds)) + term(other_count, 1 / (1 + odds)),
    )


def _select_discriminative_stems(
    word_counts: DataFrame, prior_odds: float, contrast: float, min_evidence: float
) -> StemVocabulary:
    terminated_word = F.concat("word", F.lit(b" "))
    stems = F.array_distinct(
        F.array(
            terminated_word, *(F.substring(terminated_word, 1, n) for n in STEM_LENGTHS)
        )
    )
    toxic_count = F.sum("toxic")
    non_toxic_count = F.sum("ordinary")
    llr = F.greatest(
        _log_likelihood_ratio(toxic_count, non_toxic_count, contrast * prior_odds),
        _log_likelihood_ratio(non_toxic_count, toxic_count, contrast / prior_odds),
    )
    scored_stems = (
        word_counts.withColumn("stem", F.explode(stems))
        .groupBy("stem")
        .agg(llr.alias("value"))
    )
    selected_stems = scored_stems.filter(F.col("value") >= min_evidence).collect()
    return StemVocabulary({bytes(stem): score for stem, score in selected_stems})


def _count_token_bigrams(word_bigrams: DataFrame, stems: StemVocabulary) -> pa.Table:
    stems_broadcast = broadcast_model(word_bigrams.sparkSession, stems)

    @F.arrow_udf("long")
    def encode_words(words: pa.Array) -> pa.Array:
        return pa.array(stems_broadcast.value.tokens(words))

    token_bigrams = word_bigrams.withColumns(
        {"previous": encode_words("previous"), "token": encode_words("word")}
    )
    grouped_bigrams = token_bigrams.groupBy("label", "previous", "token")
    return grouped_bigrams.agg(
        F.sum("count").alias("count"), F.count("*").alias("kinds")
    ).toArrow()


def _score_text(spark: SparkSession, model: ToxicityModel, text_column: str) -> Column:
    model_broadcast = broadcast_model(spark, model)

    @F.arrow_udf("log_ratio double, score double")
    def score_batch(texts: pa.Array) -> pa.Array:
        ratios = np.concatenate(
            [
                model_broadcast.value.log_ratios(texts[row_slice])
                for row_slice in slices(texts)
            ]
        )
        has_ratio = ~np.isnan(ratios)
        scores = has_ratio * model_broadcast.value.calibration.probability(
            np.nan_to_num(ratios)
        )
        columns = [pa.array(ratios, mask=~has_ratio), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["log_ratio", "score"])

    return score_batch(F.make_valid_utf8(text_column))


def fit_toxicity(
    examples: DataFrame,
    *,
    label_column: str = "toxic",
    text_column: str = "text",
    sample_bytes_per_class: int = 64 * 2**20,
    contrast: float = 4.0,
    min_evidence: float = 6.0,
) -> ToxicityModel:
    """Fit both language models on texts labelled 1 (toxic) or 0 (non-toxic).

    Training uses up to ``sample_bytes_per_class`` of deduplicated, untruncated texts, which bounds
    the model size. A stem is added to the vocabulary if its rate in one class exceeds ``contrast``
    times its rate in the other, with a log-likelihood ratio of at least ``min_evidence``. Rates
    count distinct preceding words, so a heavily duplicated passage does not make its words
    discriminative.

    Rows with a null text or label are ignored. If either class has no words, every text scores 0.
    """
    labelled_df = examples.select(F.col(label_column).cast("boolean"), text_column)
    sample = bounded_sample(labelled_df.toDF("label", "text"), sample_bytes_per_class)
    with scratch_tables(examples.sparkSession) as store:
        word_bigrams = store(
            sample.mapInArrow(_count_word_bigrams, _WORD_BIGRAM_SCHEMA)
            .groupBy("label", "previous", "word")
            .agg(F.sum("count").alias("count"))
        )
        word_counts = store(
            word_bigrams.groupBy("word").agg(
                F.count_if("label").alias("toxic"),
                F.count_if(~F.col("label")).alias("ordinary"),
            )
        )
        toxic_total, non_toxic_total = word_counts.agg(
            F.sum("toxic"), F.sum("ordinary")
        ).first()
        if not (toxic_total and non_toxic_total):
            return ToxicityModel()
        stems = _select_discriminative_stems(
            word_counts, toxic_total / non_toxic_total, contrast, min_evidence
        )
        token_bigrams = _count_token_bigrams(word_bigrams, stems)
    pooled_counts = (
        np.bincount(
            token_bigrams["token"].to_numpy(),
            token_bigrams["kinds"].to_numpy(),
            stems.n_tokens,
        )
        + 1
    )
    toxic_lm, non_toxic_lm = (
        KneserNey(
            token_bigrams.filter(pc.equal(token_bigrams["label"], is_toxic)),
            pooled_counts / pooled_counts.sum(),
        )
        for is_toxic in (True, False)
    )
    model = ToxicityModel(stems, toxic_lm, non_toxic_lm)
    log_ratio = _score_text(examples.sparkSession, model, "text")["log_ratio"]
    calibration_data = (
        sample.select(log_ratio.alias("ratio"), "label").toArrow().drop_null()
    )
    calibration_data = calibration_data.sort_by(
        [("ratio", "ascending"), ("label", "ascending")]
    )
    return replace(
        model, calibration=Calibration.fit(*map(np.asarray, calibration_data.columns))
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``log_ratio`` (per-word log-likelihood ratio) and ``score`` (probability of toxicity).

    Each row is scored independently on its full text. Texts that are null or have no letters get a
    score of 0 and a null ratio. Existing columns with these names are overwritten.
    """
    result_column = unique_column_name("judged", docs)
    scored_docs = with_column_evaluated_once(
        docs, result_column, _score_text(docs.sparkSession, model, text_column)
    )
    output_columns = {
        field: F.col(result_column)[field] for field in ("log_ratio", "score")
    }
    return scored_docs.withColumns(output_columns).drop(result_column)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Null and empty texts are kept."""
    return docs.filter(
        _score_text(docs.sparkSession, model, text_column)["score"] < threshold
    )
