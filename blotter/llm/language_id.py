"""Language identification with unigram models over a fixed, public subword vocabulary.

Each language has its own distribution over subword pieces. A text's likelihood is the sum over all
its segmentations, computed with the forward algorithm. Pieces never cross word boundaries, so the
sum factorises over words and is computed only once per distinct word in a batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.segmentations import Lattice, Vocabulary
from blotter.llm.text_batches import slices, slices_by_label, tokenize_words
from blotter.llm.training import (
    MODEL_LIMIT_BYTES,
    bounded_sample,
    broadcast_model,
    resolve_tokenizer_file,
)
from blotter.operators.frames import unique_column_name, with_column_evaluated_once
from blotter.operators.joins import collect_if_within_limit
from blotter.runtime.session import register_pickle_by_value
from blotter.runtime.workspace import checkpoint

register_pickle_by_value(__name__)

UNDETERMINED = "und"

# Smoothing mass, spread uniformly to cover pieces missing from a language's training sample.
UNSEEN_PROBABILITY_MASS = 1e-3

_WORDS_PER_LATTICE = 20_000

# Sentinel piece id that holds the log-likelihood in an EM step's aggregated output.
_LOG_LIKELIHOOD_KEY = -1


@dataclass(frozen=True)
class LanguageModel:
    """Unigram piece ``probabilities``, with one row per entry of ``languages``, sorted by name."""

    vocabulary: Vocabulary
    languages: list[str]
    probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language."""
        words = tokenize_words(texts)
        word_scores = np.empty((len(self.languages), len(words.distinct)), np.float32)
        for start in range(0, len(words.distinct), _WORDS_PER_LATTICE):
            chunk = slice(start, start + _WORDS_PER_LATTICE)
            lattice = Lattice(self.vocabulary, words.distinct[chunk])
            word_scores[:, chunk] = [
                lattice.log_likelihoods(row) for row in self.probabilities
            ]
        return np.column_stack(
            [words.sum_by_text(row[words.index]) for row in word_scores]
        )

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its posterior under a uniform prior."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        scores = np.concatenate(
            [self.log_likelihoods(texts[chunk]) for chunk in slices(texts)]
        )
        posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        )
        predicted = np.array(self.languages)[scores.argmax(axis=1)]
        return np.where(has_letter, predicted, UNDETERMINED), has_letter * posterior


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for label, texts in slices_by_label(batches):
        words = tokenize_words(texts)
        counts = np.bincount(words.index, minlength=len(words.distinct))
        labels = pa.repeat(label, len(counts))
        word_bytes = words.distinct.cast(pa.binary())
        yield pa.record_batch({"label": labels, "word": word_bytes, "count": counts})


def _run_em_step(
    model: LanguageModel, word_counts: DataFrame
) -> tuple[LanguageModel, float]:
    """Run an expectation-maximisation step; return the new model and the old log-likelihood."""
    model_bc = broadcast_model(word_counts.sparkSession, model)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_model = model_bc.value
        counts = np.zeros_like(current_model.probabilities)
        log_likelihood = 0.0
        for batch in batches:
            for label in batch["label"].unique():
                label_batch = batch.filter(pc.equal(batch["label"], label))
                language_id = current_model.languages.index(label.as_py())
                probabilities = current_model.probabilities[language_id]
                weights = label_batch["count"].to_numpy()
                lattice = Lattice(current_model.vocabulary, label_batch["word"])
                counts[language_id] += lattice.expected_counts(probabilities, weights)
                log_likelihood += lattice.log_likelihoods(probabilities) @ weights
        nonzero = np.nonzero(counts)
        yield pa.record_batch(
            {"language": nonzero[0], "piece": nonzero[1], "sum": counts[nonzero]}
        )
        yield pa.record_batch(
            {"language": [0], "piece": [_LOG_LIKELIHOOD_KEY], "sum": [log_likelihood]}
        )

    partial_sums = word_counts.mapInArrow(
        run_e_step, "language long, piece long, sum double"
    )
    totals = partial_sums.groupBy("language", "piece").agg(F.sum("sum")).toArrow()
    model_bc.unpersist()
    language_ids, piece_ids, sums = (column.to_numpy() for column in totals.columns)
    counts = np.zeros_like(model.probabilities)
    is_count = piece_ids != _LOG_LIKELIHOOD_KEY
    counts[language_ids[is_count], piece_ids[is_count]] = sums[is_count]
    discounted = (
        (1 - UNSEEN_PROBABILITY_MASS) * counts / counts.sum(axis=1, keepdims=True)
    )
    probabilities = discounted + UNSEEN_PROBABILITY_MASS / len(model.vocabulary)
    return replace(model, probabilities=probabilities), sums[~is_count].sum()


def fit_language_model(
    examples: DataFrame,
    vocabulary_file: str = "byte_bpe_multi_50k.tiktoken",
    *,
    label_column: str = "lang",
    text_column: str = "text",
    sample_bytes_per_language: int = 8 * 2**20,
    tolerance: float = 0.01,
) -> LanguageModel:
    """Fit piece probabilities by EM until the relative log-likelihood gain is within ``tolerance``.

    Trains on at most ``sample_bytes_per_language`` of deduplicated, untruncated texts. Null texts
    and labels are ignored, as are languages whose texts contain no letters.
    """
    vocabulary = Vocabulary.from_rank_file(resolve_tokenizer_file(vocabulary_file))
    labelled = examples.select(F.col(label_column).cast("string"), text_column)
    word_counts = checkpoint(
        bounded_sample(labelled.toDF("label", "text"), sample_bytes_per_language)
        .mapInArrow(_count_words, "label string, word binary, count long")
        .groupBy("label", "word")
        .agg(F.sum("count").alias("count"))
    )
    max_languages = MODEL_LIMIT_BYTES // (8 * len(vocabulary))
    labels = collect_if_within_limit(
        word_counts.select("label").distinct(), max_languages
    )
    if labels is None:
        raise ValueError(
            f"{label_column} has more than the {max_languages} languages that a model can hold"
        )
    uniform = np.full((len(labels), len(vocabulary)), 1 / len(vocabulary))
    model = LanguageModel(vocabulary, sorted(name for (name,) in labels), uniform)
    prev_log_likelihood = -np.inf
    while labels:
        model, log_likelihood = _run_em_step(model, word_counts)
        if log_likelihood - prev_log_likelihood <= tolerance * abs(log_likelihood):
            break
        prev_log_likelihood = log_likelihood
    return model


def with_language(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and its probability ``score``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties are broken by language name. Duplicate rows are preserved, and existing
    columns with these two names are overwritten.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    fields = ["lang_pred", "score"]

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(map(pa.array, model_bc.value.identify(texts))), fields
        )

    result_column = unique_column_name("identified", docs)
    predictions = with_column_evaluated_once(
        docs, result_column, identify(F.make_valid_utf8(text_column))
    )
    return predictions.withColumns(
        {field: F.col(result_column)[field] for field in fields}
    ).drop(result_column)
