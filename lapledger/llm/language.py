"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text. The model is a matrix of log probabilities,
with one row per language and one column per hash bucket. It is broadcast, and each batch of texts
is scored by multiplying its sparse count matrix by the model matrix. Texts are never shuffled.
"""

import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from lapledger.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
    to_struct,
)
from lapledger.llm.batches import make_arrow_udf, flat_map
from lapledger.llm.frames import with_fields

UNDETERMINED = "und"

_SEPARATOR_CODE_POINT = ord(" ")
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_SLICE_BYTES = 1 << 19


class _NgramCounts(NamedTuple):
    """A sparse text-by-bucket count matrix in CSR format."""

    buckets: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points and row offsets, collapsing each run of non-letters to a space.

    Each text is padded with a space on both ends so that n-grams capture word boundaries.
    """
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets(np.fromiter(map(len, padded), np.int64))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    frequencies = np.bincount(code_points)
    translation_table = np.full(len(frequencies), _SEPARATOR_CODE_POINT, np.uint32)
    for code_point in np.flatnonzero(frequencies).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            translation_table[code_point] = ord(chr(code_point).lower()[0])
    code_points = translation_table[code_points]
    keep_mask = code_points != _SEPARATOR_CODE_POINT
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    return code_points[keep_mask], lengths_to_offsets(
        row_sums(keep_mask.astype(np.int32), offsets)
    )


def _count_ngrams(texts: pa.Array, max_order: int, bucket_bits: int) -> _NgramCounts:
    code_points, offsets = _extract_letters(texts)
    cell_dtype = np.promote_types(
        np.min_scalar_type(len(texts) << bucket_bits), np.uint32
    )
    row_starts = np.arange(len(texts) + 1, dtype=cell_dtype) << bucket_bits
    rows = np.repeat(row_starts[:-1], np.diff(offsets))
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    cells = []
    for shift in range(max_order):
        hashes = hashes[:-1]
        hashes = ((hashes ^ (hashes >> 15)) + code_points[shift:]) * _GOLDEN_RATIO_32
        within_text = rows[: len(hashes)] == rows[shift:]
        cells.append((rows[shift:] | hashes >> (32 - bucket_bits))[within_text])
    cells = np.sort(np.concatenate(cells))
    run_offsets = find_run_offsets(cells)
    cells = cells[run_offsets[:-1]]
    buckets = (cells & ((1 << bucket_bits) - 1)).astype(np.int64)
    return _NgramCounts(
        buckets, np.diff(run_offsets), np.searchsorted(cells, row_starts)
    )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes log priors and n-gram log probabilities, with languages in code-point order."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int
    bucket_bits: int

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        buckets, counts, offsets = _count_ngrams(
            texts, self.max_order, self.bucket_bits
        )
        log_likelihoods = [
            row_sums(row[buckets] * counts, offsets) for row in self.log_probabilities
        ]
        log_joint = np.column_stack(log_likelihoods) + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        predictions = pa.array(self.languages).take(log_joint.argmax(axis=1))
        return to_struct(lang_pred=predictions, score=posterior)


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def train_language_model(
    docs: DataFrame,
    max_order: int = 3,
    bucket_bits: int = 17,
    smoothing: float = 0.01,
    max_languages: int = 256,
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

    Rows are not deduplicated. If no row qualifies, the model has no languages. The model uses
    ``4 * 2 ** bucket_bits`` bytes per language regardless of corpus size. Raises ``ValueError`` if
    there are more than ``max_languages`` distinct labels.
    """
    labelled_df = docs.where(col("lang").isNotNull() & _has_letter())
    labelled_df = labelled_df.select(col("lang").cast("string"), "text")
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"there are more than {max_languages} different languages")
    languages = sorted(doc_counts)

    def count_batch(labels: pa.Array, texts: pa.Array) -> Iterator[pa.StructArray]:
        buckets, counts, offsets = _count_ngrams(texts, max_order, bucket_bits)
        label_ids = (
            pc.index_in(labels, pa.array(languages, labels.type))
            .to_numpy()
            .astype(np.int64)
        )
        cells = label_ids[offsets_to_row_indices(offsets)] << bucket_bits | buckets
        encoded = pa.array(cells).dictionary_encode()
        yield to_struct(cell=encoded.dictionary, n=np.bincount(encoded.indices, counts))

    totals = (
        flat_map(labelled_df, count_batch, "cell long, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.full((len(languages), 1 << bucket_bits), smoothing)
    counts.flat[totals[0].to_numpy()] += totals[1].to_numpy()
    log_probabilities = np.log(
        counts / counts.sum(axis=1, keepdims=True), dtype=np.float32
    )
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(
        languages, log_priors, log_probabilities, max_order, bucket_bits
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not model.languages:
        return undetermined
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    return_type = "lang_pred string, score double"
    predict = make_arrow_udf(
        lambda: LanguageModel(**broadcast_model.value).predict,
        return_type,
        _SLICE_BYTES,
    )
    return when(_has_letter(), predict("text")).otherwise(undetermined)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, based only on the full ``text``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the first language in code-point order. All rows are preserved, including
    duplicates; existing ``lang_pred`` and ``score`` columns are replaced.
    """
    return with_fields(docs, _predict_language(docs, model))


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Filter to rows classified as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Texts that are null or have no letters
    are always dropped. A model with no languages cannot classify, so all other rows are kept.
    """
    docs = docs.where(_has_letter())
    if not model.languages:
        return docs
    prediction = _predict_language(docs, model)
    allowed_languages = list(model.languages if languages is None else languages)
    return docs.where(
        prediction.lang_pred.isin(allowed_languages) & (prediction.score >= min_score)
    )
