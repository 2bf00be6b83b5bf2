"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The similarity of two sentences is the sum of the subsequence kernel over their word pairs. The
kernel is approximated with a few hundred landmark words (the Nyström method), which makes the
SVM linear and a sentence's margin a sum of per-word contributions. Punctuation inside a word is
dropped, spaced-out letters are joined, and the kernel tolerates inserted letters, so "i.d.i.o.t",
"i d i o t" and "idxiot" are all detected. Words are deduplicated within each sentence so that
repeating a harmless word cannot inflate the score.

A document is toxic if any of its sentences is. Scoring does not require a shuffle.
"""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    length,
    lit,
    transform,
    xxhash64,
)

from lapledger.llm.arrays import (
    flatten_lists,
    lists_to_matrix,
    matrix_to_lists,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    slices_by_weight,
    to_lists,
    to_struct,
)
from lapledger.llm.batches import make_arrow_udf
from lapledger.llm.frames import working_tables
from lapledger.llm.sentences import normalize_words, split_sentences, build_word_sets
from lapledger.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from lapledger.llm.svm import noisy_or_probability, calibrate, fit_svm, nystroem_map
from lapledger.llm.words import WordCache

_TOP_K_SENTENCES = 4
_STEM_LENGTH = 5
# Longer words are still scored but excluded from training, to limit what the driver collects.
_MAX_TRAINING_WORD_LENGTH = 40
# Thresholds for high-confidence toxic words: the minimum toxic fraction of sampled texts containing
# the word, and the minimum evidence. The evidence must also be at least half that of the top word.
_SURE_SHARE, _SURE_EVIDENCE = 0.97, 12


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence's margin is ``bias`` plus its words' kernel values times ``coefficients``."""

    kernel: SubsequenceKernel
    landmarks: list[str]
    coefficients: np.ndarray
    bias: float = -1.0
    slope: float = 4.0
    midpoint: float = 0.0

    def blame(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that maps normalized words to their margin contributions."""
        return LandmarkIndex(self.landmarks, self.kernel).weighted_sum(
            self.coefficients
        )

    def judge(self) -> Callable[[pa.Array], pa.StructArray]:
        """Return a function that maps texts to their score, top margins and most toxic sentence."""
        score_words, cache = self.blame(), WordCache()

        def predict(texts: pa.Array) -> pa.StructArray:
            words, word_offsets, sentence_offsets = split_sentences(texts)
            dict_encoded, set_offsets = build_word_sets(words, word_offsets)
            contributions = (
                cache.apply(score_words, dict_encoded.dictionary)
                .take(dict_encoded.indices)
                .to_numpy()
            )
            margins = row_sums(contributions, set_offsets) + self.bias
            text_indices = offsets_to_row_indices(sentence_offsets)
            order = np.lexsort((-margins, text_indices))
            rank = concat_ranges(0, np.diff(sentence_offsets))
            is_top_k = rank < _TOP_K_SENTENCES
            top_margins = np.full((len(texts), _TOP_K_SENTENCES), -np.inf)
            top_margins[text_indices[is_top_k], rank[is_top_k]] = margins[
                order[is_top_k]
            ]
            worst_indices = pa.array(
                np.append(order, 0)[sentence_offsets[:-1]],
                mask=np.diff(sentence_offsets) == 0,
            )
            return to_struct(
                score=noisy_or_probability(top_margins, self.slope, self.midpoint),
                margins=matrix_to_lists(top_margins),
                worst_sentence=to_lists(words, word_offsets).take(worst_indices),
            )

        return predict


def _predict_toxicity(model: ToxicityModel) -> Column:
    schema = "score double, margins array<double>, worst_sentence array<string>"
    return make_arrow_udf(model.judge, schema, 3 << 20)("text")


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and ``worst_sentence``, the most toxic sentence.

    Scores depend only on ``text``, and every sentence is evaluated. If a text is null or has no
    words, or ``model`` is ``None``, the score is 0 and ``worst_sentence`` is null. Ties go to the
    first sentence. All rows are preserved, and existing columns with these names are overwritten.
    """
    if model is None:
        return docs.withColumns(
            {"score": lit(0.0), "worst_sentence": lit(None).cast("string")}
        )
    prediction = _predict_toxicity(model)
    worst_sentence = array_join(prediction.worst_sentence, " ")
    return docs.withColumns(
        {"score": prediction.score, "worst_sentence": worst_sentence}
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 4000,
    n_landmarks: int = 256,
    n_passes: int = 3,
    cost: float = 2.0,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel | None:
    """Train on ``doc_id, text`` and ``doc_id, toxic``; texts may be sentences or documents.

    The SVM is fitted on at most ``max_per_class`` texts per class, sampled by a hash of their ids.
    Each text is represented by its most toxic sentence, which inherits its label. Since that choice
    depends on the model, sentence selection and fitting alternate for ``n_passes``, and clean
    sentences from earlier passes are retained as hard negatives. The initial ``n_landmarks`` are
    the words most associated with toxic texts; each later pass adds a quarter as many false
    positive words.

    Null labels and ids are ignored. An id is toxic if any of its labels is, and if several texts
    share an id, the first in code-point order is used. Returns ``None`` if either class has no
    texts or no word discriminates between the classes.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    with working_tables(docs.sparkSession) as materialize:
        doc_labels = materialize(doc_labels)
        sample = materialize(_sample_per_class(docs, doc_labels, max_per_class))
        sample_counts = dict(sample.groupBy("toxic").count().collect())
        if len(sample_counts) < 2 or not (
            toxic_terms := _find_toxic_terms(sample, sample_counts, n_landmarks, kernel)
        ):
            return None
        evidence = np.array([row.evidence for row in toxic_terms])
        model = ToxicityModel(
            kernel, [row.term for row in toxic_terms], evidence / evidence.max()
        )
        total_counts = dict(doc_labels.groupBy("toxic").count().collect())
        # Toxic texts are sampled at a higher rate than clean ones, so downweight them to match.
        toxic_weight = (
            total_counts[True]
            / sample_counts[True]
            / (total_counts[False] / sample_counts[False])
        )
        synthetic_examples = _build_synthetic_examples(toxic_terms)
        # Balance the one-word examples with an empty sentence, or short sentences would look toxic.
        clean_examples = {"": synthetic_examples.total() + 1.0}
        for pass_index in range(n_passes):
            worst_sentences = _find_most_toxic_sentences(sample, model)
            clean_examples = dict.fromkeys(worst_sentences[False], 1.0) | clean_examples
            toxic_examples = (
                dict.fromkeys(worst_sentences[True], toxic_weight) | synthetic_examples
            )
            new_landmarks = (
                _find_false_positive_words(
                    worst_sentences[False], model, n_landmarks // 4
                )
                if pass_index
                else []
            )
            model = fit_sentences(
                toxic_examples,
                clean_examples,
                [*model.landmarks, *new_landmarks],
                kernel,
                cost,
            )
        return _calibrate_model(model, sample, toxic_weight)


def fit_sentences(
    toxic_examples: Mapping[str, float],
    clean_examples: Mapping[str, float],
    landmarks: list[str],
    kernel: SubsequenceKernel,
    cost: float,
) -> ToxicityModel:
    """Fit the SVM on weighted sentences, using Nyström features from the landmark words."""
    index = LandmarkIndex(landmarks, kernel)
    projection = nystroem_map(index.similarities(pa.array(landmarks)))
    word_lists = pc.split_pattern(
        pa.array([*toxic_examples, *clean_examples], pa.string()), " "
    )
    features = np.empty((len(word_lists), projection.shape[1]), np.float32)
    for batch_slice in slices_by_weight(word_lists.value_lengths().to_numpy(), 1 << 13):
        dict_encoded, offsets = build_word_sets(*flatten_lists(word_lists[batch_slice]))
        similarities = index.similarities(dict_encoded.dictionary)[dict_encoded.indices]
        features[batch_slice] = row_sums(similarities, offsets) @ projection
    costs = cost * np.array([*toxic_examples.values(), *clean_examples.values()])
    weights, bias = fit_svm(
        features, np.arange(len(word_lists)) < len(toxic_examples), costs
    )
    return ToxicityModel(kernel, landmarks, projection @ weights, bias)


def _sample_per_class(
    docs: DataFrame, doc_labels: DataFrame, max_per_class: int
) -> DataFrame:
    toxic_labels, clean_labels = (
        doc_labels.where(condition).orderBy(xxhash64("doc_id")).limit(max_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    texts = docs.select("doc_id", "text").join(
        broadcast(toxic_labels.union(clean_labels)), "doc_id"
    )
    return texts.dropna().groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))


def _find_toxic_terms(
    sample: DataFrame,
    sample_counts: dict[bool, int],
    n_words: int,
    kernel: SubsequenceKernel,
) -> list[Row]:
    """Return the words most associated with toxic texts as ``term, k, n, evidence`` rows.

    Each ``term`` occurs in ``n`` texts, of which ``k`` are toxic. ``evidence`` is a log-likelihood
    ratio, boosted by that of the word's stem so that rare words can still rank.
    """

    def extract_words(texts: pa.Array) -> pa.Array:
        words, word_offsets, sentence_offsets = split_sentences(texts)
        return to_lists(
            normalize_words(words).dictionary_decode(), word_offsets[sentence_offsets]
        )

    def score_toxic_terms(terms: Column) -> DataFrame:
        counts = texts.select("toxic", explode(array_distinct(terms)).alias("term"))
        counts = counts.groupBy("term").agg(
            count_if("toxic").alias("k"), count("*").alias("n")
        )
        base_rate = sample_counts[True] / sum(sample_counts.values())
        llr_expr = f"k * ln(k / n / {base_rate}) + (n - k) * ln(greatest(n - k, 1) / n / {1 - base_rate})"
        return counts.where(f"k > n * {base_rate}").withColumn("ratio", expr(llr_expr))

    words = make_arrow_udf(lambda: extract_words, "array<string>")("text")
    texts = sample.select("toxic", words.alias("words"))
    stem_scores = score_toxic_terms(
        transform("words", lambda word: word.substr(1, _STEM_LENGTH))
    )
    term_scores = (
        score_toxic_terms(col("words"))
        .where(
            length("term").between(max(kernel.length - 2, 1), _MAX_TRAINING_WORD_LENGTH)
        )
        .withColumn("stem", col("term").substr(1, _STEM_LENGTH))
        .join(
            stem_scores.selectExpr("term AS stem", "ratio AS of_stem"), "stem", "left"
        )
        .selectExpr(
            "term", "k", "n", "ratio + sqrt(greatest(ratio * of_stem, 0)) AS evidence"
        )
    )
    return term_scores.orderBy(desc("evidence"), "term").limit(n_words).collect()


def _build_synthetic_examples(
    toxic_terms: list[Row], max_repeats: int = 200
) -> Counter[str]:
    """Build one-word examples from high-confidence toxic words, with and without an extra letter.

    Without these, a word that always co-occurs with a more toxic one would never be learned.
    """
    rng, examples = Random(0), Counter()
    for word, n_toxic, n_texts, evidence in toxic_terms:
        if (
            evidence >= max(_SURE_EVIDENCE, toxic_terms[0].evidence / 2)
            and n_toxic >= _SURE_SHARE * n_texts
        ):
            for _ in range(min(2 * n_toxic, max_repeats)):
                position = rng.randint(0, len(word))
                examples.update(
                    [
                        word,
                        word[:position] + rng.choice(ascii_lowercase) + word[position:],
                    ]
                )
    return examples


def _find_most_toxic_sentences(
    sample: DataFrame, model: ToxicityModel
) -> dict[bool, list[str]]:
    """Return the most toxic sentence of each text, grouped by label."""
    words = F.filter(
        _predict_toxicity(model).worst_sentence,
        lambda w: length(w) <= _MAX_TRAINING_WORD_LENGTH,
    )
    rows = sample.select("toxic", array_join(words, " ").alias("sentence")).collect()
    return {
        label: sorted(
            sentence or "" for is_toxic, sentence in rows if is_toxic == label
        )
        for label in (False, True)
    }


def _find_false_positive_words(
    clean_sentences: list[str], model: ToxicityModel, n_words: int
) -> list[str]:
    """Return the non-landmark words that contribute most to the margins of clean sentences."""
    counts = Counter(
        normalize_words(pa.array(" ".join(clean_sentences).split(" "))).to_pylist()
    )
    words = sorted(counts.keys() - set(model.landmarks))
    contributions = model.blame()(pa.array(words, pa.string())).to_numpy()
    weighted_contributions = contributions * np.sqrt([counts[word] for word in words])
    return [
        words[i] for i in np.argsort(-weighted_contributions, kind="stable")[:n_words]
    ]


def _calibrate_model(
    model: ToxicityModel, sample: DataFrame, toxic_weight: float
) -> ToxicityModel:
    """Fit the sigmoid parameters that convert a text's top sentence margins into its score."""
    predictions = sample.select(
        "doc_id", "toxic", _predict_toxicity(model).margins.alias("margins")
    )
    predictions = predictions.toArrow().sort_by("doc_id")
    margins = lists_to_matrix(predictions["margins"].combine_chunks())
    is_toxic = predictions["toxic"].to_numpy()
    slope, midpoint = calibrate(margins, is_toxic, np.where(is_toxic, toxic_weight, 1))
    return replace(model, slope=slope, midpoint=midpoint)
