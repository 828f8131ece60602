"""Toxicity scoring with a subsequence-kernel support vector machine trained on labelled sentences.

A sentence's score is the maximum over its terms, so the model is trained as a multiple-instance SVM (Andrews
et al., 2002): each sentence is represented by its witness, the highest-scoring term. The kernel matches
subsequences, so it detects toxic terms obfuscated with inserted characters. Logistic regression then
calibrates the margins of a document's sentences into a probability. There is no built-in word list.

Terms are words and concatenated bigrams, since a toxic term may be split by a space or consist of two benign words.
"""

import random
from collections.abc import Callable
from copy import copy
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from ridecast.llm.arrays import (
    BoundedCache,
    sizes_to_offsets,
    count_per_segment,
    flatten_bytes,
    sizes_to_row_indices,
    mark_run_starts,
)
from ridecast.llm.batches import Columns, add_computed_columns
from ridecast.llm.subsequence_svm import SubsequenceKernel, SubsequenceSvm, fit_svm
from ridecast.llm.tables import workspace
from ridecast.llm.words import Words

# Longer terms are scored over overlapping windows of this many characters.
_MAX_TERM_LENGTH = 32

# Assumed probability that a text containing an insult is toxic, and log-odds thresholds for common and rare insults.
_INSULT_PURITY = 0.97
_INSULT_LOG_ODDS = 8.0
_RARE_INSULT_LOG_ODDS = 11.0

_MINING_STEPS = 2
_HARD_TERMS_PER_STEP = 1200
_DISGUISES_PER_INSULT = 6
_DISGUISE_COST = 0.1

# The SVM is refitted with the bigrams whose margin exceeds this threshold after the first fit.
_HARD_PAIR_MARGIN = -0.5

_PAIRS_PER_BATCH = 2**15


@dataclass(frozen=True)
class ToxicityModel:
    """A term-level SVM and the logistic calibration weights for the output of ``_compute_document_features``."""

    svm: SubsequenceSvm
    calibration: tuple[float, ...]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 4000,
    max_bytes: int = 8 * 2**20,
    n_landmarks: int = 512,
    cost: float = 4.0,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Train on the sentences or documents labelled in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Training uses a deterministic random sample of complete texts: at most ``max_texts`` and ``max_bytes`` per
    class. All sentences of a clean text are labelled clean. A sentence of a toxic text is labelled toxic if
    it contains a term significantly associated with toxic texts.

    Labels with a null id or value, or with no matching text, are ignored. Conflicting labels resolve to toxic.
    Texts are deduplicated. If either class is missing, nothing is learned and scores are near the label mean.
    """
    sample = _sample_training_data(docs, labels, max_texts, max_bytes)
    sample = sample.take(_deduplicate_by_minhash(sample["text"].combine_chunks()))
    sentences = Sentences(sample["text"].combine_chunks())
    is_toxic = sample["toxic"].to_numpy()
    bigrams = Bigrams(sentences)
    words = sentences.vocabulary.to_pylist()
    word_evidence, bigram_evidence = _compute_term_evidence(
        sentences, bigrams, is_toxic
    )

    def fit(is_selected: np.ndarray) -> SubsequenceSvm:
        evidence = np.concatenate([word_evidence, bigram_evidence[is_selected]])
        return _fit_sentence_svm(
            bigrams.among_words(is_selected),
            is_toxic,
            evidence,
            kernel,
            n_landmarks,
            cost,
        )

    svm = fit(bigram_evidence >= 1)
    is_hard = (
        bigrams.margins_above(
            _HARD_PAIR_MARGIN, svm, _compute_term_margins(svm.margins, words)
        )
        > _HARD_PAIR_MARGIN
    )
    svm = fit((bigram_evidence >= 1) | is_hard)
    scored = _with_toxic_pairs(bigrams, svm, _compute_term_margins(svm.margins, words))
    return ToxicityModel(
        svm, _fit_logistic(_compute_document_features(*scored), is_toxic)
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the toxicity probability) and ``n_toxic_sentences``, computed from ``text`` only.

    A text that is null or has no words scores 0, and long texts are not truncated. Rows are processed
    independently, regardless of id. Existing output columns are overwritten and other columns are preserved.
    Empty input gives empty output. No shuffle is required.
    """
    sanitized = docs.withColumn("text", make_valid_utf8("text"))
    return add_computed_columns(
        sanitized, partial(_score_texts, model), "score double, n_toxic_sentences long"
    )


class Sentences:
    """Texts split into sentences of terms: lowercased words with non-letter characters removed.

    Three or more consecutive single characters are merged as one spaced-out word. ``terms`` holds indices into
    ``vocabulary``. Sentence ``i`` starts at term ``bounds[i]``, and text ``j`` starts at sentence ``text_bounds[j]``.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        is_sentence_start = np.zeros(len(words) + 1, bool)
        is_sentence_start[1:] = words.bytes_in("[.!?]")[words.ends - 1]
        is_sentence_start[np.searchsorted(words.starts, words.line_starts)] = True

        char_counts = pc.utf8_length(words.take().view(pa.large_string())).to_numpy()
        sizes = char_counts - words.bytes_in("[.!?,;:]")[words.ends - 1]
        follows_single = np.zeros(len(words) + 1, bool)
        follows_single[1:-1] = (
            (sizes[:-1] == 1) & (sizes[1:] == 1) & ~is_sentence_start[1:-1]
        )
        joins_prev = follows_single & (
            np.roll(follows_single, 1) | np.roll(follows_single, -1)
        )
        raw_terms = words.slices(
            words.starts[~joins_prev[:-1]], words.ends[~joins_prev[1:]]
        ).dictionary_encode()

        lowercased = pc.utf8_lower(raw_terms.dictionary.view(pa.large_string()))
        terms = pc.replace_substring_regex(
            lowercased, r"[^\pL\pM]+", ""
        ).dictionary_encode()
        self.vocabulary = terms.dictionary
        self.terms = terms.indices.take(raw_terms.indices).to_numpy()
        self.bounds = np.flatnonzero(is_sentence_start[~joins_prev])
        self.text_bounds = np.searchsorted(
            np.flatnonzero(is_sentence_start), words.bounds
        )

    def margins(self, term_scores: np.ndarray) -> np.ndarray:
        """Return the maximum term score in each sentence."""
        return np.maximum.reduceat(term_scores[self.terms], self.bounds[:-1])

    def witnesses(self, term_scores: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of the highest-scoring term in each sentence."""
        order = np.argsort(term_scores, kind="stable")
        return order[self.margins(np.argsort(order))]


class Bigrams:
    """Concatenated pairs of adjacent words within each sentence.

    Bigram ``i`` is ``vocabulary[terms[i]]``, and its second word is at index ``places[i]`` in the sentences' terms.
    """

    def __init__(self, sentences: Sentences):
        self._sentences = sentences
        words = sentences.vocabulary
        self.places = np.delete(np.arange(len(sentences.terms)), sentences.bounds[:-1])
        codes = (
            sentences.terms[self.places - 1].astype(np.int64) * len(words)
            + sentences.terms[self.places]
        )
        codes = pa.array(codes).dictionary_encode()
        self.terms = codes.indices.to_numpy()
        self._halves = np.divmod(codes.dictionary.to_numpy(), len(words))
        self.vocabulary = pc.binary_join_element_wise(
            *map(words.take, self._halves), pa.scalar("", words.type)
        )

    def margins_above(
        self, floor: float, svm: SubsequenceSvm, word_margins: np.ndarray
    ) -> np.ndarray:
        """Return each bigram's margin if it exceeds ``floor`` and both of its words' margins, otherwise ``floor``."""
        margins = np.full(len(self.vocabulary), floor, np.float64)
        for start in range(0, len(margins), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            bigrams = self.vocabulary[batch].to_numpy(zero_copy_only=False)
            thresholds = np.maximum(
                *(word_margins[word_ids[batch]] for word_ids in self._halves)
            ).clip(min=floor)
            candidates = np.flatnonzero(
                _compute_term_margins(svm.ceilings, bigrams.tolist()) > thresholds
            )
            exact_margins = _compute_term_margins(
                svm.margins, bigrams[candidates].tolist()
            )
            margins[start + candidates] = np.where(
                exact_margins > thresholds[candidates], exact_margins, floor
            )
        return margins

    def among_words(self, is_selected: np.ndarray) -> Sentences:
        """Return a copy of the sentences with the selected bigrams added as terms and appended to the vocabulary."""
        sentences = copy(self._sentences)
        selected_ids = np.flatnonzero(is_selected)
        is_used = is_selected[self.terms]
        new_term_ids = len(sentences.vocabulary) + np.searchsorted(
            selected_ids, self.terms[is_used]
        )
        sentences.vocabulary = pa.concat_arrays(
            [sentences.vocabulary, self.vocabulary.take(selected_ids)]
        )
        sentences.terms = np.insert(sentences.terms, self.places[is_used], new_term_ids)
        sentences.bounds = sentences.bounds + np.searchsorted(
            self.places[is_used], sentences.bounds
        )
        return sentences


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> pa.Table:
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max(col("toxic").cast("int")) > 0).alias("toxic")
    )
    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    with workspace(docs.sparkSession) as materialize:
        doc_labels = materialize(
            doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
        )
        toxic, clean = (
            doc_labels.filter(col("toxic") == value) for value in (True, False)
        )
        class_samples = [
            df.orderBy(xxhash64("doc_id")).limit(max_texts) for df in (toxic, clean)
        ]
        sample = texts.join(
            broadcast(class_samples[0].union(class_samples[1])), "doc_id"
        )
        sample = materialize(
            sample.withColumns(
                {"draw": xxhash64("doc_id", "text"), "size": octet_length("text")}
            )
        )
        running_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("draw"))
        sizes = sample.filter(col("size").between(1, max_bytes)).select(
            "draw", running_bytes.alias("bytes_so_far")
        )
        capped_sample = sample.join(
            broadcast(sizes.filter(col("bytes_so_far") <= max_bytes)), "draw", "semi"
        )
        return capped_sample.select("draw", "text", "toxic").toArrow().sort_by("draw")


def _deduplicate_by_minhash(texts: pa.Array) -> np.ndarray:
    """Return the index of one text per 8-gram MinHash.

    Without deduplication, benign words in a heavily duplicated toxic text would be learned as toxic.
    """
    words = Words(texts)
    _, ngram_hashes = words.windows(8)
    dedup_keys = [
        ngram_hashes[start:end].min() if end > start else text
        for (start, end), text in zip(
            pairwise(sizes_to_offsets(words.window_counts(8))), texts
        )
    ]
    return np.array(
        sorted({key: index for index, key in enumerate(dedup_keys)}.values()), np.int64
    )


def _compute_term_evidence(
    sentences: Sentences, bigrams: Bigrams, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Score each word and bigram by its association with toxic texts. A score of at least 1 marks a toxic term.

    A second pass compares only the toxic texts that contain no such word against the clean texts. This
    finds rarer toxic terms, such as those in low-resource languages, and those made of two benign words.
    """

    def get_postings(
        ngrams: Sentences | Bigrams, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        vocab_size = len(ngrams.vocabulary)
        keys = np.sort(
            sizes_to_row_indices(np.diff(offsets)) * vocab_size + ngrams.terms
        )
        return *np.divmod(keys[mark_run_starts(keys)], vocab_size), vocab_size

    def log_odds(
        is_positive: np.ndarray, texts: np.ndarray, terms: np.ndarray, vocab_size: int
    ) -> np.ndarray:
        clean_freq = np.bincount(terms[~is_toxic[texts]], minlength=vocab_size)
        toxic_freq = np.bincount(terms[is_positive[texts]], minlength=vocab_size)
        prior = min(
            (toxic_freq.sum() + 1) / (toxic_freq.sum() + clean_freq.sum() + 2), 0.9
        )
        return toxic_freq * np.log(_INSULT_PURITY / prior) + clean_freq * np.log(
            (1 - _INSULT_PURITY) / (1 - prior)
        )

    offsets = sentences.bounds[sentences.text_bounds]
    word_postings = get_postings(sentences, offsets)
    bigram_postings = get_postings(bigrams, np.searchsorted(bigrams.places, offsets))
    evidence = log_odds(is_toxic, *word_postings)
    max_log_odds = max(
        evidence.max(initial=0), log_odds(is_toxic, *bigram_postings).max(initial=0)
    )
    evidence /= np.clip(max_log_odds / 2, 1e-9, _INSULT_LOG_ODDS)
    texts, words, _ = word_postings
    is_unexplained = is_toxic & (
        np.bincount(texts[evidence[words] >= 1], minlength=len(is_toxic)) == 0
    )
    word_scores, bigram_scores = (
        log_odds(is_unexplained, *postings) / _RARE_INSULT_LOG_ODDS
        for postings in (word_postings, bigram_postings)
    )
    return np.maximum(evidence, word_scores), bigram_scores


def _fit_sentence_svm(
    sentences: Sentences,
    is_toxic: np.ndarray,
    evidence: np.ndarray,
    kernel: SubsequenceKernel,
    n_landmarks: int,
    cost: float,
) -> SubsequenceSvm:
    """Fit the SVM with hard negative mining: each round adds the witnesses of the highest-scoring clean sentences."""
    in_toxic_text = np.repeat(is_toxic, np.diff(sentences.text_bounds))
    is_positive = in_toxic_text & (sentences.margins(evidence) >= 1)
    if in_toxic_text.all() or not is_positive.any():
        return SubsequenceSvm(kernel, (), (), -1.0)

    vocabulary = sentences.vocabulary.to_numpy(zero_copy_only=False)
    toxic_counts = np.bincount(sentences.witnesses(evidence)[is_positive])
    toxic_ids = np.argsort(-toxic_counts, kind="stable")[
        : np.count_nonzero(toxic_counts)
    ]
    toxic_landmarks = vocabulary[toxic_ids[: n_landmarks // 2]].tolist()
    variants = _generate_insertion_variants(toxic_landmarks)
    toxic_costs = np.concatenate(
        [np.sqrt(toxic_counts[toxic_ids]), np.full(len(variants), _DISGUISE_COST)]
    )

    svm = SubsequenceSvm(
        kernel, tuple(toxic_landmarks), (1.0,) * len(toxic_landmarks), 0.0
    )
    clean_counts = np.zeros(len(vocabulary), np.int64)
    hardness = np.zeros(len(vocabulary))
    for _ in range(_MINING_STEPS):
        margins = _compute_term_margins(svm.margins, vocabulary.tolist())
        witness_counts = np.bincount(
            sentences.witnesses(margins)[~in_toxic_text], minlength=len(vocabulary)
        )
        candidates = np.flatnonzero(witness_counts)
        hard_negatives = candidates[
            np.argsort(-margins[candidates], kind="stable")[:_HARD_TERMS_PER_STEP]
        ]
        most_frequent = candidates[
            np.argsort(-witness_counts[candidates], kind="stable")[
                : _HARD_TERMS_PER_STEP // 4
            ]
        ]
        for term_ids in (hard_negatives, most_frequent):
            clean_counts[term_ids] = np.maximum(
                clean_counts[term_ids], witness_counts[term_ids]
            )
        hardness[hard_negatives] += 1 / np.arange(1, len(hard_negatives) + 1)

        clean_ids = np.flatnonzero(clean_counts)
        clean_ids = clean_ids[np.argsort(-hardness[clean_ids], kind="stable")]
        landmarks = [*toxic_landmarks, *vocabulary[clean_ids]][:n_landmarks]
        terms = [*vocabulary[toxic_ids], *variants, *vocabulary[clean_ids]]
        labels = np.repeat([1.0, -1.0], [len(toxic_costs), len(clean_ids)])
        svm = fit_svm(
            kernel,
            landmarks,
            terms,
            labels,
            cost * np.concatenate([toxic_costs, np.sqrt(clean_counts[clean_ids])]),
        )
    return svm


def _generate_insertion_variants(terms: list[str]) -> list[str]:
    """Augment toxic terms by inserting one random letter, so the SVM learns how much variation to tolerate."""
    rng = random.Random(0)
    letters = sorted(set("".join(terms)))
    insertions = [
        (term, rng.randint(1, len(term)))
        for term in terms
        if term
        for _ in range(_DISGUISES_PER_INSULT)
    ]
    return [
        term[:position] + rng.choice(letters) + term[position:]
        for term, position in insertions
    ]


def _compute_term_margins(
    score_fn: Callable[[list[str]], np.ndarray], terms: list[str]
) -> np.ndarray:
    stride = _MAX_TERM_LENGTH // 2
    margins = score_fn([term[:_MAX_TERM_LENGTH] for term in terms])
    long_indices = np.flatnonzero(
        np.fromiter(map(len, terms), np.int64, len(terms)) > _MAX_TERM_LENGTH
    )
    window_starts = [
        (i, start)
        for i in long_indices
        for start in range(stride, len(terms[i]) - stride, stride)
    ]
    windows = [terms[i][start : start + _MAX_TERM_LENGTH] for i, start in window_starts]
    np.maximum.at(
        margins, np.array([i for i, _ in window_starts], np.int64), score_fn(windows)
    )
    return margins


def _with_toxic_pairs(
    bigrams: Bigrams, svm: SubsequenceSvm, word_margins: np.ndarray
) -> tuple[Sentences, np.ndarray]:
    """Add toxic bigrams that score higher than both of their words. Return the sentences and all term margins."""
    bigram_margins = bigrams.margins_above(0, svm, word_margins)
    return bigrams.among_words(bigram_margins > 0), np.concatenate(
        [word_margins, bigram_margins[bigram_margins > 0]]
    )


def _compute_document_features(
    sentences: Sentences, term_margins: np.ndarray
) -> np.ndarray:
    """Return per-text features: an intercept, the top two margins and the square root of the toxic sentence ratio."""
    margins = term_margins[sentences.terms]
    candidates = np.flatnonzero(margins > -1)
    offsets = np.searchsorted(candidates, sentences.bounds[sentences.text_bounds])
    counts = np.diff(offsets)
    sorted_margins = np.append(
        margins[candidates][
            np.lexsort([-margins[candidates], sizes_to_row_indices(counts)])
        ].clip(max=1),
        [-1, -1],
    )
    top_margins = [
        np.where(counts > rank, sorted_margins[offsets[:-1] + rank] + 1, 0)
        for rank in range(2)
    ]
    toxic_ratio = _count_toxic_sentences(sentences, term_margins) / np.diff(
        sentences.text_bounds
    ).clip(min=1)
    return np.column_stack(
        [np.ones(len(toxic_ratio)), *top_margins, np.sqrt(toxic_ratio)]
    )


def _count_toxic_sentences(
    sentences: Sentences, term_margins: np.ndarray
) -> np.ndarray:
    return count_per_segment(sentences.margins(term_margins) > 0, sentences.text_bounds)


def _fit_logistic(
    features: np.ndarray, is_toxic: np.ndarray, l2_penalty: float = 0.1
) -> tuple[float, ...]:
    """Fit Platt scaling weights with smoothed targets, using Newton's method."""
    n_toxic = np.count_nonzero(is_toxic)
    n_clean = np.count_nonzero(~is_toxic)
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = _logistic(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + l2_penalty * np.eye(
            len(weights)
        )
        weights += np.linalg.solve(
            hessian, features.T @ (targets - probs) - l2_penalty * weights
        )
    return tuple(weights.tolist())


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@lru_cache(maxsize=1)
def _get_margin_cache(svm: SubsequenceSvm) -> BoundedCache:
    def compute_margins(terms: list[bytes]) -> list[bytes]:
        return (
            _compute_term_margins(svm.margins, [term.decode() for term in terms])
            .view("V8")
            .tolist()
        )

    return BoundedCache(compute_margins)


def _score_texts(model: ToxicityModel, texts: pa.Array) -> Columns:
    sentences = Sentences(texts)
    word_margins = flatten_bytes(_get_margin_cache(model.svm)(sentences.vocabulary))[
        0
    ].view(np.float64)
    sentences, term_margins = _with_toxic_pairs(
        Bigrams(sentences), model.svm, word_margins
    )
    scores = _logistic(
        _compute_document_features(sentences, term_margins)
        @ np.array(model.calibration)
    )
    return np.where(
        np.diff(sentences.text_bounds) > 0, scores, 0
    ), _count_toxic_sentences(sentences, term_margins)
