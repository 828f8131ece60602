"""Tests for toxicity scoring. The insulting sentences are synthetic test data."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ridecast.llm.subsequence_svm import SubsequenceKernel, fit_svm
from ridecast.llm.toxicity import Sentences, fit_toxicity_model, with_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.rows import make_df

INSULTS = ["nitwit", "blockhead", "scoundrel", "dimwitted"]


def make_labels_df(spark, rows: list[tuple]):
    return make_df(spark, {"doc_id": "bigint", "toxic": "bigint"}, rows)


def make_sentence(seed: int, insult: str = "") -> str:
    return f"{generate_text(seed, 4)[:-1]} {insult} {generate_text(-seed, 4)}"


def score_toxicity(spark, model, texts: list) -> list[float]:
    return [
        row.score
        for row in sorted(
            with_toxicity(documents(spark, texts), model).drop("text").collect()
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_sentence(seed, random.Random(seed).choice(INSULTS) * (seed % 4 == 0))
        for seed in range(400)
    ]
    return fit_toxicity_model(
        documents(spark, texts),
        make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(400)]),
    )


def test_kernel_matches_brute_force():
    kernel = SubsequenceKernel()
    strings = ["banana", "bandana", "ñandú", "a", "nnnnnn"]

    def build_feature_vector(string: str) -> Counter:
        padded, weights = f"^{string}$", Counter()
        for positions in (
            indices
            for size in kernel.lengths
            for indices in combinations(range(len(padded)), size)
        ):
            if (
                gap := positions[-1] - positions[0] + 1 - len(positions)
            ) <= kernel.max_gap:
                weights["".join(padded[position] for position in positions)] += (
                    kernel.decay**gap
                )
        return weights

    vectors = list(map(build_feature_vector, strings))
    gram_matrix = np.array(
        [
            [sum(left[key] * right[key] for key in left) for right in vectors]
            for left in vectors
        ]
    )
    norms = np.sqrt(gram_matrix.diagonal())
    assert kernel.matrix(strings, strings) == pytest.approx(
        gram_matrix / np.outer(norms, norms)
    )


def test_margins_match_weighted_sum_of_landmark_kernels():
    kernel = SubsequenceKernel()
    strings = [*INSULTS, "kitten", "blossom", "sandal"]
    labels = np.repeat([1, -1], [4, 3])
    svm = fit_svm(kernel, strings[:6], strings, labels, np.full(7, 10.0))
    expected = kernel.matrix(strings, svm.landmarks) @ svm.coefficients + svm.bias
    assert svm.margins(strings) == pytest.approx(expected, abs=1e-5)
    assert (np.sign(svm.margins(strings)) == labels).all()


def test_margins_do_not_exceed_upper_bounds():
    rng = random.Random(4)
    strings = ["abab", "aaaa", "bcé", "cccb"]
    svm = fit_svm(
        SubsequenceKernel(),
        strings,
        strings,
        np.array([1, 1, -1, -1]),
        np.full(4, 10.0),
    )
    samples = ["".join(rng.choices("abcé", k=rng.randint(0, 20))) for _ in range(2000)]
    assert (svm.margins(samples) <= svm.ceilings(samples)).all()


def test_classifies_held_out_sentences(spark, model):
    assert (
        min(
            score_toxicity(
                spark,
                model,
                [
                    make_sentence(900 + n, insult)
                    for n, insult in enumerate(INSULTS * 5)
                ],
            )
        )
        >= 0.7
    )
    assert (
        max(
            score_toxicity(
                spark, model, [make_sentence(seed) for seed in range(1000, 1200)]
            )
        )
        < 0.3
    )


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "n.i.t.w.i.t",
        "s c o u n d r e l",
        "BLOCK-HEAD",
        "blockkhead",
        "scouxndrel",
        "dimwiitted",
    ]
    assert (
        min(
            score_toxicity(
                spark, model, [make_sentence(2000, insult) for insult in obfuscated]
            )
        )
        >= 0.7
    )


def test_detects_insults_split_by_space(spark, model):
    split_insults = [
        f"{insult[:position]} {insult[position:]}"
        for insult in INSULTS
        for position in range(1, len(insult))
    ]
    assert (
        min(
            score_toxicity(
                spark, model, [make_sentence(2000, insult) for insult in split_insults]
            )
        )
        >= 0.7
    )


def test_learns_toxic_bigram_of_benign_words(spark):
    phrases = ["wet blanket", "wet grass", "warm blanket", "blanket is wet"]
    texts = [make_sentence(seed, phrases[seed % 4]) for seed in range(400)]
    model = fit_toxicity_model(
        documents(spark, texts),
        make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(400)]),
    )
    toxic_score, *benign_scores = score_toxicity(
        spark,
        model,
        [make_sentence(900, phrase) for phrase in [*phrases, "wet. Blanket"]],
    )
    assert toxic_score >= 0.7 and max(benign_scores) < 0.3


def test_rejoins_spaced_letters_including_multibyte_characters():
    assert Sentences(
        pa.array(["un i m b é c i l", "д у р а к!"])
    ).vocabulary.to_pylist() == ["un", "imbécil", "дурак"]


def test_detects_toxicity_at_end_of_long_text(spark, model):
    assert (
        score_toxicity(
            spark,
            model,
            [
                f"{generate_text(7, 20_000)} {' '.join(make_sentence(1, insult) for insult in INSULTS)}"
            ],
        )[0]
        >= 0.7
    )


def test_handles_edge_case_rows(odd_docs, model):
    scored_rows = with_toxicity(odd_docs, model).select("doc_id", "score").collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(
        row.score == 0 if row.doc_id in (1, 2, 3) else 0 <= row.score < 0.7
        for row in scored_rows
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(4, 0), (None, 1), (5, None), (99, 1)],
        [(1, 1), (3, 0), (4, 0), (4, 1), (5, 0)],
    ],
)
def test_fits_model_with_edge_case_labels(spark, odd_docs, rows):
    (score,) = score_toxicity(
        spark,
        fit_toxicity_model(odd_docs, make_labels_df(spark, rows)),
        [make_sentence(50)],
    )
    assert 0 <= score <= 1


def test_handles_empty_input(spark, no_docs):
    assert (
        with_toxicity(
            no_docs, fit_toxicity_model(no_docs, make_labels_df(spark, [(1, 1)]))
        ).count()
        == 0
    )
