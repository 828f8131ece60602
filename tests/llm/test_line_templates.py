import random
from collections import Counter
from string import ascii_lowercase

import pytest

from ridecast.llm.line_templates import TemplateTree, drop_boilerplate, find_boilerplate
from tests.llm.brute_force import remove_recurring_template_lines
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, generate_text


def test_merges_only_similar_lines_into_one_template(spark):
    lines = [
        "sent from my red phone",
        "sent from my blue phone",
        "sent from a far land",
        "sent from my red phone",
    ]
    boilerplate = find_boilerplate(documents(spark, lines), min_documents=1)
    assert to_multiset(boilerplate.templates) == Counter(
        [("sent from my <*> phone", 3), ("sent from a far land", 1)]
    )


def test_skeleton_includes_more_than_prefix_tokens():
    tokens = ["it", "is", "wet", "today"]
    assert (
        TemplateTree(similarity_percent=10).skeleton(tokens, Counter(enumerate(tokens)))
        == "it is wet "
    )


def test_drops_only_lines_matching_recurring_templates(spark):
    # The names and addresses are fictional.
    def make_page(index: int, name: str) -> tuple[str, str]:
        body_lines = [
            generate_text(index, 20),
            "",
            f"{index}.5 {index}1 7",
            *["Only four have this line"] * (index < 4) * 3,
        ]
        byline = f"Posted  by {name} on 2021-03-0{index} in the news\r"
        return "\n".join(
            [byline, *body_lines, f"Write to {name}@example.com"]
        ), "\n".join(body_lines)

    pages = [
        make_page(index, name)
        for index, name in enumerate(["Ann", "Bo", "Cy", "Di", "Ed"])
    ]
    docs = documents(spark, [text for text, _ in pages])
    boilerplate = find_boilerplate(docs, min_documents=5)
    assert to_multiset(boilerplate.templates) == Counter(
        [("Posted by <*> on <#> in the news", 5), ("Write to <#>", 5)]
    )
    assert to_multiset(drop_boilerplate(docs, boilerplate), "kept_text") == Counter(
        (body,) for _, body in pages
    )


def test_template_requires_at_least_one_literal_token(spark):
    # The log lines and addresses are synthetic.
    def make_page(day: int, fruit: str) -> tuple[str, str]:
        body = f"{day} {day}.5 {day}0\n{day} {day}.5 {day}0 {fruit}"
        return (
            f"Updated 2021-03-0{day} 12:00\n2021-03-0{day} 12:00:01 10.0.0.{day} GET 200\n{body}",
            body,
        )

    pages = [
        make_page(day, fruit)
        for day, fruit in enumerate(["apples", "pears", "plums", "figs", "limes"], 1)
    ]
    docs = documents(spark, [text for text, _ in pages])
    boilerplate = find_boilerplate(docs, min_documents=5)
    assert to_multiset(boilerplate.templates) == Counter(
        [("Updated <#> <#>", 5), ("<#> <#> <#> GET <#>", 5)]
    )
    assert to_multiset(drop_boilerplate(docs, boilerplate), "kept_text") == Counter(
        (body,) for _, body in pages
    )


@pytest.mark.parametrize("part_bytes", [2**20, 16])
def test_drop_boilerplate_matches_brute_force_regardless_of_leaf_partitioning(
    spark, part_bytes
):
    rng = random.Random(8)
    tokens = ["a", "b", "é", "c", "7th", "x@y", ""]
    texts = [
        "\n".join(" ".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(9))
        for _ in range(300)
    ]
    docs = documents(spark, texts)
    cleaned = drop_boilerplate(
        docs,
        find_boilerplate(
            docs, min_documents=3, tree=TemplateTree(part_bytes=part_bytes)
        ),
    )
    assert to_multiset(cleaned, "doc_id", "kept_text") == Counter(
        enumerate(remove_recurring_template_lines(texts, 3))
    )


def test_finds_rare_template_in_large_leaf(spark):
    rng = random.Random(3)

    def random_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=9))

    noise_lines = [
        f"Share this {random_word()} {random_word()} {random_word()}"
        for _ in range(60_000)
    ]
    template_lines = [f"Share this with {random_word()} today" for _ in range(5)]
    boilerplate = find_boilerplate(
        documents(spark, ["\n".join(noise_lines), *template_lines]), min_documents=5
    )
    assert to_multiset(boilerplate.templates) == Counter(
        [("Share this with <*> today", 5)]
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    expected = [
        (doc_id, 0 if text is None else text.count("\n") + 1, (), text)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    cleaned = drop_boilerplate(odd_docs, find_boilerplate(odd_docs, min_documents=2))
    assert to_multiset(
        cleaned, "doc_id", "n_lines", "dropped_lines", "kept_text"
    ) == Counter(expected)
    assert drop_boilerplate(no_docs, find_boilerplate(no_docs)).count() == 0
