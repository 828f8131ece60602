import re
import textwrap
from collections import Counter
from importlib.resources import files

from ridecast.llm.known_licences import RESERVED, load_built_in_licences, read_licences
from ridecast.llm.licences import scan_licences
from tests.llm.brute_force import sha256
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, generate_text

MIT, BSD, MPL = (
    (files("ridecast.llm") / "licence_texts" / f"{name}.txt").read_text()
    for name in ("MIT", "BSD-3-Clause", "MPL-2.0")
)


def test_matches_licence_variants_but_not_modified_terms(spark):
    # The copyright holders are fictional.
    mit_variant = (
        MIT.replace("sublicense", "sub-licence")
        .replace('"AS IS"', "“as is”")
        .replace("HOLDERS", "owners")
    )
    mpl_header = textwrap.indent(textwrap.fill(MPL.replace("https", "http"), 40), " * ")
    mit_text = f"MIT License\r\n\r\nCopyright (c) 2021 Ann\n{textwrap.fill(mit_variant.upper(), 33)}"
    bsd_text = f"© 1999 Bo\nAll rights reserved.\n{re.sub('[123][.]', '*', BSD)}"
    two_notices = "Released under the MIT licence!\nLicensed under CC BY-NC 4.0"
    cases = [
        (mit_text, True, ("MIT",), "permissive"),
        (bsd_text, True, ("BSD-3-Clause", RESERVED), "permissive"),
        (f"/*\n{mpl_header}\n */\nint main() {{}}", False, ("MPL-2.0",), "copyleft"),
        (two_notices, False, ("CC-BY-NC-4.0", "MIT"), "non_commercial"),
        (
            f"{generate_text(1, 20)}\nCopyright 2020 Cy. All Rights Reserved.",
            False,
            (RESERVED,),
            "proprietary",
        ),
        (MIT.replace("free of charge", "for a fee"), False, (), None),
        ("This is not released under the MIT License.", False, (), None),
    ]
    result = scan_licences(
        documents(spark, [case[0] for case in cases]), load_built_in_licences(spark)
    ).drop("digest")
    assert to_multiset(result) == Counter(
        (doc_id, *case[1:]) for doc_id, case in enumerate(cases)
    )
    assert not re.search(
        "Python|Pandas|Arrow", result._jdf.queryExecution().executedPlan().toString()
    )


def test_reads_custom_licences_from_directory(spark, tmp_path):
    for name, text in {
        "Own": "Use it & share it.",
        "Twin": "use it and share it",
        "Blank": " - ",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    docs = documents(spark, [(1, "USE IT\nAND SHARE IT")] * 2 + [(2, "")])
    result = scan_licences(docs, read_licences(spark, str(tmp_path)))
    expected = [(1, ("Own", "Twin"), "unclassified")] * 2 + [(2, (), None)]
    assert to_multiset(result, "doc_id", "licences", "category") == Counter(expected)


def test_handles_edge_case_rows_and_empty_inputs(spark, odd_docs, no_docs):
    digests = [
        (doc_id, sha256(re.sub(r"\W", "", (text or "").lower())))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    for known_licences in (
        load_built_in_licences(spark),
        load_built_in_licences(spark).limit(0),
    ):
        assert to_multiset(scan_licences(odd_docs, known_licences)) == Counter(
            (*row, False, (), None) for row in digests
        )
    assert scan_licences(no_docs, load_built_in_licences(spark)).count() == 0
