"""Licence lookup by canonical digest. The copyright holders are made up for the tests."""

import textwrap
from importlib.resources import files

import pyarrow as pa

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents,
)
from tillflow.llm.licence_texts import TEXTS, iter_known_texts
from tillflow.llm.licences import canonical_forms, load_known_licences, scan_licences


def reformat_as_comment(text: str) -> str:
    variant = (
        text.replace("License", "Licence").replace(" and ", " & ").replace('"', "”")
    )
    raw_lines = variant.replace("copyright holder", "copyright owner").split("\n")
    lines = [
        line
        for raw_line in raw_lines
        for line in textwrap.wrap(raw_line.replace("1. ", "(a) "), 47)
    ]
    return textwrap.indent("\n".join(["© 2021 Ann Example", *lines]).upper(), " * ")


def test_licences_have_distinct_canonical_forms():
    licences, texts = zip(*iter_known_texts())
    forms = canonical_forms(pa.array(texts)).to_pylist()
    assert len({*forms}) == len({*zip(forms, licences)})


def test_matches_reformatted_but_not_reworded_licences(spark):
    reformatted = [reformat_as_comment(text) for text in TEXTS.values()]
    with_header = f"MIT License\n\nCopyright (c) 2020 Bo Sample\nAll rights reserved.\n\n{TEXTS['MIT']}"
    reworded = [
        TEXTS["MIT"].replace("free of", "at a"),
        "Not released under the MIT License.",
    ]
    results = collect_by_doc_id(
        scan_licences(
            make_documents(spark, enumerate([*reformatted, with_header, *reworded]))
        )
    )
    assert [results[n].licences for n in sorted(results)] == [
        *([n] for n in TEXTS),
        ["MIT"],
        [],
        [],
    ]


def test_long_licences_match_on_full_text(spark):
    names = [
        "Apache-2.0",
        "CC-BY-SA-4.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-3.0",
        "MPL-2.0",
    ]
    cases = []
    for name in names:
        text = (files("tillflow.llm") / f"long_licences/{name}.txt").read_text(
            encoding="utf-8"
        )
        variants = [
            text,
            textwrap.indent(text.upper(), "# "),
            text.partition("END OF TERMS")[0],
        ]
        cases += [(variant, [(name, "document", 1)]) for variant in variants]
        cases.append((text.replace(" not ", " "), []))
    results = collect_by_doc_id(
        scan_licences(make_documents(spark, enumerate(text for text, _ in cases)))
    )
    for doc_id, (_, expected) in enumerate(cases):
        assert [
            match for match in results[doc_id].matches if match.scope == "document"
        ] == expected


def test_detects_notices_at_any_position_and_none_in_edge_case_rows(spark):
    text = f"{TEXTS['ISC']}\n\n{LONG_TEXT}\n# SPDX-License-Identifier: MIT"
    results = collect_by_doc_id(
        scan_licences(make_documents(spark, [*EDGE_CASE_ROWS, (50, text), (50, text)]))
    )
    assert results.pop(50).matches == [
        ("ISC", "paragraph", 1),
        ("MIT", "line", text.count("\n") + 1),
    ]
    assert {n: row.licences for n, row in results.items()} == {
        n: [] for n, _ in EDGE_CASE_ROWS
    }
    assert scan_licences(make_documents(spark, [])).isEmpty()


def test_loads_custom_licences_from_directory(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("Use it\nas you like.")
    licences = load_known_licences(spark, str(tmp_path))
    result = scan_licences(
        make_documents(spark, [(1, "use it as you like")]), licences
    ).first()
    assert result.matches == [("House-1.0", "document", 1)]
