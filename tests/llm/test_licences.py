import textwrap

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    assert_no_python_udfs,
    run_corpus_sql,
    make_documents,
    generate_text,
    sha256,
    table,
)
from voltloom.llm import licence_texts, licences, queries


def test_canonical_text_matches_expected_values(spark):
    # The copyright holders are fictional.
    cases = [
        (None, ""),
        ("Sub-Licence & Organization, v2.0", "sublicenseandorganisationv20"),
        ("// Copyright (C) 2020 Nobody\r\n// All rights reserved.\r\nText", "text"),
        ("© Nobody Ltd\nText\nCopyright [yyyy] [name]", "text"),
        (
            "the above\ncopyright notice\n(c) You must",
            "theabovecopyrightnoticecyoumust",
        ),
        ("COPYRIGHT\n  OWNER https://x", "copyrightholderhttpx"),
    ]
    corpus_df = make_documents(spark, enumerate(text for text, _ in cases))

    result_df = corpus_df.select("doc_id", licences.canonical_text("text"))

    assert collect_sorted_rows(result_df) == list(
        enumerate(canonical for _, canonical in cases)
    )


def test_digest_matches_spelling_variants_but_not_distinct_words(spark):
    variants = """acknowledgement/acknowledgment analyse/analyze authorised/authorized
    cancelled/canceled catalogue/catalog favourite/favorite fulfilment/fulfillment labour/labor
    licenced/licensed modelling/modeling non-commercial/noncommercial offence/offense
    signalling/signaling utilising/utilizing wilful/willful""".split()
    distinct_words = (
        "four/for our/or fourth/forth filled/filed filling/filing zip/sip".split()
    )
    pairs = [(pair, *pair.split("/")) for pair in variants + distinct_words]
    digests_match = licences.canonical_digest("one") == licences.canonical_digest(
        "other"
    )

    result_df = table(spark, pairs, "pair string, one string, other string").where(
        digests_match
    )

    assert collect_sorted_rows(result_df, "pair") == [
        (pair,) for pair in sorted(variants)
    ]


def test_scan_matches_licence_variants_but_not_altered_terms(spark):
    reflowed = textwrap.indent(textwrap.fill(licence_texts.MIT, 41), " * ")
    mit_variant = (
        reflowed.replace("sublicense", "sub-licence").replace('"', "”").upper()
    )
    rows = [
        (1, f"The MIT Licence\n\nCopyright (c) 2031 A. Made-Up Author\n{mit_variant}"),
        (2, licence_texts.build_bsd_text(3).replace("HOLDER", "OWNER")),
        (3, licence_texts.MIT.replace("without restriction", "with restrictions")),
        (
            4,
            f"{generate_text(1, 100_000)}\nLicensed under CC BY-NC 4.0.\r\nReleased under the MIT license",
        ),
        (5, "Not released under the MIT License."),
        *[(6, None), (7, ""), (None, licence_texts.ISC)],
        *[(8, "SPDX-License-Identifier: ISC")] * 2,
    ]

    result_df = licences.scan_licences(make_documents(spark, rows))

    assert collect_sorted_rows(result_df, "doc_id", "licence", "notices") == [
        *[(1, "MIT", []), (2, "BSD-3-Clause", []), (3, None, [])],
        *[(4, None, ["CC-BY-NC-4.0", "MIT"]), (5, None, [])],
        *[(6, None, []), (7, None, []), (8, "ISC", ["ISC"])],
    ]
    assert_no_python_udfs(result_df)


def test_detects_licence_on_same_line_as_copyright_statement(spark):
    mit, bsd = (
        " ".join(text.split())
        for text in (licence_texts.MIT, licence_texts.build_bsd_text(2))
    )
    # The copyright holders and their email addresses are fictional.
    cases = [
        (f"MIT License Copyright (c) 2031 A. Nobody <a@example.org> {mit}", "MIT"),
        (
            f"Copyright 2030-2031, Nobody Inc. All rights reserved. {bsd}",
            "BSD-2-Clause",
        ),
        ("© 2031 Nobody Ltd. This work is licenced under CC BY 4.0.", "CC-BY-4.0"),
        ("Released under the MIT License. Copyright © 2031 Nobody.", "MIT"),
        (f"Copyright 2031 Nobody. Not for commercial purposes. {mit}", None),
        (f"{mit} Copyright 2031 Nobody. Not for commercial purposes.", None),
        ("Copyright 2031 A. " * 20_000, None),
    ]

    result_df = licences.scan_licences(
        make_documents(spark, enumerate(text for text, _ in cases))
    )

    assert collect_sorted_rows(result_df, "doc_id", "licence") == list(
        enumerate(name for _, name in cases)
    )


def test_custom_licence_folder_replaces_built_in_texts(spark, tmp_path):
    for name, text in {
        "B-1.0": "Do as\nyou like.",
        "A-1.0": "do as you like",
        "Void": "!",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    corpus_df = make_documents(spark, [(1, "DO, AS YOU\nLIKE"), (2, "?")])

    result_df = licences.scan_licences(
        corpus_df, licences.read_licence_folder(spark, str(tmp_path))
    )

    assert collect_sorted_rows(result_df) == [
        (1, sha256("doasyoulike"), "A-1.0", []),
        (2, sha256(""), None, []),
    ]


def test_scan_handles_empty_licence_table_or_corpus(spark):
    empty_licences_df = table(spark, [], "licence string, text string")

    result_df = licences.scan_licences(
        make_documents(spark, [(1, "x")]), empty_licences_df
    )

    assert collect_sorted_rows(result_df) == [(1, sha256("x"), None, [])]
    assert licences.scan_licences(make_documents(spark, [])).isEmpty()


def test_licences_query_finds_all_documents_with_notices(spark, data_root):
    data_dir = data_root / "sf0.01"
    has_notice_sql = (
        "regexp_matches(text, '(?i)(licensed|released) under|all rights reserved')"
    )

    result_df = queries.document_licences(spark, str(data_dir)).selectExpr(
        "doc_id", "size(notices) > 0"
    )

    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        run_corpus_sql(data_dir, f"SELECT doc_id, {has_notice_sql} FROM documents")
    )
