"""The copyright holders, the added clause and the custom licence here are made up for the test."""

import re
import textwrap
from collections import Counter

from reviewloom.llm import queries
from reviewloom.llm.licence_catalogue import build_licence_catalogue, read_licence_files
from reviewloom.llm.licences import canonical_digest, scan_licences
from tests.builders import collect_dicts, load, values
from tests.llm.samples import make_documents_df, make_documents, edge_case_documents

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def test_query_finds_exactly_the_notices_in_sample_corpus(spark, data_dir):
    expected = [
        (
            row["doc_id"],
            [name for notice, name in NOTICES.items() if notice in row["text"]],
        )
        for row in load(data_dir, "documents")
    ]
    assert values(
        queries.licence_report(spark, data_dir), "doc_id", "licences"
    ) == sorted(expected)


def test_matches_variants_but_not_modified_terms(spark):
    catalogue = build_licence_catalogue(spark).filter(
        "text LIKE '%SOFTWARE OR THE USE%'"
    )
    mit = min(values(catalogue, "text"), key=len)
    respelled = (
        " ".join(mit.split())
        .replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
    )
    comment = textwrap.indent(
        textwrap.fill(respelled.replace("HOLDERS", "OWNERS"), 31), " * "
    )
    mit_match = (["MIT"], "permissive")
    dual_match = (["CC0-1.0", "GPL-2.0"], "copyleft")
    reserved_match = (["LicenseRef-All-Rights-Reserved"], "reserved")
    cases = [
        (
            f"The MIT Licence\r\n\r\n© 2020 Ada Example\r\n{comment.upper()}",
            *mit_match,
            "text",
        ),
        (
            f"# Copyright (c) 1999 Example Ltd. All rights reserved.\n{mit}",
            *mit_match,
            "text",
        ),
        (f"import this\n\n{mit}\nprint(1)", *mit_match, "paragraph"),
        (mit.replace("without restriction", "for study only"), [], None, None),
        ("a\n// SPDX-License-Identifier: MPL-2.0\nb", ["MPL-2.0"], "copyleft", "line"),
        (
            "Enjoy! Released under GPLv2. Released under CC0. Bye",
            *dual_match,
            "sentence",
        ),
        ("It was never released under the MIT License.", [], None, None),
        ("Tale\nCopyright 2001 Bo. All Rights Reserved", *reserved_match, "line"),
    ]
    rows = make_documents(text for text, *_ in cases) + edge_case_documents()
    result = collect_dicts(scan_licences(make_documents_df(spark, rows, clashing=True)))
    assert Counter(row["doc_id"] for row in result) == Counter(
        row["doc_id"] for row in rows
    )
    expected = {doc_id: outcome for doc_id, (_, *outcome) in enumerate(cases)}
    for row in result:
        outcome = expected.get(row["doc_id"], [[], None, None])
        assert [row["licences"], row["terms"], row["scope"]] == outcome


def test_matches_licence_with_holder_name_in_body(spark):
    bodies = build_licence_catalogue(spark).filter(
        "text RLIKE '(?s)EVENT.SHALL.{1,80}BE.LIABLE'"
    )
    shortest_texts = dict(
        sorted(values(bodies, "licence", "text"), key=lambda row: -len(row[1]))
    )
    holder_pattern = re.compile(
        r"the\s+(copyright holders?|authors or copyright holders|authors?)\b", re.I
    )
    texts, expected = [], []
    for licence, body in shortest_texts.items():
        with_holder = holder_pattern.sub("Zoë Example & Co. Ltd.", body)
        comment = textwrap.indent(
            textwrap.fill(" ".join(with_holder.split()), 23), "// "
        )
        with_added_clause = holder_pattern.sub(
            "anyone " + "who has not first paid the yearly fee " * 4, body
        )
        assert with_holder != body
        expected += [(len(texts), [licence]), (len(texts) + 1, [licence])]
        texts += [with_holder, comment, with_added_clause]
    full_matches = scan_licences(
        make_documents_df(spark, make_documents(texts))
    ).filter("scope = 'text'")
    assert {*"MIT ISC 0BSD BSD-2-Clause BSD-3-Clause BSL-1.0 Unlicense".split()} == set(
        shortest_texts
    )
    assert values(full_matches, "doc_id", "licences") == expected


def test_full_licence_text_matches_at_text_scope(spark):
    names = (
        "Unlicense Zlib BSL-1.0 CC0-1.0 CC-BY-SA-4.0 Apache-2.0 MPL-2.0 EPL-2.0 GPL-2.0 GPL-3.0 "
        "LGPL-2.1 LGPL-3.0 GFDL-1.3"
    ).split()
    catalogue_rows = values(
        build_licence_catalogue(spark).filter("length(text) > 800"), "licence", "text"
    )
    longest_texts = dict(sorted(catalogue_rows, key=lambda row: len(row[1])))
    texts = [
        textwrap.indent(f"© 2020 Ada Example\n{longest_texts[name]}", "# ")
        for name in names
    ]
    result = scan_licences(make_documents_df(spark, make_documents(texts)))
    expected = [(doc_id, [name], "text", False) for doc_id, name in enumerate(names)]
    assert values(result, "doc_id", "licences", "scope", "partial") == expected


def test_first_paragraph_only_match_is_partial(spark):
    catalogue = build_licence_catalogue(spark).filter(
        "licence = 'MIT' AND text LIKE '%BE LIABLE%'"
    )
    mit = min(values(catalogue, "text"), key=len).strip()
    cases = [
        (mit, False),
        ("Notes\nReleased under the MIT License.", False),
        (f"{mit}\n\nThe Software may not be sold.", True),
        (f"SPDX-License-Identifier: MIT\n\n{mit} The Software may not be sold.", True),
        (mit.split("\n\n")[0], True),
    ]
    result = scan_licences(
        make_documents_df(spark, make_documents(text for text, _ in cases))
    )
    expected = [(doc_id, ["MIT"], partial) for doc_id, (_, partial) in enumerate(cases)]
    assert values(result, "doc_id", "licences", "partial") == expected


def test_catalogue_has_no_digest_collisions(spark):
    digests = build_licence_catalogue(spark).select(
        canonical_digest("text").alias("digest"), "licence"
    )
    assert digests.distinct().groupBy("digest").count().filter("count > 1").isEmpty()


def test_reads_custom_catalogue_from_directory(spark, tmp_path):
    (tmp_path / "Tea-1.0.txt").write_text(
        "Copyright <year>\n\nYou may use it.\n\nAuthorize tea."
    )
    (tmp_path / "GPL-3.0-only.txt").write_text("Stands for a long text.")
    (tmp_path / "Blank.txt").write_text("---\n")
    texts = [
        "you may use it; authorise tea",
        "STANDS FOR A LONG TEXT",
        "",
        "You may use it.",
    ]
    result = scan_licences(
        make_documents_df(spark, make_documents(texts)),
        read_licence_files(spark, str(tmp_path)),
    )
    assert values(
        result.filter("scope IS NOT NULL"), "doc_id", "licences", "terms"
    ) == [
        (0, ["Tea-1.0"], "unrated"),
        (1, ["GPL-3.0-only"], "copyleft"),
    ]
