import random

import pytest
from pyspark.sql import functions as F

from postlake.llm.licenses import fit_license_model, scan_licenses
from postlake.llm.queries import license_findings
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    read_table_rows,
)

# License notices whose wording is not in the training data. The copyright holders and works are fictional.
UNSEEN_NOTICES = {
    "Copyright 2020 Ada Example. This project is licensed under the terms of the MIT license.": "MIT",
    "Our library is made available under the Apache License, Version 2.0, as usual.": "Apache",
    "You may copy it under the terms of the GNU General Public License, version 3 or later.": "GPL",
    "The bindings are released under the GNU Lesser General Public License v3.": "LGPL",
    "Photo by Bo Example, licensed under CC BY-SA 2.0.": "CC-BY-SA",
    "All articles are published under CC BY-NC-ND 4.0.": "CC-BY-NC-ND",
    "(c) 2019 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    " * Redistribution and use in source and binary forms, with or\n * without modification, are permitted": "BSD",
}


@pytest.fixture(scope="module")
def model(spark):
    """Fit a license model on a corpus where a third of the documents contain only a notice."""
    rng = random.Random(1)
    texts = [
        " ".join(
            generate_words(rng, 8)
            + rng.choices(["the", "of", "and", "this", "is", "mit"], k=6)
        )
        for _ in range(400)
    ]
    return fit_license_model(
        make_documents_df(
            spark,
            list(enumerate(texts + ["All rights reserved."] * 200 + EDGE_CASE_TEXTS)),
        )
    )


def run_license_scan(spark, model, texts):
    docs_df = make_documents_df(spark, list(enumerate(texts))).withColumns(
        {"notices": F.lit(1), "licenses": F.lit(2)}
    )
    return sorted(
        scan_licenses(docs_df, model)
        .select("doc_id", "notices", "licenses", "needs_review")
        .collect()
    )


def test_detects_license_families_in_unseen_notices(spark, model):
    assert model.held_out_accuracy > 0.95
    detected_licenses = [
        row.licenses for row in run_license_scan(spark, model, UNSEEN_NOTICES)
    ]
    assert detected_licenses == [[name] for name in UNSEEN_NOTICES.values()]


def test_unlisted_license_is_unknown_and_flagged_for_review(spark, model):
    texts = [
        "Released under the Sleepycat License.",
        "Licensed under the Zope Public License.",
    ]
    for row in run_license_scan(spark, model, texts):
        assert (
            [notice.family for notice in row.notices],
            row.licenses,
            row.needs_review,
        ) == (["unknown"], [], True)


def test_ordinary_and_edge_case_texts_have_no_notices(spark, model):
    texts = [
        "Er kam MIT der Bahn.",
        "An Apache helicopter flew under the bridge.",
        "We reserved all the rooms.",
    ]
    texts += EDGE_CASE_TEXTS
    assert [row[1:] for row in run_license_scan(spark, model, texts * 2)] == [
        ([], [], False)
    ] * 2 * len(texts)


def test_detects_notices_at_start_and_end_of_long_document(spark, model):
    filler = "Filler here.\n" * 60_000
    (row,) = run_license_scan(
        spark,
        model,
        [f"Released under the MIT License.\r\n{filler}All rights reserved."],
    )
    assert [notice[:3] for notice in row.notices] == [
        (0, 5, "MIT"),
        (120_005, 120_008, "proprietary"),
    ]


def test_family_without_template_match_is_only_flagged_for_review(spark, model):
    docs_df = make_documents_df(
        spark,
        [
            (
                None,
                "Permission is hereby granted, free of charge, to any person obtaining a copy",
            )
        ],
    )
    row = scan_licenses(docs_df, model, least_similarity=0.9).first()
    assert (
        [notice.family for notice in row.notices],
        row.licenses,
        row.needs_review,
    ) == (["MIT"], [], True)


def test_fit_and_scan_on_empty_corpus_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert scan_licenses(docs_df, fit_license_model(docs_df)).collect() == []


def test_query_matches_substring_search(spark, data_dir):
    license_keywords = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            ",".join(
                name for name, keyword in license_keywords.items() if keyword in text
            ),
        )
        for doc_id, text in docs
    ]
    assert_same_rows(
        license_findings(spark, data_dir).select("doc_id", "licenses"), expected
    )
