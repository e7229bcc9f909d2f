"""Tests for license detection on a synthetic source tree."""

import random
import re

import numpy as np
import pandas as pd
import pytest

from clickloom import cli
from clickloom.llm import queries
from clickloom.llm.license_templates import ALL_RIGHTS_RESERVED, STANDARD_TEMPLATES
from clickloom.llm.licenses import TERM_PATTERN, UNRECOGNISED, scan_licenses
from tests.llm.corpus import (
    as_tuples,
    create_df,
    in_order,
    generate_words,
    write_tables,
)

FILES_SCHEMA = "doc_id bigint, path string, text string"
CODE = "\n".join(generate_words(0, 50_000))
MIT_TERMS = max((text for name, text in STANDARD_TEMPLATES if name == "MIT"), key=len)
MIT_FILE = f"Copyright (c) Nobody\n\n{MIT_TERMS}"
APACHE_TAG = "SPDX-License-Identifier: Apache-2.0"
GPL_HEADER = """# Copyright Nobody. All rights reserved.
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 2 of the License, or
# (at your option) any later version.
"""

# Input path and text, followed by the expected license, origin and license_path.
FILE_TREE_CASES = [
    ("a/LICENSE.txt", MIT_FILE, "MIT", "license_file", "a/LICENSE.txt"),
    ("a/COPYING", "Ask first.", UNRECOGNISED, "license_file", "a/COPYING"),
    ("a/src/deep/x.py", CODE, "MIT", "inherited", "a/LICENSE.txt"),
    ("./a//license.py", "def licensed(): pass", "MIT", "inherited", "a/LICENSE.txt"),
    ("a/gnu.py", GPL_HEADER + "\n" + CODE, "GPL-2.0", "header", "a/gnu.py"),
    (
        "a/tail.md",
        CODE + "\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "header",
        "a/tail.md",
    ),
    ("a/lib/LICENCE", APACHE_TAG, "Apache-2.0", "license_file", "a/lib/LICENCE"),
    *[("a/lib/sub/y.c", None, "Apache-2.0", "inherited", "a/lib/LICENCE")] * 2,
    ("a/library/z.c", "", "MIT", "inherited", "a/LICENSE.txt"),
    ("a/vendor/LICENSE", None, UNRECOGNISED, "license_file", "a/vendor/LICENSE"),
    ("a/vendor/v.c", "int v;", UNRECOGNISED, "inherited", "a/vendor/LICENSE"),
    ("b/main.c", "int m;", None, None, None),
    ("b/own.c", "// All rights reserved", ALL_RIGHTS_RESERVED, "header", "b/own.c"),
    (
        None,
        "Some words. Released under the MIT License. More words",
        "MIT",
        "header",
        None,
    ),
    (None, None, None, None, None),
    ("", "", None, None, None),
]


def test_resolves_license_from_file_or_nearest_ancestor(spark):
    files_df = create_df(
        spark,
        [(None, path, text, "x", 1) for path, text, *_ in FILE_TREE_CASES],
        f"{FILES_SCHEMA}, license string, row int",
    )
    licenses_df = scan_licenses(files_df).select(
        "path", "license", "origin", "license_path"
    )
    assert as_tuples(licenses_df) == in_order(
        (path, *expected) for path, _, *expected in FILE_TREE_CASES
    )
    assert scan_licenses(files_df.limit(0)).isEmpty()


def test_cli_scans_files_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, files=[(1, "a/LICENSE", APACHE_TAG), (2, "a/b.c", "")]
    )
    cli.main(["file_licenses", data_dir, data_dir], [queries])
    assert list(pd.read_parquet(tmp_path / "result").license) == ["Apache-2.0"] * 2
    assert len(cli.discover_jobs([queries])) == 10


def test_each_template_matches_its_own_license(spark):
    templates = STANDARD_TEMPLATES
    files_df = create_df(
        spark,
        [(n, f"{n}/LICENSE", text) for n, (_, text) in enumerate(templates)],
        FILES_SCHEMA,
    )
    actual = sorted(
        scan_licenses(files_df).select("doc_id", "license", "similarity").collect()
    )
    assert actual == [(n, name, 1.0) for n, (name, _) in enumerate(templates)]


def test_sparse_cosine_similarity_matches_dense_and_breaks_ties_by_name(spark):
    templates = [("Z", "red green green"), ("A", "red green green"), ("B", "blue red")]
    text = "green red red violet"
    terms = ["red", "green", "blue", "violet"]
    counts = np.array(
        [
            [re.findall(TERM_PATTERN, doc).count(term) for term in terms]
            for doc in [text, *dict(templates).values()]
        ]
    )
    idf = 1 + np.log(4 / (1 + (counts[1:] > 0).sum(axis=0)))
    vectors = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    files_df = create_df(
        spark, [(1, "LICENSE", text), (2, "any/where.txt", "")], FILES_SCHEMA
    )
    licenses_df = scan_licenses(files_df, templates, min_similarity=0.1).select(
        "license", "similarity"
    )
    assert as_tuples(licenses_df) == [("A", pytest.approx(vectors[0] @ vectors[1]))] * 2


def test_bare_and_line_wrapped_notices_override_inherited_license(spark):
    texts = {
        "a/LICENSE": MIT_FILE,
        "a/b.md": "CC BY-NC 4.0",
        "a/c.md": "All rights\nreserved.",
    }
    files_df = create_df(
        spark, [(n, *file) for n, file in enumerate(texts.items())], FILES_SCHEMA
    )
    actual = as_tuples(scan_licenses(files_df).select("doc_id", "license", "origin"))
    assert actual[1:] == [
        (1, "CC-BY-NC-4.0", "header"),
        (2, ALL_RIGHTS_RESERVED, "header"),
    ]


def test_distinguishes_license_acronym_from_ordinary_word(spark):
    # The notices and German sentences are synthetic test data.
    cases = [
        ("a/x.txt", "Kommst du? Mit. Mit mit. Ich komme\nmit.", None),
        ("b/x.c", "// MIT", "MIT"),
        ("c/x.c", "// mit license", "MIT"),
        ("d/LICENSE", "mit", "MIT"),
    ]
    files_df = create_df(
        spark, [(1, path, text) for path, text, _ in cases], FILES_SCHEMA
    )
    licenses_df = scan_licenses(files_df).select("path", "license")
    assert dict(licenses_df.collect()) == {path: name for path, _, name in cases}


@pytest.mark.parametrize("min_similarity", [0.2, 0.6, 1.0])
def test_finds_all_custom_template_matches_meeting_min_similarity(
    spark, min_similarity
):
    templates = [("A", "red green green green"), ("B", "blue red"), ("C", "teal")]
    terms = ["red", "green", "blue", "teal", "one", "two", "three", "four", "five"]
    rng = random.Random(0)
    random_texts = [
        " ".join(rng.choices(terms, k=rng.randint(1, 12))) for _ in range(400)
    ]
    texts = [*dict(templates).values(), *random_texts]
    counts = np.array([[text.split().count(term) for term in terms] for text in texts])
    idf = 1 + np.log(4 / (1 + (counts[:3] > 0).sum(axis=0)))
    vectors = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    max_similarities = (vectors @ vectors[:3].T).max(axis=1).round(9)

    files_df = create_df(
        spark, [(n, f"{n}.txt", text) for n, text in enumerate(texts)], FILES_SCHEMA
    )
    matches_df = (
        scan_licenses(files_df, templates, min_similarity)
        .select("doc_id", "similarity")
        .dropna()
    )
    expected = {
        n: cosine
        for n, cosine in enumerate(max_similarities)
        if cosine >= min_similarity
    }
    assert dict(matches_df.collect()) == pytest.approx(expected)
