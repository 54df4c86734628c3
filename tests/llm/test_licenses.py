"""Tests for license detection and inheritance in synthetic repositories."""

import math
from collections import Counter
from itertools import pairwise

import pytest

from shelfspark.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_TEXTS,
    build_standard_templates,
)
from shelfspark.llm.licenses import scan_licenses
from tests.builders import create_df, rows
from tests.llm.corpora import (
    assert_native_plan,
    generate_text,
    with_conflicting_columns,
)

FILES_SCHEMA = "doc_id bigint, repo string, path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."
LICENSE_NOTICES = {
    f"{generate_text(1, 100_000)}\nThis work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    f"{generate_text(2)}. Licensed under CC BY-NC 4.0. {generate_text(3)}": "CC-BY-NC-4.0",
    "// SPDX-License-Identifier: BSD-2-Clause\nint main() {}": "BSD-2-Clause",
    "Copyright 2020 Nobody Ltd. All rights reserved. Licenced under the MIT licence.": "MIT",
    "Copyright 2020 Nobody Ltd. All rights reserved.": ALL_RIGHTS_RESERVED,
    """# Widget is free software; you can redistribute it and/or
       # modify it under the terms of the GNU General Public License
       # as published by the Free Software Foundation; either version 2
       # of the License, or (at your option) any later version.
       #
       import widget""": "GPL-2.0",
    f"Copyright Nobody\n\n{LICENSE_TEXTS['BSD-3-Clause'][0].replace('the copyright holder', 'Nobody')}": "BSD-3-Clause",
    "She lost her driving licence under a tree, without permission.": None,
    "": None,
    None: None,
}


def test_detects_every_template_and_notices_anywhere_in_a_file(spark):
    expected = {
        **{text: spdx for spdx, text in build_standard_templates(spark).collect()},
        **LICENSE_NOTICES,
    }
    result_df = scan_licenses(
        create_df(
            spark,
            FILES_SCHEMA,
            [
                (doc_id, "r", f"{doc_id}.txt", text)
                for doc_id, text in enumerate(expected)
            ],
        )
    )
    assert [spdx for _, spdx in rows(result_df, "doc_id", "license")] == list(
        expected.values()
    )
    assert_native_plan(result_df)


def test_matches_standard_and_custom_template_terms_ignoring_punctuation(spark):
    custom_template_df = create_df(
        spark, "license string, text string", [("House", "Share freely among friends")]
    )
    spdx_ids = ["CC-BY-NC-4.0", "Apache-2.0"]
    expected = {f"# {spdx}\nimport widget": spdx for spdx in spdx_ids}
    expected |= {
        "CC-BY-SA 4.0": "CC-BY-SA-4.0",
        f"{generate_text(1)}. Share freely, among friends!": "House",
        generate_text(2): None,
    }
    expected["Wir kommen\nmit."] = None
    files_df = create_df(
        spark,
        FILES_SCHEMA,
        [(doc_id, "r", f"{doc_id}.py", text) for doc_id, text in enumerate(expected)],
    )
    result_df = scan_licenses(
        files_df, build_standard_templates(spark).union(custom_template_df)
    )
    assert [spdx for _, spdx in rows(result_df, "doc_id", "license")] == list(
        expected.values()
    )


def test_similarity_is_the_cosine_of_tf_idf_vectors(spark):
    templates = {"A": "license to use and to share", "B": "no license to share"}
    text = "my license to use and use again"

    def count_terms(document: str) -> Counter:
        return Counter([*document.split(), *pairwise(document.split())])

    def compute_normalized_tf_idf(document: str) -> dict:
        idf = {
            term: math.log(
                3 / max(sum(term in count_terms(t) for t in templates.values()), 1)
            )
            for term in count_terms(document)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(document).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * compute_normalized_tf_idf(templates["A"]).get(term, 0)
        for term, weight in compute_normalized_tf_idf(text).items()
    )
    templates_df = create_df(
        spark,
        "license string, text string",
        [*templates.items(), *templates.items(), (None, "x"), ("C", None)],
    )
    result_df = scan_licenses(
        create_df(spark, FILES_SCHEMA, [(1, "r", "f", text)]),
        templates_df,
        min_similarity=0.1,
    )
    assert rows(result_df, "license", "similarity") == [
        ("A", pytest.approx(cosine, abs=1e-6))
    ]


def test_files_inherit_from_nearest_license_file_in_same_repository(spark):
    cases = [
        ("one", "LICENSE", MIT, ("MIT", "own", "LICENSE")),
        ("one", "a/b/c/deep.py", "code", ("MIT", "inherited", "LICENSE")),
        ("one", "a/header.py", APACHE, ("Apache-2.0", "own", "a/header.py")),
        ("one", "a/license.py", "code", ("MIT", "inherited", "LICENSE")),
        ("one", "lib/COPYING.txt", APACHE, ("Apache-2.0", "own", "lib/COPYING.txt")),
        ("one", "lib/LICENSE-MIT", MIT, ("MIT", "own", "lib/LICENSE-MIT")),
        ("one", "./lib//x/y.py", None, ("Apache-2.0", "inherited", "lib/COPYING.txt")),
        ("one", "library/z.py", "", ("MIT", "inherited", "LICENSE")),
        ("one", "vendor/LICENCE.md", None, ("NOASSERTION", "own", "vendor/LICENCE.md")),
        (
            "one",
            "vendor/v.py",
            "code",
            ("NOASSERTION", "inherited", "vendor/LICENCE.md"),
        ),
        ("one", None, "code", ("MIT", "inherited", "LICENSE")),
        ("two", "lib/y.py", "code", (None, "none", None)),
        (None, "LICENSE", APACHE, ("Apache-2.0", "own", "LICENSE")),
        (None, "n.py", "code", ("Apache-2.0", "inherited", "LICENSE")),
    ]
    files_df = with_conflicting_columns(
        create_df(
            spark,
            FILES_SCHEMA,
            [(doc_id or None, *case[:3]) for doc_id, case in enumerate(cases)],
        ),
        "license",
    )
    actual = rows(
        scan_licenses(files_df.union(files_df)),
        "doc_id",
        "license",
        "origin",
        "stated_in",
    )
    assert [row[1:] for row in actual] == [case[3] for case in cases for _ in range(2)]


def test_all_licenses_includes_bundled_licenses_and_sibling_license_files(spark):
    bsd_text = LICENSE_TEXTS["BSD-3-Clause"][0].replace(
        " This software is", "\n\nThis software is"
    )
    bundled_text = f"{MIT}\n\nThe parser is licensed under the GNU General Public License, version 3."
    cases = [
        ("bundle/LICENSE", bundled_text, ("MIT", "GPL-3.0,MIT")),
        ("bundle/a.py", "code", ("MIT", "GPL-3.0,MIT")),
        ("dual/LICENSE-APACHE", APACHE, ("Apache-2.0", "Apache-2.0")),
        ("dual/LICENSE-MIT", MIT, ("MIT", "MIT")),
        ("dual/b.py", "code", ("Apache-2.0", "Apache-2.0,MIT")),
        (
            "single/LICENSE",
            f"Copyright Nobody. All rights reserved.\n\n{bsd_text}",
            ("BSD-3-Clause", "BSD-3-Clause"),
        ),
        ("unknown/LICENSE", "Ask us.", ("NOASSERTION", "NOASSERTION")),
        ("c.py", "code", (None, None)),
    ]
    result_df = scan_licenses(
        create_df(
            spark,
            FILES_SCHEMA,
            [(doc_id, "r", *case[:2]) for doc_id, case in enumerate(cases)],
        )
    )
    assert [
        row[1:] for row in rows(result_df, "doc_id", "license", "all_licenses")
    ] == [case[2] for case in cases]


def test_handles_empty_input_and_empty_templates(spark):
    assert scan_licenses(create_df(spark, FILES_SCHEMA, [])).isEmpty()
    result_df = scan_licenses(
        create_df(spark, FILES_SCHEMA, [(1, "r", "f", MIT)]),
        build_standard_templates(spark).limit(0),
    )
    assert rows(result_df, "license", "origin") == [(None, "none")]
