import random
import re
from collections import Counter
from itertools import pairwise
from math import hypot, log, sqrt
from textwrap import fill

import pytest
from pyspark.sql.functions import lit

from clerkwork.llm.license_templates import (
    APACHE_HEADER,
    FULL_TEXTS,
    MIT_TEXT,
    TEMPLATES,
)
from clerkwork.llm.licenses import TemplateIndex, scan_licenses
from clerkwork.schemas import BIGINT, TEXT, build_schema
from tests.llm.corpora import random_text
from tests.support import assert_rows_equal, make_df

FILLER_TEXT = random_text(random.Random(10), 40)


def run_license_scan(spark, files, templates=None):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    files = make_df(spark, rows, build_schema(doc_id=BIGINT, path=TEXT, text=TEXT))
    return scan_licenses(
        files.withColumns({"license": lit(1), "notice": lit(2)}), templates
    )


def test_detects_license_notices_at_any_position(spark):
    # The copyright holders and the text around the notices are synthetic.
    commented_header = "\r\n".join(
        f" * {line}"
        for line in f"Copyright 2031 Jo Example\n{APACHE_HEADER}".splitlines()
    )
    cases = [
        *(
            (license_id, f"{FILLER_TEXT}\n{text}\n{FILLER_TEXT}")
            for license_id, text in TEMPLATES
        ),
        ("Apache-2.0", f"/*\r\n{commented_header}\r\n */\r\n{FILLER_TEXT}"),
        (
            "MIT",
            f"{FILLER_TEXT}\n" * 20_000
            + "# (c) Jo Example, released under the MIT licence",
        ),
        ("GPL-3.0", "Licensed under the GNU General Public License version 3.0"),
        (
            None,
            "She renewed her driving license on a rainy Tuesday before going to work.",
        ),
        (None, FILLER_TEXT),
        (None, None),
    ]
    result = run_license_scan(spark, [("file.txt", text) for _, text in cases])
    assert_rows_equal(
        result.select("doc_id", "license"),
        [(doc_id, case[0]) for doc_id, case in enumerate(cases)],
    )


def test_files_inherit_from_nearest_directory_with_license_file(spark):
    cases = [
        ("LICENSE", MIT_TEXT, "MIT", "license file", "LICENSE"),
        ("top.c", None, "MIT", "inherited", "LICENSE"),
        (
            "lib/copying.txt",
            APACHE_HEADER,
            "Apache-2.0",
            "license file",
            "lib/copying.txt",
        ),
        (
            "lib/LICENSE.old",
            FILLER_TEXT,
            "NOASSERTION",
            "license file",
            "lib/LICENSE.old",
        ),
        ("lib/a/b/deep.c", FILLER_TEXT, "Apache-2.0", "inherited", "lib/copying.txt"),
        ("lib/a/b/deep.c", FILLER_TEXT, "Apache-2.0", "inherited", "lib/copying.txt"),
        (
            "lib/own.c",
            "Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            "lib/own.c",
        ),
        ("library/licensed.c", "", "MIT", "inherited", "LICENSE"),
        ("vendor/Licence", None, "NOASSERTION", "license file", "vendor/Licence"),
        ("vendor/x.c", FILLER_TEXT, "NOASSERTION", "inherited", "vendor/Licence"),
        (None, FILLER_TEXT, None, None, None),
    ]
    result = run_license_scan(spark, [case[:2] for case in cases]).select(
        "path", "license", "origin", "declared_in"
    )
    assert_rows_equal(result, [(case[0], *case[2:]) for case in cases])


def test_detects_rewrapped_full_license_texts_with_copyright_line(spark):
    assert {
        "MIT",
        "BSD-3-Clause",
        "Apache-2.0",
        "MPL-2.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
    } <= set(FULL_TEXTS)
    # The copyright holder is fictitious.
    copyright_line = (
        "Copyright (c) 2031 Jo Example and friends. All rights reserved.\n\n"
    )
    texts = {
        name: copyright_line + fill(" ".join(text.split()), 50)
        for name, text in FULL_TEXTS.items()
    }
    files = [
        file
        for name, text in texts.items()
        for file in ((f"{name}/COPYING", text), (f"{name}/a/b.c", FILLER_TEXT))
    ]
    rows = run_license_scan(spark, files).collect()
    assert {row.path: row.license for row in rows} == {
        path: path.split("/")[0] for path, _ in files
    }
    assert all(0.9 < row.cosine < 1 for row in rows)


def test_cosine_matches_manual_calculation_and_ties_break_by_name(spark):
    rows = [
        ("B", "license blue"),
        ("A", "license blue"),
        ("C", "license red"),
        (None, "license"),
        ("D", None),
    ]
    templates = make_df(spark, rows, build_schema(license=TEXT, text=TEXT))
    blue_idf, oov_idf = 1 + log(3 / 2), 1 + log(3)
    expected_cosine = (
        (1 + 2 * blue_idf**2)
        / sqrt(1 + 2 * blue_idf**2)
        / sqrt(1 + 2 * blue_idf**2 + 2 * oov_idf**2)
    )
    (row,) = run_license_scan(spark, [("x", "license blue sky")], templates).collect()
    assert (row.license, row.cosine) == ("A", pytest.approx(expected_cosine))


def test_classifies_source_code_unknown_licenses_and_all_rights_reserved_notices(spark):
    # The source code and copyright holders are synthetic.
    code = "\n".join(
        f"if user_{n}.has_permission(scope_{n}) and conditions[{n}]: grant({n})"
        for n in range(12)
    )
    license_reference = (
        "// Copyright 2031 The Example Authors. All rights reserved.\n"
        "// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file."
    )
    cases = [
        ("mit/LICENSE-MIT", FULL_TEXTS["MIT"], "MIT", "license file"),
        (
            "mit/gpl.py",
            f"# SPDX-License-Identifier: GPL-3.0\n{code}",
            "GPL-3.0",
            "header",
        ),
        (
            "mit/later.py",
            "# SPDX-License-Identifier: LGPL-2.1-or-later",
            "LGPL-2.1",
            "header",
        ),
        (
            "mit/epl.py",
            "Licensed under the Eclipse Public License, Version 2.0.",
            "NOASSERTION",
            "header",
        ),
        (
            "mit/busl.go",
            "// SPDX-License-Identifier: BUSL-1.1\n// All rights reserved.",
            "NOASSERTION",
            "header",
        ),
        (
            "mit/old.c",
            "Licensed under the Apache License, Version 1.1.",
            "NOASSERTION",
            "header",
        ),
        ("mit/src/license.py", code, "MIT", "inherited"),
        ("mit/src/LICENSE_CHECK.sh", "echo ok", "MIT", "inherited"),
        (
            "mit/src/a.py",
            "Licensed under the terms in the LICENSE file.",
            "MIT",
            "inherited",
        ),
        ("bsd/LICENSE", FULL_TEXTS["BSD-3-Clause"], "BSD-3-Clause", "license file"),
        ("bsd/a.go", license_reference, "BSD-3-Clause", "inherited"),
        (
            "bsd/b.go",
            "Copyright (c) 2031 Example Ltd. All rights reserved.",
            "BSD-3-Clause",
            "inherited",
        ),
        (
            "bsd/c.go",
            f"Copyright 2031 Example Ltd. All rights reserved.\n\n{APACHE_HEADER}",
            "Apache-2.0",
            "header",
        ),
        ("bare/a.go", license_reference, "NOASSERTION", "header"),
        (
            "bare/b.go",
            "Copyright (c) 2031 Example Ltd. All rights reserved.",
            "LicenseRef-Proprietary",
            "header",
        ),
    ]
    result = run_license_scan(spark, [case[:2] for case in cases]).select(
        "path", "license", "origin"
    )
    assert_rows_equal(result, [(case[0], *case[2:]) for case in cases])


def test_cosine_similarities_match_dense_tf_idf(spark):
    def count_terms(text):
        words = re.findall("[a-z]+", text)
        return Counter([*words, *pairwise(words)])

    def vectorize(text):
        licenses_by_term = {
            term: {
                name for name, template in templates if term in count_terms(template)
            }
            for term in count_terms(text)
        }
        weights = {
            term: (1 + log(n)) * (1 + log(4 / (len(licenses_by_term[term]) or 1)))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / hypot(*weights.values()) for term, weight in weights.items()
        }

    def find_best_match(query):
        return max(
            (sum(query[term] * vector.get(term, 0) for term in query), name)
            for name, vector in template_vectors
        )

    rng = random.Random(3)
    templates = [(name, random_text(rng, 25)) for name in "AABCDD"]
    notices = [
        f"{random_text(rng, 12)} {rng.choice(templates)[1][: rng.randrange(20, 150)]}"
        for _ in range(25)
    ]
    template_vectors = [(name, vectorize(text)) for name, text in templates]
    index = TemplateIndex(
        make_df(spark, templates, build_schema(license=TEXT, text=TEXT))
    )
    notices_df = make_df(
        spark, enumerate(notices), build_schema(notice_id=BIGINT, text=TEXT)
    )
    matches = sorted(index.best_matches(notices_df).collect())
    assert [(pytest.approx(row.cosine), row.license) for row in matches] == [
        find_best_match(vectorize(text)) for text in notices
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_license_scan(spark, []).collect() == []
