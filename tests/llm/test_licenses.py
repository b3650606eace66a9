"""Tests that each file gets its declared license or inherits one from the nearest ancestor license file."""

import math
import random
import re
import textwrap
from collections import Counter

import pytest

from inkmill.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES, UNKNOWN
from inkmill.llm.licenses import scan_licenses
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_rows_equal, get_executed_plan


def files(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, path string, text string")
    )


def make_license_header(license_id):
    notice = textwrap.indent(textwrap.fill(TEMPLATES[license_id][-1], 70), "# ")
    return f"# Copyright 2020 Some Body. All rights reserved.\n#\n{notice}\n\nimport things\n"


def test_prefers_declared_license_and_falls_back_to_nearest_ancestor(spark):
    mit_text = f"Copyright (c) 2020 Some Body\n\n{textwrap.fill(TEMPLATES['MIT'][-1])}"
    gpl_quoting_apache = (
        "SPDX-License-Identifier: GPL-3.0"
        + "\ncode\n" * 250
        + make_license_header("Apache-2.0")
    )
    cases = [
        ("a/LICENSE", mit_text, "MIT", "own", "a/LICENSE"),
        ("a/src/deep/x.py", "code", "MIT", "inherited", "a/LICENSE"),
        ("a/src/deep/x.py", "code", "MIT", "inherited", "a/LICENSE"),
        (
            "a/src/gnu.py",
            make_license_header("GPL-2.0"),
            "GPL-2.0",
            "own",
            "a/src/gnu.py",
        ),
        (
            "a/src/lesser.py",
            make_license_header("LGPL-3.0"),
            "LGPL-3.0",
            "own",
            "a/src/lesser.py",
        ),
        (
            "a/src/bsd.c",
            make_license_header("BSD-3-Clause"),
            "BSD-3-Clause",
            "own",
            "a/src/bsd.c",
        ),
        (
            "a/src/license.py",
            "SPDX-License-Identifier: ISC",
            "ISC",
            "own",
            "a/src/license.py",
        ),
        (
            "a/vendor/COPYING.txt",
            make_license_header("Apache-2.0"),
            "Apache-2.0",
            "own",
            "a/vendor/COPYING.txt",
        ),
        (
            "/a//vendor/lib/y.py",
            None,
            "Apache-2.0",
            "inherited",
            "a/vendor/COPYING.txt",
        ),
        ("a/vendored/z.py", "", "MIT", "inherited", "a/LICENSE"),
        (
            "a/docs/story",
            "She lost her driving license last year.\nMit.",
            "MIT",
            "inherited",
            "a/LICENSE",
        ),
        (
            "a/closed/LICENSE",
            "You may run one copy, and show it to nobody.",
            UNKNOWN,
            "own",
            "a/closed/LICENSE",
        ),
        ("a/closed/code.c", "code", UNKNOWN, "inherited", "a/closed/LICENSE"),
        (
            "a/tagged.c",
            "// SPDX-License-Identifier: BUSL-1.1",
            UNKNOWN,
            "own",
            "a/tagged.c",
        ),
        (
            "a/old.c",
            make_license_header("GPL-3.0").replace("version 3", "version 1"),
            UNKNOWN,
            "own",
            "a/old.c",
        ),
        (
            "a/art/LICENSE",
            "Released under CC BY-NC 4.0",
            "CC-BY-NC-4.0",
            "own",
            "a/art/LICENSE",
        ),
        ("a/quoting.c", gpl_quoting_apache, "GPL-3.0", "own", "a/quoting.c"),
        ("ab/other.py", "code", None, None, None),
        (
            "b/long.txt",
            prose(0, 60_000) + "\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "own",
            "b/long.txt",
        ),
        (None, "All rights reserved.", ALL_RIGHTS_RESERVED, "own", None),
        (None, None, None, None, None),
    ]
    result_df = scan_licenses(
        files(spark, [(None, path, text) for path, text, *_ in cases])
    )
    assert_rows_equal(
        result_df.drop("doc_id", "cosine"),
        [(path, *expected) for path, _, *expected in cases],
    )
    assert "Python" not in get_executed_plan(result_df)


def test_cosine_similarity_matches_reference_tf_idf(spark):
    templates = {
        "one": ["license to use and to share"],
        "two": ["license to look only"],
    }
    text = "A license to use and use and to sell"

    def count_terms(words):
        words = re.findall("[a-z]+", words.lower())
        return Counter(
            words + [f"{first} {second}" for first, second in zip(words, words[1:])]
        )

    def vectorize(words):
        doc_freq = Counter(
            term for template, in templates.values() for term in count_terms(template)
        )
        idf = {term: 1 + math.log(3 / (1 + count)) for term, count in doc_freq.items()}
        return {
            term: (1 + math.log(count)) * idf.get(term, 2)
            for term, count in count_terms(words).items()
        }

    text_vec = vectorize(text)
    template_vec = vectorize(templates["one"][0])
    dot_product = sum(
        weight * template_vec.get(term, 0) for term, weight in text_vec.items()
    )
    (row,) = scan_licenses(
        files(spark, [(1, "x", text)]), templates, least_cosine=0.1
    ).collect()
    cosine = (
        dot_product
        / math.hypot(*text_vec.values())
        / math.hypot(*template_vec.values())
    )
    assert (row.license, row.cosine) == ("one", pytest.approx(cosine, abs=1e-6))


def test_breaks_license_file_ties_by_path_and_handles_empty_input(spark):
    df = files(
        spark,
        [
            (1, "LICENSE-A", "MIT License"),
            (2, "LICENSE-B", "MIT License"),
            (3, "src/x", ""),
        ],
    )
    assert scan_licenses(df).filter("doc_id = 3").first().license_path == "LICENSE-B"
    assert_rows_equal(scan_licenses(df.limit(0)), [])


def test_every_template_matches_its_own_license(spark):
    rows = [
        (i, name, text)
        for name, texts in TEMPLATES.items()
        for i, text in enumerate(texts)
    ]
    result_df = scan_licenses(files(spark, rows))
    assert_rows_equal(
        result_df.select("path", "license", "cosine"),
        [(name, name, 1.0) for _, name, _ in rows],
    )


def test_scan_of_random_file_tree_matches_brute_force(spark):
    templates = {
        "ab-1": ["use ab 1 as you see fit"],
        "cd-2": ["use cd 2 but do not sell it", "forbidden by cd"],
    }
    rng, idf = random.Random(0), {}

    def vectorize(text):
        counts = Counter(
            text.split()
            + [" ".join(pair) for pair in zip(text.split(), text.split()[1:])]
        )
        return {
            term: (1 + math.log(count)) * idf.get(term, 2)
            for term, count in counts.items()
        }

    doc_freq = Counter(
        term
        for texts in templates.values()
        for term in set().union(*map(vectorize, texts))
    )
    idf |= {term: 1 + math.log(3 / (1 + count)) for term, count in doc_freq.items()}

    def detect_license(path, text):
        candidates = [(False, 0, UNKNOWN)] * path.endswith("LICENSE")
        text_vec = vectorize(text)
        for name, template_vec in (
            (name, vectorize(template))
            for name, texts in templates.items()
            for template in texts
        ):
            shared_terms = text_vec.keys() & template_vec.keys()
            dot_product = sum(
                text_vec[term] * template_vec[term] for term in shared_terms
            )
            cosine = (
                dot_product
                / math.hypot(*text_vec.values())
                / math.hypot(*template_vec.values())
            )
            bigram_words = {
                word for term in shared_terms if " " in term for word in term.split()
            }
            if cosine >= 0.6 and bigram_words & {"forbidden", *name.split("-")}:
                name_matches = template_vec.keys() & name.split("-") <= shared_terms
                candidates.append(
                    (name_matches, cosine, name if name_matches else UNKNOWN)
                )
        return max(candidates)[2] if candidates else None

    def make_noisy_template():
        words = rng.choice(sum(templates.values(), [])).split()
        return " ".join(
            word if rng.random() < 0.7 else rng.choice(["x", "1", "cd"])
            for word in words
        )

    folders = ["/".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(400)]
    texts = {
        f"{folder}/{i if i % 15 else 'LICENSE'}": make_noisy_template()
        for i, folder in enumerate(folders)
    }
    expected = []
    for path, text in texts.items():
        ancestor_paths = [
            f"{path[:i]}/LICENSE" for i, char in enumerate(path) if char == "/"
        ]
        sources = [source for source in ancestor_paths if source in texts] + [
            path
        ] * bool(detect_license(path, text))
        expected.append(
            (path, detect_license(sources[-1], texts[sources[-1]]), sources[-1])
            if sources
            else (path, None, None)
        )
    result_df = scan_licenses(
        files(spark, [(0, *file) for file in texts.items()]), templates
    )
    assert_rows_equal(result_df.select("path", "license", "license_path"), expected)
