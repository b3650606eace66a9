"""Tests that rule-based PII spans match reference regexes and that weak supervision adds the expected spans."""

import hashlib
import random
import re

import numpy as np
import pytest

from inkmill.llm import queries
from inkmill.llm.pii import (
    estimate_reliabilities,
    find_personal_data,
    fit_span_model,
    mask_personal_data,
)
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tests.support import assert_rows_equal

# All names, numbers, addresses and credentials here are synthetic test data.
MASKING_CASES = {
    "Write to ann.lee@mail.example.com.": "Write to <EMAIL>.",
    "or to josé.49@example.org now": "or to <EMAIL> now",
    "contact bob [at] example [dot] com please": "contact <EMAIL> please",
    "Call (212) 555-0147 or +1 (212) 555-0148": "Call <PHONE> or <PHONE>",
    "host 192.0.2.7 and 2001:db8:0:1::7": "host <IP> and <IP>",
    "cards 4111 1111 1111 1111 and amex 3782 822463 10005": "cards <CARD> and amex <CARD>",
    "ssn 123-45-6789": "ssn <SSN>",
    'token = "9b0b3c6a43eb78aa99cbd7049c572391"': 'token = "<SECRET>"',
    "Dear Sarah Quillfeather, ask Dr. Inkwell": "Dear <NAME>, ask Dr. <NAME>",
    "Then Mary Jane Blotter and John Nib Left": "Then <NAME> and <NAME> Left",
    "she lives at 12 Paper Mill Lane": "she lives at <ADDRESS>",
}
NON_PII_TEXTS = [
    "It happened on 2024-03-15 at 10:30:00, between 1990-2005.",
    "order 1234567890123456 has the isbn 978-3-16-148410-0",
    "Licensed under the Apache License, Version 2.0, near George Street School",
    "password: changeme_please and pi is 31.415926",
]


def luhn(text):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", text))]
    checksum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(re.findall("[0-9]", text)) <= 15,
    ),
}


def test_rule_based_spans_match_reference_and_appear_in_final_spans(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"..@@ -_+(😀é\n",
        "a",
        "b.c",
        "1",
        "0255",
        "256",
        "1.2.",
        "+4",
        "5550147",
        "4111111111111111",
        "x@y.z",
    ]
    texts = [None, *("".join(rng.choices(fragments, k=25)) for _ in range(1500))]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.personal_data_spans(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) and all(
        any(row[f"n_{kind}"] for row in rows) for kind in REFERENCE_DETECTORS
    )
    for row in rows:
        text = texts[row.doc_id] or ""
        spans = {
            kind: [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text)
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        }
        rule_spans = sum(spans.values(), [])
        assert [row[f"n_{kind}"] for kind in spans] == list(map(len, spans.values()))
        assert (
            row.base_sha256 == hashlib.sha256(",".join(rule_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in rule_spans
        ] == rule_spans


def test_masks_pii_and_preserves_other_content(spark):
    long_runs = ["a" * 200_000 + " ann@example.com", "1" * 200_000 + " 192.0.2.1"]
    cases = MASKING_CASES | dict(
        zip(long_runs, ["a" * 200_000 + " <EMAIL>", "1" * 200_000 + " <IP>"])
    )
    rows = [*edge_case_rows(), *enumerate([*cases, *NON_PII_TEXTS], 100)]
    df = with_conflicting_columns(documents(spark, rows))
    expected_df = with_conflicting_columns(
        documents(spark, [(doc_id, cases.get(text, text)) for doc_id, text in rows])
    )
    masked_df = mask_personal_data(df, fit_span_model(df))
    assert masked_df.dtypes == df.dtypes
    assert_rows_equal(masked_df, expected_df.collect())


def test_classifier_learns_context_not_covered_by_labeling_functions(spark):
    train_texts = [f"please ring 212-555-{i:04d} tonight" for i in range(30)]
    train_texts += [
        f"{word} ring 2{i:02d}-555-0100 soon" for i, word in enumerate("abcdefghij")
    ]
    unlabeled_df = documents(
        spark, ["please ring 55501479 tonight", "it weighs 55501479 grams"]
    )
    untrained_model = fit_span_model(documents(spark, []))
    assert_rows_equal(
        find_personal_data(unlabeled_df, untrained_model), [(0, []), (1, [])]
    )
    spans_by_doc = dict(
        find_personal_data(
            unlabeled_df, fit_span_model(documents(spark, train_texts))
        ).collect()
    )
    assert spans_by_doc == {0: [("phone", 12, 20, False)], 1: []}
    assert_rows_equal(find_personal_data(documents(spark, []), untrained_model), [])


def test_reliabilities_are_recovered_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.55, 0.3])
    true_labels = rng.choice([-1, 1], (30_000, 1))
    noisy_labels = np.where(
        rng.random((30_000, 5)) < true_reliabilities, true_labels, -true_labels
    )
    votes = noisy_labels * (rng.random((30_000, 5)) < 0.6)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts) == pytest.approx(
        true_reliabilities, abs=0.02
    )


def test_masking_handles_long_candidates_and_distant_context_words(spark):
    texts = [
        f"{'n' * length} [at] example [dot] com" for length in (55, 64, 75, 5000)
    ] + [f"call{' ' * 500}5550147"]
    df = documents(spark, texts)
    masked_df = mask_personal_data(df, fit_span_model(df))
    assert_rows_equal(
        masked_df.select("text"), zip(["<EMAIL>"] * 4 + [f"call{' ' * 500}<PHONE>"])
    )
