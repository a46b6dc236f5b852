"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
from base64 import b32encode
from random import Random

import numpy as np
import pytest

from pulsemill.llm.pii.boosting import BoostedTrees
from pulsemill.llm.pii.candidates import find_high_confidence_spans
from pulsemill.llm.pii.detector import PiiDetector
from pulsemill.llm.pii.examples import generate_synthetic_annotations
from tests.comparison import assert_rows_equal
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
)

PRIVATE_KEY = "\n".join(
    [
        "-----BEGIN RSA PRIVATE KEY-----",
        *["MadeUp+0" * 8] * 25,
        "-----END RSA PRIVATE KEY-----",
    ]
)
REDACTIONS = {
    "😀 write to ann.lee@mail.example.com.": "😀 write to [EMAIL].",
    "or to ann [at] example [dot] org instead": "or to [EMAIL] instead",
    "from 10.0.0.255 and fe80::1c2d:3e": "from [IP] and [IP]",
    "paid with 4111 1111 1111 1111 today": "paid with [CARD] today",
    "two 4111111111111111 5500005555555559 cards": "two [CARD] [CARD] cards",
    "mistyped card 4111111111111112 again": "mistyped card [CARD] again",
    "ring +1 (555) 010-4477 190.137.223.204 now": "ring [PHONE] [IP] now",
    "ring (555) 010-4477, or phone 5550104477": "ring [PHONE], or phone [PHONE]",
    "both +378282246310005 kinds": "both [PHONE] kinds",
    "ssn 078-05-1120 on file": "ssn [NATIONAL_ID] on file",
    "pay GB82 WEST 1234 5698 7654 32 soon": "pay [IBAN] soon",
    'token = "f32ab9ba2834a0d390df92664b1272635dbc0ec6"': 'token = "[SECRET]"',
    'token = "f32ab4111111111111111d664b1272635dbc0ec6"': 'token = "[SECRET]"',
    "ask renée.li@example.fr first": "ask [EMAIL] first",
    f"with AKIA{'MADEUPKY' * 2} we": "with [SECRET] we",
    f"sent xoxb-{'made-up-' * 4}x along": "sent [SECRET] along",
    f"got eyJ{'.'.join(['MadeUp0' * 4] * 3)} back": "got [SECRET] back",
    f"see\n{PRIVATE_KEY}\nabove": "see\n[SECRET]\nabove",
}
NON_PII_TEXTS = (
    "order 4111111111111112 shipped",
    "commit f32ab9ba2834a0d390df92664b1272635dbc0ec6 merged",
    "on 2024-03-10 at 10:11:12, for 1 200 000 people",
    "build 999.1.2.700 of tool@latest, Version 2.0.",
    "invoice 5550104477 and isbn 978-3-161-48410-0",
    "ASIA and ASIANDEVELOPMENTBANKING, or a -----BEGIN PRIVATE KEY----- line",
)


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(generate_synthetic_annotations(spark))


def find_expected_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card_number(value):
        luhn_digits = "".join(
            str(n * (1 + i % 2)) for i, n in enumerate(extract_digits(value)[::-1])
        )
        return (
            14 <= len(extract_digits(value)) <= 19
            and sum(extract_digits(luhn_digits)) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_high_confidence_spans_match_reference_regexes():
    rng, kinds = Random(3), set()
    fragments = [
        *"..@+- (_é٣",
        "a",
        "b.c",
        "0",
        "1.2",
        ".255",
        "256",
        "0007",
        "4111",
        "11111111",
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 25)))
        assert find_high_confidence_spans(text) == find_expected_spans(text), text
        kinds.update(span.kind for span in find_high_confidence_spans(text))
    assert len(kinds) == 4


def test_redacts_pii_and_preserves_similar_non_pii(spark, detector):
    non_pii_rows = [(0, text) for text in NON_PII_TEXTS] + EDGE_CASE_ROWS
    corpus_df = with_clashing_columns(
        documents(spark, [(1, text) for text in REDACTIONS] + non_pii_rows)
    )
    redacted_df = detector.redact(corpus_df)
    assert redacted_df.columns == corpus_df.columns
    expected = [(1, text) for text in REDACTIONS.values()] + non_pii_rows
    assert_rows_equal(redacted_df.select("doc_id", "text"), expected)


def test_span_offsets_use_code_points_in_very_long_text(spark, detector):
    text = f"😀{'a' * 200_000} {'7' * 200_000} {'.' * 200_000} x@y.z"
    detections_df = detector.find(
        with_clashing_columns(documents(spark, [(1, text), (2, None)]), "PII")
    )
    spans = {
        row["doc_id"]: [tuple(span) for span in row["pii"]]
        for row in detections_df.collect()
    }
    assert (
        spans[1][-1] == ("email", len(text) - 5, len(text), 1.0, True)
        and spans[2] == []
    )


def test_precision_recall_and_calibration_on_held_out_examples(spark, detector):
    is_correct = []
    probabilities = []
    num_true_spans = 0
    for row in detector.find(
        generate_synthetic_annotations(spark, 1500, seed=1)
    ).collect():
        num_true_spans += len(row["spans"])
        is_correct += [span[:3] in map(tuple, row["spans"]) for span in row["pii"]]
        probabilities += [span["chance"] for span in row["pii"]]
    assert sum(is_correct) / num_true_spans > 0.93 and np.mean(is_correct) > 0.93
    assert np.mean(probabilities) == pytest.approx(np.mean(is_correct), abs=0.03)


def test_fully_redacts_random_credentials(spark, detector):
    rng, rows, expected = Random(5), [], []
    for doc_id in range(2000):
        template = f'{random_text(doc_id, 6)} token = "{{}}" {random_text(-doc_id, 9)} {{}} {random_text(doc_id, 2)}'
        token = rng.randbytes(20).hex()
        key = "AKIA" + b32encode(rng.randbytes(10)).decode()
        rows.append((doc_id, template.format(token, key)))
        expected.append((doc_id, template.format("[SECRET]", "[SECRET]")))
    assert_rows_equal(
        detector.redact(documents(spark, rows)).select("doc_id", "text"), expected
    )


def test_boosted_trees_learn_xor_feature_interaction():
    features = np.random.default_rng(0).integers(0, 6, (2000, 4)).astype(float)
    labels = (features[:, 0] > 1) ^ (features[:, 2] > 3)
    model = BoostedTrees.fit(features[:1500], labels[:1500], trees=10, depth=2)
    assert np.array_equal(model.margins(features[1500:]) > 0, labels[1500:])


def test_empty_tables(spark, detector):
    assert detector.find(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        PiiDetector.fit(generate_synthetic_annotations(spark, 0))
