import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartwatch.llm.pii.boosting import fit_calibration, fit_boosted_trees, sigmoid
from chartwatch.llm.pii.detector import fit_detector
from chartwatch.llm.pii.seeds import generate_seed_examples
from chartwatch.llm.queries import personal_data
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.brute_force import find_rule_based_pii_spans
from tests.llm.corpora import make_edge_case_documents, read_stored_rows, table

# All addresses, numbers and credentials in this module are synthetic.

# PII in the stored corpus that the rule-based patterns do not cover: secret keys, and phone or
# card numbers immediately followed by another number.
EXTRA_PATTERNS = {
    "secret": r'AKIA\w{16}|(?i:(?<=password=)\w+|(?<=")[0-9a-f]{40})',
    "number": r"(\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}) [\d. ]*\d",
}


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_seed_examples(spark))


def redact(spark, detector, texts):
    redacted_df = table(spark, list(enumerate(texts))).select(
        "doc_id", detector.redacted()
    )
    return [text for _, text in sorted(redacted_df.collect())]


def test_boosted_trees_learn_feature_interaction_and_match_generated_sql(spark):
    features = np.random.default_rng(0).integers(0, 6, (400, 3))
    labels = (features[:, 0] > 1) != (features[:, 2] > 3)
    model = fit_boosted_trees(features[:300], labels[:300])
    assert ((model.margins(features[300:]) > 0) == labels[300:]).all()
    features_df = table(
        spark, list(enumerate(features.tolist())), "doc_id BIGINT, f ARRAY<INT>"
    )
    expected = enumerate(model.margins(features))
    assert_same_rows(features_df.selectExpr("doc_id", model.sql("f")), expected)


def test_calibration_recovers_true_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(len(margins)) < sigmoid(0.5 * margins - 1)
    assert fit_calibration(margins, labels) == pytest.approx((0.5, -1), abs=0.05)


def test_detector_is_accurate_on_held_out_examples(spark, detector):
    rows = (
        generate_seed_examples(spark, 2000, seed=1)
        .select("spans", detector.spans())
        .collect()
    )
    is_correct = [
        list(map(tuple, expected)) == [(s.start, s.end) for s in predicted]
        for expected, predicted in rows
    ]
    assert np.mean(is_correct) > 0.97


def test_query_finds_all_rule_based_spans_and_secrets_without_false_positives(
    spark, large_dir
):
    result_df = personal_data(spark, large_dir)
    texts = dict(read_stored_rows(large_dir))
    for row in result_df.collect():
        spans = (
            find_rule_based_pii_spans(texts[row.doc_id])
            if re.search("[0-9@]", texts[row.doc_id])
            else []
        )
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        kinds = [kind for kind, _, _ in spans]
        assert list(row[1:5]) == [
            kinds.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        for kind, pattern in EXTRA_PATTERNS.items():
            matches = re.finditer(pattern, texts[row.doc_id])
            expected_spans += [
                f"{kind}:{match.start()}:{match.end()}" for match in matches
            ]
        assert row.spans == ",".join(expected_spans)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_rule_based_spans_match_reference_patterns_on_random_text(spark, detector):
    rng = random.Random(0)
    fragments = [*"aZ0159@@..+- (_😀\n", "255.", "256.", "007.", "a@b.c", "+49 30 "]
    fragments.append("4111 1111 1111 1111")
    docs = [
        (n, "".join(rng.choices(fragments, k=40))) for n in range(100, 1600)
    ] + make_edge_case_documents()
    rule_based_spans = F.filter(detector.spans(), lambda span: span.is_certain)
    spans_df = (
        table(spark, docs)
        .select("doc_id", F.inline(rule_based_spans))
        .drop("probability", "is_certain")
    )
    assert_same_rows(
        spans_df,
        [(n, *span) for n, text in docs for span in find_rule_based_pii_spans(text)],
    )


def test_uses_context_to_distinguish_pii_from_similar_text(spark, detector):
    cases = {
        "Please call 2025550143 tonight.": "Please call [NUMBER] tonight.",
        "Your order 2025550143 has left.": None,
        f'Set token = "{"3fa9c1d2" * 5}" first.': 'Set token = "[SECRET]" first.',
        f"Fixed in commit {'3fa9c1d2' * 5} today.": None,
        "Ask jo [at] example [dot] org about it.": "Ask [MAILBOX] about it.",
        "She moved to 12 Maple Street in May.": "She moved to [ADDRESS] in May.",
        "On 2021-03-14 at 15:09:26, version 4.0 came out. Reason: unknown": None,
    }
    assert redact(spark, detector, cases) == [
        expected or text for text, expected in cases.items()
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, detector):
    texts = [
        "😀 a@b.co\ufeff é 10.0.0.1",
        "x 1.2.3.4@5.6.7.8.net y",
        None,
        "",
        "a@b.co",
        "a@b.co",
    ]
    expected = [
        "😀 [EMAIL]\ufeff é [IP]",
        "x [EMAIL] y",
        None,
        "",
        "[EMAIL]",
        "[EMAIL]",
    ]
    assert redact(spark, detector, texts) == expected


def test_long_texts_do_not_cause_quadratic_runtime_or_stack_overflow(spark, detector):
    texts = ["é a@b.co " * 30_000, "a" * 500_000 + " @", "a@b" + ".c" * 200_000]
    texts.append("+1" + " " * 300_000)
    expected = ["é [EMAIL] " * 30_000, texts[1], "[EMAIL]", texts[3]]
    assert (
        redact(spark, detector, [*texts, "1 " * 200_000, "1" * 400_000])[:4] == expected
    )


def test_detects_only_rule_based_pii_without_training_examples(spark):
    untrained_detector = fit_detector(generate_seed_examples(spark, 0))
    assert redact(spark, untrained_detector, ["a@b.co password=hunter2222"]) == [
        "[EMAIL] password=hunter2222"
    ]
    assert redact(spark, untrained_detector, []) == []
