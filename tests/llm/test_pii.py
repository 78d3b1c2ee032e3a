"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from laketrail.llm import queries
from laketrail.llm.pii import detect_pii
from tests.comparing import records
from tests.llm.corpus import EDGE_CASE_TEXTS, read_rows

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_card(text: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(text)[::-1])
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_results(docs) -> list[dict]:
    return sorted(records(detect_pii(docs)), key=lambda row: row["doc_id"] or 0)


def test_base_pii_types_match_reference_detectors(documents):
    rng = random.Random(4)
    fragments = [
        *"@.-_+ ()1é😀\n",
        "a",
        "b.c",
        "0",
        "255",
        "256",
        "1.2.3.4",
        "+49 30",
        "x@y.z",
        CARD_NUMBER,
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "0" * 30 + "1.2.3.4", "9" * 30 + ".2.3.4.5", "٣.1.2.3"]
    texts += EDGE_CASE_TEXTS[:-1]
    actual = [
        [
            tuple(span.values())[:3]
            for span in row["spans"]
            if span["kind"] in REFERENCE_DETECTORS
        ]
        for row in collect_pii_results(documents(texts))
    ]
    assert actual == list(map(plain_spans, texts))
    assert {kind for spans in actual for kind, _, _ in spans} == set(
        REFERENCE_DETECTORS
    )


def test_sample_digests_match_reference(spark, sample):
    report_df = queries.query_pii(spark, str(sample))
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    rows = {row["doc_id"]: row for row in records(report_df)}
    for doc in read_rows(sample, "documents"):
        spans, row = plain_spans(doc["text"]), rows[doc["doc_id"]]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert row["spans"] == serialized_spans
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in REFERENCE_DETECTORS
        )


def test_checksums_and_context_determine_redaction_and_scores(documents):
    cases = {
        "Pay to DE89 3704 0044 0532 0130 00 NOW": ("Pay to <IBAN> NOW", [0.9]),
        "iban GB82WEST12345698765432.": ("iban <IBAN>.", [1.0]),
        "iban GB82WEST12345698765433.": None,
        "Amex: 3782 822463 10005": ("Amex: <SHORT_CARD>", [0.85]),
        "Amex: 3782 822463 10006": None,
        "we counted 378282246310005": None,
        "card order 378282246310005": None,
        f"visa {CARD_NUMBER}": ("visa <CARD>", [1.0]),
        f"😀 {CARD_NUMBER} 😀": ("😀 <CARD> 😀", [0.8]),
        f"{CARD_NUMBER} is the invoice": ("<CARD> is the invoice", [0.5]),
        f"invoice{' ' * 60}{CARD_NUMBER}": (f"invoice{' ' * 60}<CARD>", [0.8]),
        "TÉLÉPHONE (212) 555-0142": ("TÉLÉPHONE <LOCAL_PHONE>", [0.65]),
        "hotel (212) 555-0142": None,
        f"hotel{' ' * 45}(212) 555-0142": None,
        "call +1 (212) 555-0142": ("call <PHONE>", [1.0]),
        "SSN 123-45-6789, not 666-45-6789": (
            "SSN <SOCIAL_SECURITY>, not 666-45-6789",
            [0.85],
        ),
        "NHS 943 476 5919": ("NHS <HEALTH_NUMBER>", [0.65]),
        "NHS 943 476 5918": None,
        "routing 123456780": ("routing <BANK_ROUTING>", [0.65]),
        "routing 123456789": None,
        "from 2001:db8::1 at 12:30:45, std::add": (
            "from <IPV6> at 12:30:45, std::add",
            [0.6],
        ),
        "root@10.0.0.1!": ("<EMAIL>!", [0.9, 0.6]),
        "+1 212 555 0142@example.com": ("<PHONE><EMAIL>", [0.9, 0.7]),
    }
    for (text, expected), row in zip(
        cases.items(), collect_pii_results(documents(cases)), strict=True
    ):
        scores = [span["score"] for span in row["spans"]]
        assert (row["redacted"], scores) == (expected or (text, []))


def test_handles_long_repetitive_texts_and_many_spans(documents):
    long_texts = [
        "a" * 10**6 + " @",
        "1" * 10**6,
        "1 " * 10**5,
        "1." * 50_000,
        "a@b" + ".c" * 10**5,
    ]
    rows = collect_pii_results(
        documents([*long_texts, "+1" * 10**5, ":" * 10**5, "é x@y.z" * 20_000])
    )
    assert [len(row["spans"]) for row in rows] == [0, 0, 0, 12_500, 1, 0, 0, 20_000]
    assert rows[-1]["redacted"] == "é <EMAIL>" * 20_000


def test_handles_nulls_duplicate_rows_and_empty_input(documents):
    rows = collect_pii_results(documents([(None, None), (1, "x@y.z"), (1, "x@y.z")]))
    assert [row["redacted"] for row in rows] == [None, "<EMAIL>", "<EMAIL>"]
    assert collect_pii_results(documents([])) == []
