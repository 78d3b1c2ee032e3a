"""Detect licenses with an ordered list of signature rules.

Each text is tokenized into words. A rule's regex runs only if the text contains all of the rule's
keywords, so most texts skip every rule. Overlapping detections are then resolved by containment
and rule priority. All logic is per-row SQL expressions, and the rules are embedded as a single
literal, so the query plan doesn't grow with the number of rules.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.llm.arrays import flag_contained, let, find_matches
from laketrail.llm.documents import sanitize_text

RULES_FILE = Path(__file__).with_name("license_rules.txt")

# Matches anything but ASCII punctuation, whitespace and control characters. Lowercase A-Z first.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Confidence that a text is covered by the license, for each kind of signature.
CONFIDENCE_BY_KIND = {
    "tag": 1.0,
    "text": 0.95,
    "link": 0.9,
    "name": 0.8,
    "phrase": 0.6,
    "hint": 0.4,
}

_RULES_SCHEMA = """array<struct<
    priority: int, label: string, kind: string, confidence: double, keywords: array<string>,
    pattern: string
>>"""


@dataclass(frozen=True)
class LicenseRule:
    """A regex ``pattern`` over single-spaced whole words; every match must contain ``keywords``."""

    label: str
    kind: str
    keywords: tuple[str, ...]
    pattern: str

    def __post_init__(self):
        if self.kind not in CONFIDENCE_BY_KIND or not self.keywords:
            raise ValueError(
                f"a rule needs keywords and a kind among {list(CONFIDENCE_BY_KIND)}: {self}"
            )


def load_rules(path: str | Path = RULES_FILE) -> tuple[LicenseRule, ...]:
    """Load rules from ``label ; kind ; keywords ; pattern`` lines, listed highest priority first."""
    lines = (
        line.strip() for line in Path(path).read_text(encoding="utf-8").splitlines()
    )
    rows = (
        map(str.strip, line.split(";")) for line in lines if line and line[0] != "#"
    )
    return tuple(
        LicenseRule(label, kind, tuple(keywords.split()), pattern)
        for label, kind, keywords, pattern in rows
    )


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` for each input row.

    A detection has its rule's ``label``, ``kind``, ``priority`` (0 is highest) and ``confidence``,
    and the word offsets ``start`` (inclusive) and ``end`` (exclusive). It is ``suppressed`` if it
    is contained in a longer detection, or overlaps a higher-priority one that is not itself
    contained. ``labels`` holds the sorted labels of the unsuppressed detections, and ``score`` is
    their maximum confidence, or 0 if there are none.

    Null text is treated as empty. Texts are scanned in full, duplicate rows are preserved, other
    columns are ignored, and empty input returns an empty result.
    """
    lowercased = F.translate(
        sanitize_text("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized = docs.select(
        "doc_id",
        F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    detections = _flag_suppressed(
        _detect_licenses(F.col("words"), load_rules() if rules is None else rules)
    )
    scanned = tokenized.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        detections.alias("detections"),
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return scanned.withColumns(
        {
            "labels": F.sort_array(F.array_distinct(unsuppressed["label"])),
            "score": F.coalesce(F.array_max(unsuppressed["confidence"]), F.lit(0.0)),
        }
    )


def _detect_licenses(words: Column, rules: Sequence[LicenseRule]) -> Column:
    # Each word is followed by one space, so counting the preceding spaces gives the word offset.
    rule_records = [
        asdict(rule)
        | {"priority": priority, "confidence": CONFIDENCE_BY_KIND[rule.kind]}
        | {"pattern": f"(?<![^ ])(?:{rule.pattern}) "}
        for priority, rule in enumerate(rules)
    ]
    rules_array = F.from_json(F.lit(json.dumps(rule_records)), _RULES_SCHEMA)
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})

    def prefilter_rules(found_keywords: Column) -> Column:
        def has_keywords(rule: Column) -> Column:
            return F.forall(
                rule["keywords"],
                lambda keyword: F.array_contains(found_keywords, keyword),
            )

        return F.when(
            F.size(found_keywords) > 0, F.filter(rules_array, has_keywords)
        ).otherwise(F.array())

    def count_spaces(segment: Column) -> Column:
        return F.octet_length(segment) - F.octet_length(F.replace(segment, F.lit(" ")))

    def apply_rule(normalized: Column, rule: Column) -> Column:
        metadata = rule.dropFields("keywords", "pattern")
        return F.transform(
            find_matches(normalized, rule["pattern"], count_spaces),
            lambda match: metadata.withField("start", match["start"]).withField(
                "end", match["end"]
            ),
        )

    def apply_rules(candidates: Column) -> Column:
        normalized = F.when(
            F.size(candidates) > 0, F.concat(F.array_join(words, " "), F.lit(" "))
        )
        return let(
            normalized,
            lambda text: F.flatten(
                F.transform(candidates, lambda r: apply_rule(text, r))
            ),
        )

    found_keywords = F.array_intersect(words, F.split(F.lit(" ".join(keywords)), " "))
    return let(let(found_keywords, prefilter_rules), apply_rules)


def _flag_suppressed(detections: Column) -> Column:
    """Sort detections by start offset and add the ``suppressed`` flag."""

    def suppress_by_priority(outer: Column) -> Column:
        """Flag detections that overlap a higher-priority detection.

        No detection in ``outer`` contains another, so both starts and ends are increasing. A
        detection of n words therefore overlaps fewer than n others on either side.
        """

        def flag_detection(current: Column, i: Column) -> Column:
            def suppresses_current(other: Column) -> Column:
                overlaps = (other["start"] < current["end"]) & (
                    current["start"] < other["end"]
                )
                return overlaps & (other["priority"] < current["priority"])

            length = current["end"] - current["start"]
            neighbors = F.slice(outer, F.greatest(i - length, F.lit(0)) + 1, 2 * length)
            return current.withField(
                "suppressed", F.exists(neighbors, suppresses_current)
            )

        return F.transform(outer, flag_detection)

    def resolve_overlaps(flagged: Column) -> Column:
        inner = F.filter(flagged, lambda detection: detection["contained"])
        outer = F.filter(flagged, lambda detection: ~detection["contained"])
        suppressed = F.transform(
            inner, lambda detection: detection.withField("suppressed", F.lit(True))
        )
        return F.concat(let(outer, suppress_by_priority), suppressed)

    def select_output_fields(detection: Column) -> Column:
        names = (
            "start",
            "end",
            "priority",
            "label",
            "kind",
            "confidence",
            "suppressed",
        )
        return F.struct(*[detection[name].alias(name) for name in names])

    resolved = let(flag_contained(detections, "priority"), resolve_overlaps)
    return F.sort_array(F.transform(resolved, select_output_fields))
