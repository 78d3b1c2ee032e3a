"""Detect PII by matching regex patterns, validating the matches, and scoring them by context words.

Detection uses only row-level SQL expressions, so there is no shuffle. The patterns use possessive
quantifiers and match only from the start of a run of their characters, which avoids quadratic time
and stack overflows on long texts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.llm import checksums
from laketrail.llm.arrays import flag_contained, let, find_matches
from laketrail.llm.documents import sanitize_text

SCORE_THRESHOLD = 0.6

# Context words within this many characters of a span adjust its score. The window stops at the
# adjacent candidate match.
CONTEXT_CHARS = 48
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.3

# Context words that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "barcode|build|doi|ean|invoice|isbn|order|part|release|serial|sku|tracking|version"
)

# Country codes by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}


@dataclass(frozen=True)
class Recognizer:
    """The detection rule for one kind of PII.

    The leftmost non-overlapping matches of ``pattern`` are accepted if they pass ``valid``;
    substrings of a rejected match are not retried. ``score`` is the base score, which is boosted by
    a nearby word from the ``context`` alternation. If ``certain`` is set, matches are reported
    regardless of score. A match must contain the substring ``marker``, or a digit if no marker is
    set, so a prefilter can skip the search for most texts.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    certain: bool = False
    marker: str | None = None


def _make_digit_validator(
    min_digits: int,
    max_digits: int,
    check: Callable[[Column], Column] = lambda _: F.lit(True),
) -> Callable[[Column], Column]:
    """Build a validator that checks a value's digit count and applies ``check`` to its digits."""

    def is_valid(digits: Column) -> Column:
        return F.when(
            F.length(digits).between(min_digits, max_digits), check(digits)
        ).otherwise(False)

    return lambda value: let(F.regexp_replace(value, "[^0-9]", ""), is_valid)


def _is_ipv4(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_ipv6(value: Column) -> Column:
    n_groups = F.regexp_count(value, F.lit("[^:]+"))
    n_double_colons = F.regexp_count(value, F.lit("::"))
    is_complete = F.when(n_double_colons == 0, n_groups == 8).otherwise(
        (n_double_colons == 1) & n_groups.between(2, 7)
    )
    return is_complete & ~value.rlike(":::|^:[^:]|[^:]:$") & value.rlike("[0-9]")


def _standalone_number_pattern(number_pattern: str) -> str:
    """Wrap a number pattern so that it doesn't match inside a word or a longer number."""
    return rf"(?=[0-9(])(?<![\w+])(?<![0-9][ .,-]){number_pattern}(?!\w|[ .,-][0-9])"


def _iban_pattern() -> str:
    patterns = [
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    ]
    return rf"(?=[A-Z]{{2}}[0-9])(?<!\w)(?:{'|'.join(patterns)})(?!\w)"


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_CARD_CONTEXT_WORDS = (
    "amex|card|carte|credit|debit|diners|karte|kreditkarte|mastercard|tarjeta|visa"
)
_HOST_CONTEXT_WORDS = "address|client|host|ip|ipv4|ipv6|login|server"
_PHONE_CONTEXT_WORDS = (
    "call|cell|fax|handy|mobile|móvil|phone|tel|telefon|telephone|teléfono|téléphone"
)

RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
        0.9,
        "contact|correo|courriel|email|kontakt|mail|mailto",
        certain=True,
        marker="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4,
        0.6,
        _HOST_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        _make_digit_validator(16, 19, checksums.luhn),
        0.8,
        _CARD_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_digit_validator(8, 15),
        0.7,
        _PHONE_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        lambda value: checksums.passes_mod97(F.replace(value, F.lit(" "))),
        0.9,
        "account|bank|compte|cuenta|iban|konto",
    ),
    Recognizer(
        "short_card",
        _standalone_number_pattern("[34](?:[ -]?[0-9]){12,14}"),
        _make_digit_validator(13, 15, checksums.luhn),
        0.5,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{0,4}+(?![\w:])",
        _is_ipv6,
        0.6,
        _HOST_CONTEXT_WORDS,
        marker=":",
    ),
    Recognizer(
        "local_phone",
        _standalone_number_pattern(
            r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}"
        ),
        _make_digit_validator(9, 12),
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "social_security",
        _standalone_number_pattern(
            "(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"
        ),
        _make_digit_validator(9, 9),
        0.5,
        "social security|ssn|taxpayer",
    ),
    Recognizer(
        "health_number",
        _standalone_number_pattern("[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{4}"),
        _make_digit_validator(10, 10, checksums.mod11),
        0.3,
        "health|nhs|patient",
    ),
    Recognizer(
        "bank_routing",
        _standalone_number_pattern("[0-9]{9}"),
        _make_digit_validator(9, 9, checksums.routing),
        0.3,
        "aba|routing|rtn",
    ),
)


def find_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = SCORE_THRESHOLD,
) -> Column:
    """Return the ``kind``, ``start``, ``end`` and ``score`` of each PII span.

    Spans are ordered by recognizer, then by start. Offsets are zero-based code point positions, and
    the end is exclusive. Spans from ``certain`` recognizers are always included, even if they
    overlap. Others must score at least ``threshold`` and must not be contained in another span. A
    null or empty text has no spans.
    """

    def find_candidates(clean_text: Column, has_digit: Column) -> Column:
        span_arrays = []
        for rank, recognizer in enumerate(recognizers):
            may_match = (
                clean_text.contains(recognizer.marker)
                if recognizer.marker
                else has_digit
            )
            min_score = 0.0 if recognizer.certain else threshold
            span_arrays.append(
                F.when(
                    may_match,
                    _apply_recognizer(clean_text, recognizer, rank, min_score),
                )
            )
        return F.flatten(F.array_compact(F.array(*span_arrays)))

    candidates = let(
        sanitize_text(text),
        lambda clean_text: let(
            clean_text.rlike("[0-9]"),
            lambda has_digit: find_candidates(clean_text, has_digit),
        ),
    )
    accepted_spans = F.filter(
        flag_contained(candidates, "rank"), lambda s: s["certain"] | ~s["contained"]
    )
    return F.transform(
        F.sort_array(accepted_spans),
        lambda s: s.dropFields("rank", "certain", "contained"),
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a ``<KIND>`` tag. Partially overlapping spans produce adjacent tags."""

    def replace_spans(sorted_spans: Column, chars: Column) -> Column:
        def build_segment(i: Column) -> Column:
            start = F.coalesce(F.get(sorted_spans, i - 1)["end"], F.lit(0))
            end = F.coalesce(F.get(sorted_spans, i)["start"], F.size(chars))
            gap_text = F.array_join(
                F.slice(chars, start + 1, F.greatest(end - start, F.lit(0))), ""
            )
            tag = F.concat(
                F.lit("<"), F.upper(F.get(sorted_spans, i)["kind"]), F.lit(">")
            )
            return F.concat_ws("", gap_text, tag)

        return F.array_join(
            F.transform(F.sequence(F.lit(0), F.size(sorted_spans)), build_segment), ""
        )

    outer_spans = F.filter(
        flag_contained(spans, "kind"), lambda span: ~span["contained"]
    )
    redacted = let(
        outer_spans,
        lambda sorted_spans: let(
            F.split(text, ""), lambda c: replace_spans(sorted_spans, c)
        ),
    )
    return F.when(F.size(spans) == 0, text).otherwise(redacted)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, the ``spans`` from ``find_spans``, and the ``redacted`` text.

    A null text has no spans and stays null. Texts are not truncated, duplicate rows are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    spans_df = docs.select(
        "doc_id", "text", find_spans("text", recognizers, threshold).alias("spans")
    )
    return spans_df.select(
        "doc_id", "spans", redact(F.col("text"), F.col("spans")).alias("redacted")
    )


def _apply_recognizer(
    text: Column, recognizer: Recognizer, rank: int, min_score: float
) -> Column:
    def compute_score(context: Column) -> Column:
        def has_any(words: str) -> Column:
            return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast(
                "double"
            )

        adjustment = CONTEXT_BOOST * has_any(
            recognizer.context
        ) - CONTEXT_PENALTY * has_any(NEGATIVE_CONTEXT_WORDS)
        return F.round(
            F.greatest(F.least(recognizer.score + adjustment, F.lit(1.0)), F.lit(0.0)),
            2,
        )

    def build_span(match: Column) -> Column:
        context = _context_window(match["before"], match["after"])
        return F.struct(
            F.lit(rank).alias("rank"),
            F.lit(recognizer.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            let(context, compute_score).alias("score"),
            F.lit(recognizer.certain).alias("certain"),
        )

    matches = find_matches(text, F.lit(recognizer.pattern))
    valid_matches = F.filter(matches, lambda match: recognizer.valid(match["value"]))
    return F.filter(
        F.transform(valid_matches, build_span), lambda span: span["score"] >= min_score
    )


def _context_window(before: Column, after: Column) -> Column:
    """Return a span's context, padding truncated ends with a letter so "ho|tel" can't match "tel"."""
    max_chars = F.lit(CONTEXT_CHARS)
    left_pad, right_pad = (
        F.when(F.length(side) > max_chars, "x") for side in (before, after)
    )
    return F.concat_ws(
        "",
        left_pad,
        F.right(before, max_chars),
        F.lit(" "),
        F.left(after, max_chars),
        right_pad,
    )
