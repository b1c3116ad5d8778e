"""Detect and redact credentials using regex rules and sliding-window entropy.

Regex rules match known formats. In addition, every long run of key-like characters is a candidate.
An allow-list masks the parts that only look random, such as identifiers. A window then slides over
each remaining run of a single character class, and the candidate is flagged as a secret if any
window's entropy is close to that of random characters from that class.

Everything is a column expression: there is no Python on the executors and no shuffle.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.llm.expressions import let, find_match_spans, prefix_scan
from edgeframe.llm.texts import null_to_empty


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags a full ``pattern`` match if its ``group`` is at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An ``alphabet`` with its ``window`` size and ``min_entropy`` threshold (bits per character)."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float

    def __post_init__(self) -> None:
        if not 0 < self.window < 128:
            raise ValueError(f"a window holds 1 to 127 characters, not {self.window}")


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Smallest alphabet first. Random keys slightly longer than the window are almost always detected.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 20, 3.8
    ),
)

_PLAIN_WORD = r"(?:(?:v[0-9]|[A-Z])?[a-z]{3,}+|[A-Z]{4,}+)[0-9]*+"
# Identifier components: a capitalised word, and optional adjacent acronyms and numbers.
_WORD = r"(?:(?=[AEIOUY]|..?[aeiouy]|.[a-z]{3})[A-Z][a-z]{2,}+|A[st]|By|I[dfns]|No|O[fnr]|To|Up)"
_ACRONYM = r"(?:[A-Z]{1,6}[a-z]?)?(?:[0-9]{1,4}(?:[a-z]|[A-Z]{1,4})?)?"
_IDENTIFIER = rf"[a-z]*+(?:(?:[A-Z][a-z]++)++[0-9]*+|(?:{_ACRONYM}{_WORD})++{_ACRONYM})"
_ALNUM = "[A-Za-z0-9]"

# Known false positives, masked out of a candidate. The rest of the candidate is still checked.
ALLOW_LIST = (
    # Subresource integrity hashes.
    r"^sha(?:256|384|512)-.*",
    # Example keys from documentation, which conventionally have this suffix.
    r"^.*[A-Za-z0-9]EXAMPLE(?:KEY)?$",
    # UUIDs.
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    # A word or number that forms a complete token between separators.
    rf"(?<!{_ALNUM})(?:{_PLAIN_WORD}|[0-9]{{3,}}+)(?!{_ALNUM})",
    # An identifier that forms a complete token of 13+ characters. Shorter ones may be part of a key.
    rf"(?<!{_ALNUM})(?={_ALNUM}{{13}}){_IDENTIFIER}(?!{_ALNUM})",
    # Placeholders and sequential letters or digits.
    r"(?i:example|placeholder|x{6,}|abcdefgh(?:ijklmnop(?:qrstuv(?:wxyz)?)?)?)|0?1234567(?:890?)?",
)

# Fixed-point unit for entropy terms, so rounding error does not accumulate as the window slides.
_ENTROPY_UNIT = 2.0**-48
_ROUNDING_TOLERANCE = 1e-9
_SECTION_WINDOWS = 256
_UTF32_BOM = b"\x00\x00\xfe\xff"


def find_secret_spans(
    text: str | Column,
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return an array of ``(kind, start, end)`` for all secrets in a text; empty if it is null.

    Offsets are zero-based code points, and ``end`` is exclusive. Spans of different kinds may
    overlap. They are sorted by start, then by rule order, with entropy spans last. An entropy span
    takes the kind of the first class that flags it. It covers the whole candidate, since part of a
    key may look like a word by chance. The allow-list does not apply to rule matches.

    Runtime is linear in text and candidate length. Scanning a candidate stops at its first hit.
    """
    text = null_to_empty(text)
    span_arrays = [
        _find_rule_spans(text, rule, rank) for rank, rule in enumerate(rules)
    ]
    if classes:
        span_arrays.append(_find_entropy_spans(text, classes, allow_list, len(rules)))
    return F.transform(
        F.sort_array(F.concat(*span_arrays)),
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )


def scan_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Return ``(doc_id, secrets)`` by applying :func:`find_secret_spans` to each row's ``text``.

    Rows are scanned independently, regardless of their ids or any duplicates.
    """
    return docs.select(
        "doc_id", find_secret_spans("text", allow_list=allow_list).alias("secrets")
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    allow_list: Sequence[str] = ALLOW_LIST,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, preserving all rows and columns.

    Overlapping or adjacent spans share one placeholder. If given, ``length_column`` is set to the
    new length of each redacted text. Rows with a null text or no secrets are unchanged.
    """
    text = F.col("text")
    spans = F.col("spans")
    redacted = F.col("redacted")
    secret_spans = find_secret_spans(text, allow_list=allow_list).alias("spans")
    replaced = F.when(F.size(spans) > 0, _replace_spans(text, spans, placeholder))
    row = F.col("row").withField("text", F.coalesce(redacted, text))
    if length_column is not None:
        length = F.length(redacted).cast(docs.schema[length_column].dataType)
        row = row.withField(
            length_column, F.coalesce(length, F.col("row")[length_column])
        )
    scanned = docs.select(F.struct("*").alias("row"), text, secret_spans)
    return (
        scanned.withColumn("redacted", replaced)
        .select(row.alias("row"))
        .select("row.*")
    )


def max_window_entropy(
    run: Column, char_class: CharacterClass, threshold: float = math.inf
) -> Column:
    """Return the maximum Shannon entropy of any window of ``run``, in bits; null if it is too short.

    For a window of w characters with counts c, the entropy is ``log w - sum(c log c) / w``. Each
    step adds one character, removes another, and updates those two terms of the sum. The window
    is initially filled with padding, and the scan stops early once entropy reaches ``threshold``.
    """
    width = char_class.window
    terms = [round(n * math.log2(n or 1) / _ENTROPY_UNIT) for n in range(width + 1)]
    deltas = F.lit([after - before for before, after in pairwise(terms)])

    def to_entropy(total: Column) -> Column:
        return math.log2(width) - total * (_ENTROPY_UNIT / width)

    def build_state(counts: Column, total: Column, peak: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), peak.alias("peak")
        )

    def scan_windows(codes: Column) -> Column:
        def update_state(acc: Column, i: Column) -> Column:
            counts = acc["counts"]
            total = acc["total"]
            peak = acc["peak"]
            code_in, code_out = codes[i + width], codes[i]
            n_in = _get_count(counts, code_in)
            n_out = _get_count(counts, code_out) - 1
            new_counts = _set_count(
                _set_count(counts, code_in, n_in + 1), code_out, n_out
            )
            counts = F.when(code_in == code_out, counts).otherwise(new_counts)
            total = F.when(code_in == code_out, total).otherwise(
                total + deltas[n_in] - deltas[n_out]
            )
            new_peak = F.when(
                i >= width - 1, F.greatest(peak, to_entropy(total))
            ).otherwise(peak)
            return F.when(peak >= threshold, acc).otherwise(
                build_state(counts, total, new_peak)
            )

        initial_counts = F.lit(bytes([width]) + bytes(len(char_class.alphabet)))
        initial = build_state(
            initial_counts, F.lit(terms[width]).cast("long"), F.lit(0.0)
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - width - 1), initial, update_state
        )["peak"]

    codes = F.transform(
        F.split(run, ""), lambda char: F.instr(F.lit(char_class.alphabet), char)
    )
    padded = F.concat(F.array_repeat(F.lit(0), width), codes)
    return F.when(F.length(run) >= width, let(padded, scan_windows))


def _get_count(counts: Column, code: Column) -> Column:
    """Return the count for ``code``. ``counts`` stores one byte per code, with 0 for padding."""
    return F.ascii(F.substring(counts, code + 1, F.lit(1)).cast("string"))


def _set_count(counts: Column, code: Column, count: Column) -> Column:
    return F.overlay(counts, F.char(count).cast("binary"), code + 1)


def _find_rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    def classify(match: Column) -> Column:
        value = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return F.when(F.length(value) >= rule.min_length, rule.kind)

    return _find_spans(text, rule.pattern, rank, classify)


def _find_entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    rank: int,
) -> Column:
    def match_class(masked: Column, char_class: CharacterClass) -> Column:
        threshold = char_class.min_entropy - _ROUNDING_TOLERANCE

        def has_high_entropy(section: Column) -> Column:
            # A window's entropy cannot exceed log2 of the number of distinct characters.
            has_enough_distinct = (
                F.size(F.array_distinct(F.split(section, ""))) >= 2**threshold
            )
            return has_enough_distinct & (
                max_window_entropy(section, char_class, threshold) >= threshold
            )

        sections = F.regexp_extract_all(
            masked, F.lit(_build_section_pattern(char_class)), 1
        )
        return F.when(F.exists(sections, has_high_entropy), char_class.kind)

    def match_first_class(masked: Column) -> Column:
        return F.coalesce(*[match_class(masked, char_class) for char_class in classes])

    def classify(candidate: Column) -> Column:
        allowed = "|".join(f"(?:{pattern})" for pattern in allow_list)
        return let(
            F.regexp_replace(candidate, allowed, "\n") if allowed else candidate,
            match_first_class,
        )

    return _find_spans(text, _build_run_pattern(classes), rank, classify)


def _build_run_pattern(classes: Sequence[CharacterClass]) -> str:
    """Build a regex for runs of the classes' characters at least as long as the smallest window."""
    alphabet = "".join(
        sorted({char for char_class in classes for char in char_class.alphabet})
    )
    return f"[{re.escape(alphabet)}]{{{min(char_class.window for char_class in classes)},}}"


def _build_section_pattern(char_class: CharacterClass) -> str:
    """Build a regex that captures overlapping sections of a run, so each window is within one."""
    char_pattern = f"[{re.escape(char_class.alphabet)}]"
    width = char_class.window
    section = f"{char_pattern}{{{width},{_SECTION_WINDOWS + width - 1}}}"
    return f"(?=({section})){char_pattern}{{1,{_SECTION_WINDOWS}}}"


def _find_spans(
    text: Column, pattern: str, rank: int, classify: Callable[[Column], Column]
) -> Column:
    """Return ``(start, rank, end, kind)`` for matches where ``classify`` gives a non-null kind."""

    def build_span(match: Column) -> Column:
        return F.struct(
            match["start"].alias("start"),
            F.lit(rank).alias("rank"),
            match["end"].alias("end"),
            classify(match["match"]).alias("kind"),
        )

    spans = F.transform(find_match_spans(text, pattern), build_span)
    return F.filter(spans, lambda span: span["kind"].isNotNull())


def _replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace spans with ``placeholder``. Fixed-width UTF-32 allows slicing without a text scan."""

    def build_gap(begin: Column, end: Column) -> Column:
        return F.struct(begin.alias("begin"), end.alias("end"))

    def concat_gaps(utf32: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            data = F.substring(
                utf32, 4 * gap["begin"] + 1, 4 * (gap["end"] - gap["begin"])
            )
            return F.decode(F.concat(F.lit(_UTF32_BOM), data), "UTF-32")

        return F.array_join(F.transform(retained_gaps, extract_gap), placeholder)

    gap_starts = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    gaps = F.zip_with(
        gap_starts, F.array_append(spans["start"], F.length(text)), build_gap
    )
    retained_gaps = F.filter(
        gaps,
        lambda gap, i: (gap["begin"] < gap["end"]) | (i == 0) | (i == F.size(spans)),
    )
    return let(F.encode(text, "UTF-32"), concat_gaps)
