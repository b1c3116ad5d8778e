"""All keys, tokens and passwords in these tests are synthetic; most are randomly generated."""

import math
import random
import re
import string
import time
from collections import Counter
from hashlib import sha256

import pytest

from edgeframe.llm.queries import secret_findings
from edgeframe.llm.secrets import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from edgeframe.sources.tables import load_table
from tests.helpers import bag, get_physical_plan
from tests.llm.corpus import (
    make_document_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_base_rule_spans(text) -> list[tuple]:
    return [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]


def entropy(window: str) -> float:
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def get_sliding_windows(text: str, width: int) -> list[str]:
    return [text[start : start + width] for start in range(len(text) - width + 1)]


def find_high_entropy_spans(text):
    for match in re.finditer("[A-Za-z0-9+/_-]{20,}", text or ""):
        masked = re.sub(
            "|".join(f"(?:{pattern})" for pattern in ALLOW_LIST), " ", match[0]
        )
        for c in CHARACTER_CLASSES:
            windows = (
                w
                for w in get_sliding_windows(masked, c.window)
                if not w.strip(c.alphabet)
            )
            if any(round(entropy(window), 9) >= c.min_entropy for window in windows):
                yield match.start(), len(BASE_RULES), c.kind, match.end()
                break


def listed(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))


def generate_random_string(rng: random.Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def make_rows_with_secrets() -> list[tuple]:
    rng = random.Random(0)
    fragments = "Token|PASSWD|api_key|apikey|ſecret|AKIA|=| = |: ".split("|")
    fragments += "'\" \n\U0001f600\ufeff"

    def generate_fragment() -> str:
        alphabet = rng.choice(
            ["0123456789abcdef", *(c.alphabet for c in CHARACTER_CLASSES)]
        )
        return (
            generate_random_string(rng, alphabet, rng.randint(2, 30))
            if rng.random() < 0.3
            else rng.choice(fragments)
        )

    texts = [
        "".join(generate_fragment() for _ in range(rng.randint(1, 60)))
        for _ in range(400)
    ]
    texts += [
        "secret: token = abcdefgh",
        "é token=abcdef " * 5000,
        generate_random_string(rng, "0123abcd", 50_000),
    ]
    return make_edge_case_rows() + make_document_rows(texts)


def scan_texts(spark, texts, **options) -> list[list[tuple]]:
    findings = sorted(
        scan_secrets(documents(spark, make_document_rows(texts)), **options).collect()
    )
    return [
        [(kind, texts[i][start:end]) for kind, start, end in spans]
        for i, spans in findings
    ]


def test_spans_match_reference_scan(spark, tmp_path):
    rows = make_rows_with_secrets()
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = secret_findings(spark, str(tmp_path)).collect()

    def build_expected_row(doc_id, text, *_):
        base_spans = find_base_rule_spans(text)
        counts = [
            sum(span[2] == kind for span in base_spans) for kind, *_ in BASE_RULES
        ]
        digest = sha256(listed(base_spans).encode()).hexdigest()
        return (
            doc_id,
            *counts,
            digest,
            listed([*base_spans, *find_high_entropy_spans(text)]),
        )

    assert bag(actual) == bag(build_expected_row(*row) for row in rows)
    for kind in [
        *(kind for kind, *_ in BASE_RULES),
        *(c.kind for c in CHARACTER_CLASSES),
    ]:
        assert sum(f",{kind}:" in f",{row.spans}" for row in actual) > 20


def test_sample_table_matches_reference_scan(spark, data_root):
    texts = (
        load_table(spark, f"{data_root}/sf0.01", "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        i: listed([*find_base_rule_spans(text), *find_high_entropy_spans(text)])
        for i, text in texts
    }
    actual_df = secret_findings(spark, f"{data_root}/sf0.01").select("doc_id", "spans")
    assert dict(actual_df.collect()) == expected
    assert any("entropy" in spans for spans in expected.values())


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_incremental_entropy_matches_brute_force(spark, characters):
    rng, width = random.Random(1), characters.window
    texts = [
        generate_random_string(rng, characters.alphabet[-rng.randint(1, 70) :], n)
        for n in range(10, 150)
    ]

    def compute_max_entropy(text):
        return max(map(entropy, get_sliding_windows(text, width)), default=None)

    docs = documents(spark, make_document_rows(texts))
    actual = dict(
        docs.select("text", max_window_entropy(docs.text, characters)).collect()
    )
    assert actual == pytest.approx(
        {text: compute_max_entropy(text) for text in texts}, abs=1e-9
    )


def test_detects_random_keys_of_unknown_format_even_when_padded(spark):
    rng = random.Random(2)
    base32 = string.ascii_uppercase + "234567"
    base64 = CHARACTER_CLASSES[2].alphabet
    alphabets = ["0123456789ABCDEF", base32, base64]
    keys = [
        generate_random_string(rng, alphabet, 40)
        for alphabet in alphabets
        for _ in range(60)
    ]
    keys.append("z" * 300 + keys[-1] + "z" * 300)
    findings = scan_texts(spark, [f"é \U0001f600 use {key}." for key in keys])
    assert (
        sum([span for _, span in spans] == [key] for spans, key in zip(findings, keys))
        >= 178
    )
    assert [findings[i][0][0] for i in (0, 60, -1)] == [
        c.kind for c in CHARACTER_CLASSES
    ]


def test_allow_list_suppresses_only_entropy_spans(spark):
    non_secrets = [
        "https://www.apache.org/licenses/LICENSE-2.0",
        "AbstractSingletonProxyFactoryBean",
        "https://code.example/blob/master/common/unsafe/src/main/java/UTF8StringBuilder.java",
        "https://code.example/k8s/apis/v1beta1/log4j/PBKDF2WithHmacSHA256",
        "XMLHttpRequestUploadProgress2Handler",
        "convertUTF16ToUTF8StringWithIPv6Support",
        "id/0f8fad5b-d9cb-469f-a165-70867728950e/quickBrownJumps",
        "sha384-oqVuAfXRKap7fdgcCY5uykM6+R9GqQ8K",
        string.ascii_letters + string.digits,
    ]
    assert not any(
        scan_texts(spark, [*non_secrets, generate_text(random.Random(3), 5000)])
    )
    assert all(scan_texts(spark, non_secrets, allow_list=()))
    assert scan_texts(spark, ["token=example1"], allow_list=["."]) == [
        [("assign", "token=example1")]
    ]


def test_allow_listed_substring_does_not_suppress_adjacent_key(spark):
    key = generate_random_string(
        random.Random(4), string.ascii_letters + string.digits, 32
    )
    templates = [
        "/v1/example/{}",
        "{}/EXAMPLE",
        "example{}",
        "xxxxxx-{}",
        "UTF8StringBuilder_{}/docs",
    ]
    candidates = [template.format(key) for template in templates]
    assert scan_texts(spark, candidates) == [
        [("entropy_mixed", candidate)] for candidate in candidates
    ]


def test_detects_single_high_entropy_window_at_any_offset(spark):
    # Synthetic key. A window missing even one of its characters is below the entropy threshold.
    key = "kZ+q+W+7+mRex/T4jB9v"
    texts = ["+" * offset + key + "+" * 300 for offset in range(230, 280)]
    assert [len(spans) for spans in scan_texts(spark, texts)] == [1] * len(texts)


def test_scans_megabyte_candidates_within_time_limit(spark):
    rng, size = random.Random(5), 1_000_000
    encoded = generate_random_string(rng, CHARACTER_CLASSES[2].alphabet, size)
    with_trailing_key = generate_random_string(rng, "gH7+", size) + encoded[:40]
    texts = [
        encoded,
        with_trailing_key,
        "ReadableWord" * (size // 12),
        "word/" * (size // 5),
    ]
    start_time = time.monotonic()
    assert [len(spans) for spans in scan_texts(spark, texts)] == [1, 1, 0, 0]
    assert time.monotonic() - start_time < 20


def test_redaction_replaces_exactly_the_detected_spans(spark):
    rows = [(i, *row[1:]) for i, row in enumerate(make_rows_with_secrets())]
    docs = with_conflicting_columns(documents(spark, rows))
    spans = dict(scan_secrets(docs).collect())

    def redact_text(doc_id, text):
        secret_offsets = {
            i for span in spans[doc_id] for i in range(span.start, span.end)
        }
        masked = "".join(
            "\1" if i in secret_offsets else char for i, char in enumerate(text or "")
        )
        return text and re.sub("\1+", "[REDACTED]", masked)

    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert bag(redacted_df.select("doc_id", "text")) == bag(
        (r[0], redact_text(*r[:2])) for r in rows
    )


def test_scan_plan_has_no_python_udf_or_shuffle(spark, data_root, capsys):
    plan = get_physical_plan(secret_findings(spark, f"{data_root}/sf0.001"), capsys)
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert scan_secrets(documents(spark, [])).collect() == []
