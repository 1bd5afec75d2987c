"""Tests for license and secret scans against reference implementations and examples. All credentials are fake."""

import base64
import hashlib
import random
import re
import string
from collections import Counter

import pytest

from churnhouse.llm import credentials, jobs, licenses
from tests.llm.corpus import (
    write_data_folder,
    documents,
    edge_case_texts,
    generate_text,
)
from tests.support import values

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
FAKE_SECRET_KEY = "q8Zr2LmX0vT7bN4cYw9KdH3sPj6A"


def random_texts(fragments, count=150):
    rng = random.Random(2)
    return [
        *((doc_id, "".join(rng.choices(fragments, k=25))) for doc_id in range(count)),
        *edge_case_texts(),
    ]


def reference_notice_scan(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def reference_secret_scan(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(rule_index for _, rule_index, _ in spans)
    return (
        counts[0],
        counts[1],
        counts[2],
        hashlib.sha256(",".join(span for *_, span in spans).encode()).hexdigest(),
    )


def test_exact_notices_match_reference_scan(spark, tmp_path):
    fragments = [
        "Under the MIT\nLicense",
        "Apache License, Version 2",
        "CC BY-NC",
        "cc by ",
    ]
    rows = random_texts([*fragments, " ", " ", ". ", "_", "é", "s"])
    actual = jobs.license_notices(
        spark, write_data_folder(tmp_path, documents=documents(spark, rows))
    ).collect()
    assert Counter(row[:6] for row in actual) == Counter(
        (doc_id, *reference_notice_scan(text)) for doc_id, text in rows
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in actual
    )
    assert all(row.score == 1 if row.n_base else 0 <= row.score < 1 for row in actual)


def test_notices_within_max_edit_distance_are_detected_with_spans(spark):
    rng, texts = random.Random(4), []
    for _ in range(400):
        # Deliberately corrupt the notice with two edits.
        chars = list("under the mit license")
        for pos in rng.sample(range(len(chars)), 2):
            chars[pos] = rng.choice(["", "ж", f"{chars[pos]}ж", f"ж{chars[pos]}"])
        texts.append(f"\N{GRINNING FACE}ünïcode, ({''.join(chars)})! Elsewhere")
    for text, notices in (
        licenses.scan_licenses(documents(spark, enumerate(texts)))
        .select("text", "notices")
        .collect()
    ):
        ((label, _, edits, word_index, start, end),) = notices
        assert (label, word_index, text[start - 1], text[end]) == ("mit", 1, "(", ")")
        assert 1 <= edits <= 2


def test_other_licenses_and_versions_are_not_matched_as_typos(spark):
    texts = [
        "under the BSD license",
        "Apache License Version 1.1",
        "CC BY-ND",
        "GNU Genral Public Licence",
    ]
    scanned = licenses.scan_licenses(documents(spark, enumerate(texts)))
    assert values(scanned, "doc_id", "notices.label") == list(
        enumerate([[], [], ["cc-by-nd"], ["gpl"]])
    )
    with pytest.raises(ValueError, match="phrases"):
        licenses.scan_licenses(scanned, [licenses.LicenseNotice("short", "ab", 2)])


def test_known_secret_patterns_match_reference_scan(spark, tmp_path):
    keywords = [
        "Password",
        "API_KEY",
        "apikey",
        "token",
        "\N{LATIN SMALL LETTER LONG S}ecret",
        "to\N{KELVIN SIGN}en",
    ]
    rows = random_texts(
        [
            *keywords,
            '" : "',
            " = ",
            "=",
            "abc",
            "AKIA",
            "ABCDEFG1",
            "0123456789ab",
            "0123456789ab",
            " ü ",
        ]
    )
    actual = jobs.secret_spans(
        spark, write_data_folder(tmp_path, documents=documents(spark, rows))
    ).collect()
    assert Counter(row[:5] for row in actual) == Counter(
        (doc_id, *reference_secret_scan(text)) for doc_id, text in rows
    )
    assert all(sum(row[col_index] for row in actual) for col_index in (1, 2, 3))


def test_random_strings_are_secrets_only_in_a_sensitive_context(spark):
    rng = random.Random(6)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 90))
        )
        for _ in range(40)
    ]
    sensitive = [
        f"{generate_text(key, 15 * n)}\nAuthorization: Bearer {key} and again {key}"
        for n, key in enumerate(keys)
    ]
    benign = [
        f"The picture is called {FAKE_SECRET_KEY}.",
        "session = DefaultAuthenticationProviderFactory()",
        "def quuxFrobnicatorZx9Wombat_v2(): pass\nkey = quuxFrobnicatorZx9Wombat_v3",
        "the key is antidisestablishmentarianism",
    ]
    scanned = (
        credentials.scan_secrets(documents(spark, enumerate(sensitive + benign)))
        .orderBy("doc_id")
        .collect()
    )
    reported = [
        {
            row.text[span.start : span.end]
            for span in row.secrets
            if span.kind == "novel"
        }
        for row in scanned
    ]
    assert reported == [*({key} for key in keys), *[set()] * len(benign)]


def test_common_corpus_identifiers_are_not_flagged_as_secrets(spark):
    docs = documents(
        spark,
        [
            (1, "key: zyxwQuokkaJumpsVexBright"),
            (2, f"zyxwQuokkaJumpsVexBright {FAKE_SECRET_KEY}"),
        ]
        * 2,
    )
    identifiers = credentials.find_common_identifiers(docs)
    assert identifiers == ["zyxwQuokkaJumpsVexBright"]
    for known_identifiers, expected_count in (([], 2), (identifiers, 0)):
        assert (
            credentials.scan_secrets(docs, known_identifiers)
            .filter("size(secrets) > 0")
            .count()
            == expected_count
        )


def test_redaction_masks_only_secret_values(spark):
    texts = [
        f'é token = "{"0f" * 20}" and Bearer {FAKE_SECRET_KEY}.',
        None,
        "",
        "token = short",
    ]
    redacted = credentials.redact_secrets(documents(spark, enumerate(texts)))
    expected = ['é token = "[REDACTED]" and Bearer [REDACTED].', *texts[1:]]
    assert values(redacted, "doc_id", "text", "secrets") == [
        (n, text, "extra") for n, text in enumerate(expected)
    ]


def redact_texts(spark, texts):
    return [
        row.text
        for row in credentials.redact_secrets(documents(spark, enumerate(texts)))
        .sort("doc_id")
        .collect()
    ]


def test_every_line_of_a_multiline_key_is_masked(spark):
    # The keys are fake: random bytes around a run of zeros, with varying last-line lengths.
    rng, texts, expected = random.Random(8), [], []
    begin = "-----BEGIN RSA PRIVATE KEY-----"
    end = "-----END RSA PRIVATE KEY-----"
    headers = [
        "Proc-Type: 4,ENCRYPTED",
        "Comment: written out for the nightly backup job",
        "",
    ]
    layouts = [
        ([begin], separator, [end])
        for separator in ("\n", "\r\n", "\n    ", "\n# ", "\\n", '\\n" +\n  "', " ")
    ]
    layouts += [([begin, *headers], "\n", [end]), (["secret: |"], "\n  ", [])]
    for size in range(900, 948):
        body = base64.b64encode(
            rng.randbytes(96) + bytes(96) + rng.randbytes(size)
        ).decode()
        lines = re.findall(".{1,64}", body)
        for prefix, separator, suffix in layouts:
            for target, body_lines in (
                (texts, lines),
                (expected, [credentials.MASK] * len(lines)),
            ):
                target.append(
                    f"{separator.join([*prefix, *body_lines, *suffix])}\n{generate_text(1, 20)} Picture {FAKE_SECRET_KEY}."
                )
    assert redact_texts(spark, texts) == expected


def test_every_jwt_segment_is_masked(spark):
    # The token is fake. Its claims compress too well to be detected as a secret on their own.
    segments = (
        b'{"alg":"HS256","typ":"JWT"}',
        b'{"roles":[%s0]}' % (b'"reader",' * 40),
        random.Random(9).randbytes(32),
    )
    token = ".".join(
        base64.urlsafe_b64encode(segment).decode().rstrip("=") for segment in segments
    )
    variants = [
        token,
        *(
            "\n".join(re.findall(f".{{1,{width}}}", token))
            for width in (36, 37, 40, 64, 76)
        ),
    ]
    expected = [re.sub(r"[\w-]+", credentials.MASK, variant) for variant in variants]
    header = "Authorization: Bearer {}\nAccept: text/plain"
    assert redact_texts(spark, map(header.format, variants)) == list(
        map(header.format, expected)
    )


def test_word_like_last_line_of_a_key_is_masked(spark):
    text = f"secret: |\n{FAKE_SECRET_KEY}\n{FAKE_SECRET_KEY[::-1]}\nKami\nThanks"
    assert redact_texts(spark, [text]) == [
        "secret: |\n[REDACTED]\n[REDACTED]\n[REDACTED]\nThanks"
    ]


def test_sensitive_keyword_applies_to_its_line_and_trailing_text_is_preserved(spark):
    templates = [
        f"The password {generate_text(1, 400)} is {{}}",
        "{} is the password",
        f"The password {generate_text(1, 40)}:\n  {{}}",
    ]
    suffixes = (
        ".\nThanks",
        ".mp4",
        "\nS3_BUCKET=photos",
        "\nVERBOSE=",
        "\n2nd try",
        "\nDefaultConnectionFactory",
    )
    templates += [f"{generate_text(1, 40)} Bearer {{}}{suffix}" for suffix in suffixes]
    benign = [
        f"The password {generate_text(1, 40)}\nThe picture is called {FAKE_SECRET_KEY}.{FAKE_SECRET_KEY[::-1]}"
    ]
    actual = redact_texts(
        spark, [template.format(FAKE_SECRET_KEY) for template in templates] + benign
    )
    assert (
        actual == [template.format(credentials.MASK) for template in templates] + benign
    )


@pytest.mark.parametrize("job", [jobs.license_notices, jobs.secret_spans])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert (
        values(job(spark, write_data_folder(tmp_path, documents=documents(spark, []))))
        == []
    )
