"""Test the secret scanner's automaton against Python's regular expressions. All credentials here are fake."""

import hashlib
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boletim.llm import queries
from boletim.llm.automaton import START, compile_patterns
from boletim.llm.secret_scan import (
    BASE_RULES,
    Rule,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    SAMPLE_SCALE,
    documents,
    build_edge_case_rows,
    sort_rows,
    load_sample_table,
)
from tests.support import get_data_dir, collect_records, collect_sorted_tuples

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
TEXT_FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "ſecret",
    "=",
    ":",
    " ",
    " " * 300,
    '"',
    "AKIA",
    "ABCD1234",
    "0123abcdef",
    "é😀",
    "\n",
    "x",
]
BASE = SecretScanner(BASE_RULES)
EVERYTHING = SecretScanner()


def reference_secret_spans(text: str | None) -> list[dict]:
    matches_by_kind = {
        "assign": [
            m for m in ASSIGNMENT_PATTERN.finditer(text or "") if len(m[2]) >= 6
        ],
        "access": [
            m for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20
        ],
        "hex": [m for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24],
    }
    spans = [
        {"kind": kind, "start": m.start(), "end": m.end()}
        for kind, matches in matches_by_kind.items()
        for m in matches
    ]
    return sorted(spans, key=lambda span: span["start"])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=5
    )
)
def test_spans_match_regex_reference(texts):
    assert BASE.spans(pa.array(texts, pa.string())).to_pylist() == [
        reference_secret_spans(text) for text in texts
    ]


@pytest.mark.parametrize(
    "text",
    [
        "token=token : abcdefgh",
        "token==abcde",
        "token" + " " * 5000 + "=abcdef",
        "é" * 127 + "a" * 100_000,
        "AKIA" * 5,
    ],
)
def test_rejected_matches_consume_input_and_state_carries_across_lanes(text):
    assert BASE.spans(pa.array(["token=", text, "abcdef"])).to_pylist() == [
        [],
        reference_secret_spans(text),
        [],
    ]


@pytest.mark.parametrize(
    "pattern",
    [r"a(b|cd)*e?", r"(?i)[^a]B{2,3}", r"\d+\W.", r"(ab|a)(c|)d{0,2}", r"(?i:a)b"],
)
@settings(max_examples=60, deadline=None)
@given(st.text("abcdeAB1 \n", max_size=12))
def test_automaton_accepts_at_match_end_positions(pattern, text):
    positions, _ = compile_patterns([pattern], anchored=False).scan(
        np.frombuffer(text.encode(), np.uint8), np.zeros(1, int)
    )
    ends = [
        end
        for end in range(len(text))
        if any(re.fullmatch(pattern, text[start : end + 1]) for start in range(end + 1))
    ]
    assert positions.tolist() == ends


def test_equivalent_patterns_minimize_to_same_state_count():
    assert len(compile_patterns(["(a|b)*abb"], anchored=False).transitions) == 4
    assert (
        len(compile_patterns(["(a|b)*(abb|aabb|babb)"], anchored=False).transitions)
        == 4
    )


@pytest.mark.parametrize("pattern", [r"^a", r"a*", r"(a)\1", r"a(?=b)", r"a+?"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        SecretScanner([Rule("bad", pattern)])


def test_extended_rules_detect_additional_secret_kinds():
    fake_secrets = {
        "private_key": "-----BEGIN " + "RSA PRIVATE KEY-----",
        "github": "ghp_" + "Z" * 36,
        "slack": "xoxb-" + "Z" * 24,
        "stripe": "sk_live_" + "Z" * 24,
        "google": "AIza" + "Z" * 35,
        "jwt": "eyJx.eyJy.z",
        "url_login": "://me:made-up@",
    }
    actual = EVERYTHING.spans(
        pa.array([f"é {value} ghp_short" for value in fake_secrets.values()])
    ).to_pylist()
    assert actual == [
        [{"kind": kind, "start": 2, "end": 2 + len(value)}]
        for kind, value in fake_secrets.items()
    ]


def test_scans_and_redacts_edge_case_rows(spark):
    rows = [
        *build_edge_case_rows(),
        (1, f"é token = '{'ab12' * 8}' and {'f' * 24}"),
        (2, "x " * 600_000 + "passwd:hunter22"),
    ]
    docs = documents(spark, rows)
    scanned = find_secrets(docs)
    assert scanned.columns == docs.columns
    assert sorted(
        str((r["doc_id"], r["secrets"])) for r in collect_records(scanned)
    ) == sorted(str((r[0], reference_secret_spans(r[1]))) for r in rows)

    expected = [row[:2] for row in build_edge_case_rows()] + [
        (1, "é *' and *"),
        (2, "x " * 600_000 + "*"),
    ]
    redacted = redact_secrets(docs, mask="*")
    assert collect_sorted_tuples(redacted, "doc_id", "text") == sort_rows(expected)
    assert redacted.first()[3:] == tuple(f"own {name}" for name in CONFLICTING_COLUMNS)
    assert find_secrets(documents(spark, [])).isEmpty()


def test_query_returns_base_rule_spans_digest_and_counts(spark):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_records(
            queries.secret_spans(spark, get_data_dir(SAMPLE_SCALE))
        )
    }
    for row in load_sample_table("documents"):
        spans, result = reference_secret_spans(row["text"]), results_by_id.pop(
            row["doc_id"]
        )
        serialized = ",".join("{kind}:{start}:{end}".format(**span) for span in spans)
        assert (result["spans"], result["base_sha256"]) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert result["n_assign"] + result["n_access"] + result["n_hex"] == len(spans)
    assert not results_by_id


def test_scan_of_long_runs_is_exact_and_fast():
    rng = np.random.default_rng(0)
    automaton = EVERYTHING.starts

    def generate_run(length: int) -> bytes:
        return rng.choice(list(b"ABCDeyJxyz0189_-"), length).astype(np.uint8).tobytes()

    data = b"".join(
        generate_run(rng.integers(20_000))
        + rng.choice([b".", b". ", b" ", b"0a" * 300])
        for _ in range(30)
    )
    state = START
    transitions = automaton.transitions[:, automaton.byte_class].tolist()
    expected = []
    for position, byte in enumerate(data):
        state = transitions[state][byte]
        expected += (
            [(position, automaton.accepts[state])] if automaton.accepts[state] else []
        )
    assert (
        expected
        and list(zip(*automaton.scan(np.frombuffer(data, np.uint8), np.zeros(1, int))))
        == expected
    )

    start_time = time.process_time()
    automaton.scan(
        np.frombuffer(generate_run(50) + b"." + generate_run(10_000_000), np.uint8),
        np.zeros(1, int),
    )
    assert time.process_time() - start_time < 10
