"""Tests for secret scanning against a Python regex reference, and for the scan ledger. All credentials are fake."""

from __future__ import annotations

import random
import re

import pytest

from cellmart.llm.secret_scan import BASE_RULES, RULES, Rule, read_ledger, scan_secrets
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    table,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows, collect_sorted_values

HEX = "0123456789abcdef" * 2
KEY = "AKIA" + "MADEUP123456"
FILE_VERSION_SCHEMA = "path string, commit int, text string"


def brute_force(text, rules=RULES):
    spans = sorted(
        (
            match.start(0 if rule.whole_match else rule.group),
            rule_index,
            match.end(rule.group),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [
        {"kind": rules[rule_index].kind, "start": start, "end": end}
        for start, rule_index, end in spans
    ]


@pytest.fixture
def ledger(tmp_path):
    return str(tmp_path / "led[ger]")


def test_findings_match_hand_computed_spans(spark, ledger):
    cases = {
        f"\U0001f600é TOKEN = '{HEX}'": [("assign", 3, 44), ("hex", 12, 44)],
        f"Api_Key:{KEY} {KEY[:-1]} {HEX[:-1]}": [("assign", 0, 24), ("access", 8, 24)],
        "passwd=1234567 passwd=12345678": [("assign", 15, 30)],
        "token=secret: the-short-match-used-up-my-name": [],
        "toKen=kelvin-sign ſecret=long-letter-s": [],
        "ftp://me:made-up@host": [("url_password", 9, 16)],
    }
    results = collect_by_id(scan_secrets(table(spark, enumerate(cases)), ledger))
    assert [
        [tuple(span.values()) for span in results[doc_id]["findings"]]
        for doc_id in range(len(cases))
    ] == list(cases.values())


def test_random_edge_case_and_long_texts_match_brute_force(spark, ledger):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "apikey",
        "=",
        ":",
        " ",
        '"',
        "\n",
        "é\U0001f600",
        "abc1",
        "AKIA",
        KEY,
        HEX,
        HEX[:9],
    ]
    fragments += ["-----BEGIN MADE UP PRIVATE KEY-----", "ghp_", "xoxb-", "://", "@"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, *texts[:50], f"{HEX} é " * 50_000, "a" * 3_000_000]
    results = collect_by_id(
        scan_secrets(with_conflicting_columns(table(spark, enumerate(texts))), ledger)
    )
    assert [results[doc_id]["findings"] for doc_id in range(len(texts))] == list(
        map(brute_force, texts)
    )


def test_incremental_scan_processes_only_new_blob_and_rule_version_pairs(spark, ledger):
    def run_scan(rows, rules):
        n_scanned_before = sum(
            map(len, collect_sorted_values(read_ledger(spark, ledger), "rules"))
        )
        results = collect_rows(
            scan_secrets(
                table(spark, rows, FILE_VERSION_SCHEMA),
                ledger,
                ("path", "commit"),
                rules=rules,
            )
        )
        assert len(results) == len(rows)
        kinds_by_version = {
            (row["path"], row["commit"]): [span["kind"] for span in row["findings"]]
            for row in results
        }
        return (
            kinds_by_version,
            sum(map(len, collect_sorted_values(read_ledger(spark, ledger), "rules")))
            - n_scanned_before,
        )

    history = [
        ("a", 1, KEY),
        ("a", 2, "removed"),
        ("b", 1, KEY),
        ("b", 1, KEY),
        (None, None, None),
        ("c", 1, ""),
    ]
    kinds_by_version = {
        ("a", 1): ["access"],
        ("a", 2): [],
        ("b", 1): ["access"],
        (None, None): [],
        ("c", 1): [],
    }
    assert run_scan(history, BASE_RULES) == (kinds_by_version, 3 * 3)
    assert run_scan(history, BASE_RULES) == (kinds_by_version, 0)

    history += [("moved", 3, KEY), ("c", 3, HEX)]
    assert run_scan(history, BASE_RULES) == (
        kinds_by_version | {("moved", 3): ["access"], ("c", 3): ["hex"]},
        3,
    )

    updated_rules = (BASE_RULES[0], Rule("access", "rem[a-z]+"), BASE_RULES[2])
    kinds_by_version, n_scanned = run_scan(history, updated_rules)
    assert {version: kinds for version, kinds in kinds_by_version.items() if kinds} == {
        ("a", 2): ["access"],
        ("c", 3): ["hex"],
    }
    assert n_scanned == 4


def test_empty_input_returns_no_rows(spark, ledger):
    assert collect_rows(scan_secrets(table(spark, []), ledger)) == []
