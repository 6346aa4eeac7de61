"""Incremental secret scanning across all file versions, with a ledger that tracks completed scans.

Each text is identified by its SHA-256 (``blob``), and each rule by a hash of its definition. The ledger is an
append-only Parquet folder. Each row records the rule versions applied to a blob and their match offsets, never
the secrets themselves. A scan processes only the (blob, rule version) pairs missing from the ledger, using one
copy of each blob, and joins the findings back to all paths. Only built-in Spark functions are used.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmart.functions import alias_columns
from cellmart.operators.joins import salted_join
from cellmart.session import materialize, scratch_space
from cellmart.sources.folders import Folder, escape_glob


@dataclass(frozen=True)
class Rule:
    """A secret detection rule, defined by a Java regex that must not match the empty string.

    ``group`` captures the secret and must end where the match ends. A match whose secret is shorter than
    ``min_length`` is discarded but still consumes its input. A finding spans only the secret, or the entire
    match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]}"


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus the documented formats of private keys, service tokens and passwords in URLs.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", group=1),
)

_LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: long, end: long>>"


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the current ledger. Each row holds a ``blob``, the ``rules`` one scan applied, and their ``findings``."""
    folder = Folder(spark, ledger_path)
    folder.make()
    return spark.read.schema(_LEDGER_SCHEMA).parquet(escape_glob(folder.path))


def _match_rule(rule: Rule) -> Column:
    """For each match of a pending rule, return its end relative to the previous match's end, and its finding length."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    full_matches, secrets = (
        F.regexp_extract_all(text, pattern, group) for group in (0, rule.group)
    )
    matches = F.arrays_zip(
        *alias_columns(gap=F.split(text, pattern), whole=full_matches, secret=secrets)
    )

    def measure_match(match: Column) -> Column:
        length = F.length(match["whole" if rule.whole_match else "secret"])
        end_delta = F.length(match["gap"]) + F.length(match["whole"])
        finding_length = F.when(F.length(match["secret"]) >= rule.min_length, length)
        return F.struct(
            *alias_columns(
                rule=F.lit(rule.version), advance=end_delta, length=finding_length
            )
        )

    return F.when(
        F.array_contains("rules", rule.version) & text.rlike(rule.pattern),
        F.transform(matches, measure_match),
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan rows of ``blob``, ``text`` and pending ``rules``, and return the new ledger rows."""
    matches = F.flatten(F.array_compact(F.array(*map(_match_rule, rules))))
    scanned = blobs.select("blob", "rules", matches.alias("matches")).dropDuplicates(
        ["blob"]
    )
    exploded = scanned.select(
        "blob", "rules", F.posexplode_outer("matches").alias("number", "match")
    )
    running_window = Window.partitionBy("blob", "match.rule").orderBy("number")
    exploded = exploded.withColumn("end", F.sum("match.advance").over(running_window))
    finding = F.struct(
        *alias_columns(
            rule="match.rule", start=F.col("end") - F.col("match.length"), end="end"
        )
    )
    findings = F.collect_list(F.when(F.isnotnull("match.length"), finding))
    return exploded.groupBy("blob", "rules").agg(findings.alias("findings"))


def _get_current_findings(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each blob's deduplicated findings for the given rule versions, omitting blobs with none."""
    rule_position = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule")
    ).cast("int")
    findings = (
        ledger.select("blob", F.inline("findings"))
        .withColumn("place", rule_position)
        .filter(F.col("place") > 0)
    )
    kinds = F.lit([rule.kind for rule in rules])

    def to_finding(span: Column) -> Column:
        return F.struct(
            *alias_columns(
                kind=F.element_at(kinds, span["place"]),
                start=span["start"],
                end=span["end"],
            )
        )

    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "place", "end")))
    return findings.groupBy("blob").agg(
        F.transform(sorted_spans, to_finding).alias("findings")
    )


def scan_secrets(
    file_versions: DataFrame,
    ledger_path: str,
    path_columns: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Update the ledger and return the ``path_columns`` and ``findings`` of each input row.

    ``path_columns`` locate a text, for example by repository, file and commit; their values may be null or
    duplicated. A finding has a ``kind``, a ``start`` and an exclusive ``end``, measured in code points. Each
    rule produces leftmost, non-overlapping matches over the full text, regardless of length. Findings are
    sorted by start, then by rule order. Null text is treated as empty. Other columns are ignored, and empty
    input gives empty output. An interrupted scan is safe to rerun because each ledger row is self-contained.
    """
    if not rules or len(set(rules)) < len(rules):
        raise ValueError("rules must be given, each once")
    spark = file_versions.sparkSession
    content_hash = F.unhex(F.sha2(F.coalesce(text_column, F.lit("")), 256))
    rows = file_versions.select(
        *alias_columns(
            path=F.struct(*path_columns),
            copy=F.xxhash64(*path_columns),
            blob=content_hash,
            text=text_column,
        )
    )

    with scratch_space(spark) as persist_result:
        blob_paths = materialize(rows.drop("text"), "addressed")
        blobs = materialize(
            blob_paths.groupBy("blob").agg(
                *alias_columns(copy=F.min("copy"), count=F.count("*"))
            ),
            "blobs",
        )
        applied_rules = (
            read_ledger(spark, ledger_path)
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        pending_rules = F.array_except(
            F.lit([rule.version for rule in rules]), F.coalesce("seen", F.array())
        )
        pending_blobs = blobs.join(applied_rules, "blob", "left").select(
            "blob", "copy", pending_rules.alias("rules")
        )
        pending_blobs = materialize(pending_blobs.filter(F.size("rules") > 0), "due")
        if not pending_blobs.isEmpty():
            _scan_blobs(rows.join(pending_blobs, ["blob", "copy"]), rules).write.mode(
                "append"
            ).parquet(ledger_path)

        findings = _get_current_findings(read_ledger(spark, ledger_path), rules)
        joined = salted_join(blob_paths, findings, "blob", "copy", counts=blobs)
        return persist_result(
            joined.select(
                "path.*", F.coalesce("findings", F.array()).alias("findings")
            ),
            "secrets",
        )
