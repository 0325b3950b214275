"""Incremental secret scanning across all file versions, backed by a ledger of completed scans.

A *blob* is a text identified by its SHA-256, and a rule's *version* is a digest of its definition.
The ledger is a Parquet directory with one row per scanned (blob, rule version) pair, including
pairs with no findings. Each run uses the hashes alone to find pairs missing from the ledger, then
rereads the texts to scan only those. Unchanged files are therefore only hashed, and changing a rule
reruns only that rule. The ledger stores offsets, never secret values.

The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    inline,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_like,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from spendcurve.llm.rows import text_or_empty
from spendcurve.operators.skew import MAX_BROADCAST_KEYS, join_summary
from spendcurve.sources.outputs import read_or_empty
from spendcurve.sources.workspace import new_run_dir, store

LEDGER_SCHEMA = (
    "blob BINARY, rule_version STRING, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that checks the leftmost non-overlapping matches of a Java regex.

    The secret is capture group ``group``, which must end where the match ends. A match whose secret
    has fewer than ``min_length`` characters is discarded but still consumes its input. A finding
    spans the secret, or the entire match if ``whole_match`` is set. The pattern must not match the
    empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A digest that changes whenever the rule definition changes."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Assignments to credential-like names, AWS access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# PEM key headers, JSON web tokens, prefixed service tokens, and passwords inside URLs.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "service_token", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}"
    ),
    SecretRule(
        "url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1, min_length=4
    ),
)
RULES = BASE_RULES + FORMAT_RULES


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read all scanned (blob, rule version) pairs and their spans; empty before the first run."""
    return read_or_empty(spark, ledger_dir, LEDGER_SCHEMA)


def _find_matches(rule: SecretRule) -> Column:
    """Return each match's end offset relative to the previous match's end, and its span length."""
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def to_relative_span(part: Column) -> Column:
        length = F.length(part["match" if rule.whole_match else "secret"])
        return struct(
            (F.length(part["gap"]) + F.length(part["match"])).alias("advance"),
            when(F.length(part["secret"]) >= rule.min_length, length).alias("length"),
        )

    return when(regexp_like("text", pattern), transform(parts, to_relative_span))


def _find_unscanned_blobs(
    paths: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the blobs in ``paths`` that need scanning, with pending rule versions in ``due``."""
    scanned = ledger.groupBy("blob").agg(collect_set("rule_version").alias("seen"))
    pending_versions = array_except(
        lit([rule.version for rule in rules]), coalesce("seen", array())
    )
    blobs = paths.select("blob").distinct().join(scanned, "blob", "left")
    return blobs.select("blob", pending_versions.alias("due")).filter(size("due") > 0)


def _join_blob_texts(
    unscanned: DataFrame, n_unscanned: int, texts: DataFrame, n_texts: int
) -> DataFrame:
    """Join each unscanned blob to a single copy of its text.

    When few blobs are unscanned, a broadcast semi-join avoids shuffling the other texts.
    """
    if n_unscanned <= min(MAX_BROADCAST_KEYS, n_texts // 2):
        unscanned_keys = broadcast(unscanned.select(xxhash64("blob").alias("wanted")))
        texts = texts.join(
            unscanned_keys, xxhash64("blob") == col("wanted"), "left_semi"
        )
    return texts.dropDuplicates(["blob"]).join(unscanned.hint("merge"), "blob")


def _scan(pending_blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan blobs with their pending rules and return the new ledger rows.

    Every step preserves the partitioning by blob, so the text is not shuffled again.
    """

    def apply_rule(version: Column) -> Column:
        matches = coalesce(
            *(when(version == rule.version, _find_matches(rule)) for rule in rules)
        )
        return struct(version.alias("rule_version"), matches.alias("matches"))

    matches = pending_blobs.select("blob", inline(transform("due", apply_rule))).select(
        "blob", "rule_version", posexplode_outer("matches").alias("number", "match")
    )
    cumulative_window = Window.partitionBy("blob", "rule_version").orderBy("number")
    with_end_offsets = matches.withColumn(
        "end", F.sum("match.advance").over(cumulative_window)
    )
    start = col("end") - col("match.length")
    span = when(start.isNotNull(), struct(start.alias("start"), "end"))
    return with_end_offsets.groupBy("blob", "rule_version").agg(
        collect_list(span).alias("spans")
    )


def _aggregate_findings(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Collect sorted findings for each blob that has any, deduplicating repeated ledger entries."""
    rank = array_position(lit([rule.version for rule in rules]), col("rule_version"))
    spans = ledger.select("blob", rank.cast("int").alias("rank"), inline("spans"))
    kinds = lit([rule.kind for rule in rules])

    def to_finding(span: Column) -> Column:
        kind = element_at(kinds, span["rank"])
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    sorted_spans = sort_array(collect_set(struct("start", "rank", "end")))
    return spans.groupBy("blob").agg(
        transform(sorted_spans, to_finding).alias("findings")
    )


def scan_secrets(
    file_versions: DataFrame,
    path_columns: Sequence[str] = ("doc_id",),
    ledger_dir: str | None = None,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Incrementally scan the ``text`` of ``file_versions``, update the ledger and return findings.

    ``path_columns`` identify the location of each text, such as repository, file and commit. If
    ``ledger_dir`` is omitted, a new ledger is created in the shared directory. Concurrent runs and
    retries after a failure are safe; at worst a (blob, rule version) pair is scanned twice.

    Returns one row per input row, including duplicates: the struct ``path``, the ``blob`` hash in
    hex, and ``findings``, an array of (kind, start, end) ordered by start and then by rule.
    Offsets are zero-based and count code points, with exclusive ends. Texts are scanned in full,
    null text is treated as the empty blob, nulls in ``path_columns`` are preserved, and empty input
    produces empty output.
    """
    if not rules or not path_columns:
        raise ValueError("at least one rule and one path column are needed")
    spark = file_versions.sparkSession
    ledger_dir = ledger_dir or new_run_dir(spark, "secret-ledger")
    hashed_texts = file_versions.select(
        struct(*path_columns).alias("path"),
        unhex(sha2(text_or_empty(), 256)).alias("blob"),
        text_or_empty().alias("text"),
    )
    is_active_rule = col("rule_version").isin([rule.version for rule in rules])

    paths = store(hashed_texts.drop("text"))
    unscanned = store(
        _find_unscanned_blobs(
            paths, read_ledger(spark, ledger_dir).filter(is_active_rule), rules
        )
    )
    if n_unscanned := unscanned.count():
        pending_blobs = _join_blob_texts(
            unscanned, n_unscanned, hashed_texts.drop("path"), paths.count()
        )
        _scan(pending_blobs, rules).write.mode("append").parquet(ledger_dir)

    findings = _aggregate_findings(
        read_ledger(spark, ledger_dir).filter(is_active_rule), rules
    )
    return join_summary(paths, findings, ["blob"], "left").select(
        "path",
        lower(F.hex("blob")).alias("blob"),
        coalesce("findings", array()).alias("findings"),
    )
