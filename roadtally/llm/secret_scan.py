"""Incremental secret scanning over every version of every file, implemented entirely in Spark SQL.

A *blob* is a text identified by its SHA-256. The ledger is an append-only Parquet table with one row per scanned
(blob, rule version) pair, including those with no findings. Each run scans only the pairs missing from the ledger, so
duplicates, unchanged files and unchanged rules are skipped, while a new or edited rule is backfilled over the full history.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.operators.joins import join_lookup
from roadtally.sources import files
from roadtally.sources.frames import create_small_dataframe
from roadtally.sources.scratch import materialize

LEDGER_SCHEMA = (
    "blob string, rule_version string, spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regular expression, which must not match the empty string.

    Matches are leftmost and non-overlapping, and are reported only if ``secret_group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule's fields, which changes whenever the rule is edited."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, secret_group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
)
# Documented formats of common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\sA-Za-z0-9+/=]*+(?:-----END [A-Z ]+-----)?",
    ),
    SecretRule(
        "service_token",
        r"(?=[gxs])(?<![A-Za-z0-9])(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)
RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    file_versions: DataFrame,
    ledger_path: str,
    path_columns: Sequence[str],
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Update the ledger and add ``blob`` and ``findings`` columns to ``file_versions``.

    Each row is one version of one file, with its full ``text`` and the ``path_columns`` that identify it.
    A finding holds the ``kind``, ``start`` and exclusive ``end`` of a match, in code points. Findings are
    ordered by start, then by rule; findings from different rules may overlap.

    Null text is treated as the empty blob and has no findings. Every row receives its blob's findings, even if its path
    is null or duplicated. Existing ``blob`` and ``findings`` columns are overwritten and all others are preserved.
    Empty input produces an empty result and an empty ledger.
    """
    update_ledger(file_versions, ledger_path, rules)
    rule_rank = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    ).cast("int")
    spans = read_ledger(file_versions.sparkSession, ledger_path).select(
        "blob", rule_rank.alias("rank"), F.inline("spans")
    )
    sorted_spans = F.array_sort(F.collect_set(F.struct("start", "rank", "end")))
    kinds = F.lit([rule.kind for rule in rules])

    def to_finding(span: Column) -> Column:
        return F.struct(
            kinds[span["rank"] - 1].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    findings_by_blob = materialize(
        spans.filter("rank > 0")
        .groupBy("blob")
        .agg(F.transform(sorted_spans, to_finding).alias("findings"))
    )
    hashed_versions = file_versions.withColumn("blob", _content_hash()).drop("findings")
    joined = join_lookup(
        hashed_versions, findings_by_blob, ["blob"], spread_by=path_columns, how="left"
    )
    return joined.withColumn("findings", F.coalesce("findings", F.array()))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """All scans so far; none if the ledger does not exist yet."""
    return (
        spark.read.schema(LEDGER_SCHEMA).parquet(path)
        if files.exists(spark, path)
        else create_small_dataframe(spark, [], LEDGER_SCHEMA)
    )


def update_ledger(
    file_versions: DataFrame, path: str, rules: Sequence[SecretRule] = RULES
) -> None:
    """Scan the (blob, rule version) pairs missing from the ledger and append the results.

    Each ledger row records a scan together with its findings, so rows appended by an interrupted run remain valid.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    rules = list(dict.fromkeys(rules))
    current_rule_versions = F.lit([rule.version for rule in rules])
    scanned_blobs = (
        read_ledger(file_versions.sparkSession, path)
        .groupBy("blob")
        .agg(F.collect_set("rule_version").alias("seen"))
    )
    pending_blobs = (
        file_versions.select(
            _content_hash().alias("blob"), F.coalesce("text", F.lit("")).alias("text")
        )
        .dropDuplicates(["blob"])
        .join(scanned_blobs, "blob", "left")
        .withColumn(
            "due", F.array_except(current_rule_versions, F.coalesce("seen", F.array()))
        )
        .filter("size(due) > 0")
    )
    _scan_blobs(pending_blobs, rules).write.mode("append").parquet(path)


def _content_hash() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def _scan_blobs(pending_blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the matched spans for each blob and pending rule.

    Spark has no function that returns all match positions, so they are computed as a running sum of match and gap lengths.
    """

    def extract_matches(rule: SecretRule, group: int) -> Column:
        return F.regexp_extract_all("text", F.lit(rule.pattern), group)

    def compute_segment_lengths(rule: SecretRule) -> Column:
        matches = F.col(f"matches_{rule.version}")
        segments = {
            "gap": F.split("text", rule.pattern),
            "match": matches,
            "secret": (
                extract_matches(rule, rule.secret_group)
                if rule.secret_group
                else matches
            ),
        }
        lengths = F.arrays_zip(
            *(
                F.transform(texts, F.length).alias(name)
                for name, texts in segments.items()
            )
        )
        fields = {
            "rule_version": F.lit(rule.version),
            "min_length": F.lit(rule.min_length),
        }
        fields["steps"] = F.when(F.size(matches) > 0, lengths)
        return F.struct(*(column.alias(name) for name, column in fields.items()))

    match_columns = {
        f"matches_{rule.version}": F.when(
            F.array_contains("due", rule.version), extract_matches(rule, 0)
        )
        for rule in rules
    }
    match_end = F.expr("sum(step.gap + step.match)").over(
        Window.partitionBy("blob", "rule_version").orderBy("number")
    )
    span = F.expr(
        "if(step.secret >= min_length, struct(end - step.match AS start, end), NULL)"
    )
    return (
        pending_blobs.withColumns(match_columns)
        .select("blob", "due", F.inline(F.array(*map(compute_segment_lengths, rules))))
        .filter("array_contains(due, rule_version)")
        .select(
            "blob",
            "rule_version",
            "min_length",
            F.posexplode_outer("steps").alias("number", "step"),
        )
        .withColumn("end", match_end)
        .groupBy("blob", "rule_version")
        .agg(F.collect_list(span).alias("spans"))
    )
