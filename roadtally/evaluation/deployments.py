"""Deployment decisions from gate reports. A report's stored verdict is used as is, never recomputed from its gates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.documents import parse_json
from roadtally.functions.times import parse_timestamp
from roadtally.operators.running import OrderedGroups, RunningAggregate
from roadtally.sources.scratch import materialize

# A single failure is handled by retraining. This many consecutive failures require manual intervention.
ALERT_AFTER_FAILURES = 2
_REPORT_ORDER_COLUMNS = ("generated_at", "report_id")


class DeploymentBlockedError(RuntimeError):
    """Raised when the latest valid gate report did not pass, or no valid report exists."""


def derive_decisions(reports_df: DataFrame) -> DataFrame:
    """Label each report ``deploy``, ``block`` or, if it lacks a boolean verdict or valid timestamp, ``unreadable``."""
    parsed_report = parse_json(
        "report_json", "overall_pass boolean, generated_at string"
    )
    decision_sql = "CASE WHEN generated_at IS NULL THEN 'unreadable' WHEN overall_pass THEN 'deploy' ELSE 'block' END"
    return (
        reports_df.select("report_id", F.inline_outer(F.array(parsed_report)))
        .withColumn(
            "generated_at",
            F.when(F.col("overall_pass").isNotNull(), parse_timestamp("generated_at")),
        )
        .selectExpr("report_id", f"{decision_sql} AS decision", "generated_at")
    )


def build_audit_trail(reports_df: DataFrame) -> DataFrame:
    """Return each decision with the approval in effect after it and the number of failures since that approval.

    Unreadable reports have nulls in the audit columns.
    """
    decisions_df = materialize(derive_decisions(reports_df))
    valid_df = decisions_df.filter("decision != 'unreadable'")
    ordered_groups = OrderedGroups.measure(valid_df, [], _REPORT_ORDER_COLUMNS)
    block_counts_df = ordered_groups.with_running(
        valid_df, blocked=RunningAggregate("sum", F.expr("int(decision = 'block')"))
    )
    block_counts_df = block_counts_df.withColumn(
        "blocked", F.expr("coalesce(blocked, 0) + int(decision = 'block')")
    )
    approval = F.when(
        F.col("decision") == "deploy", F.struct("report_id", "generated_at", "blocked")
    )
    return (
        ordered_groups.with_running(
            ordered_groups.readable_twice(block_counts_df),
            live=RunningAggregate("nearest", approval),
        )
        .withColumn("live", F.coalesce(approval, "live"))
        .selectExpr(
            *decisions_df.columns,
            "live.report_id AS live_report_id",
            "live.generated_at AS live_since",
            "blocked - coalesce(live.blocked, 0) AS failures_in_row",
        )
        .withColumn("alert", F.col("failures_in_row") >= ALERT_AFTER_FAILURES)
        .unionByName(
            decisions_df.filter("decision = 'unreadable'"), allowMissingColumns=True
        )
    )


def require_approval(reports_df: DataFrame) -> int:
    """Return the id of the latest valid report if it passed; otherwise raise :class:`DeploymentBlockedError`."""
    latest_report = (
        derive_decisions(reports_df)
        .filter("decision != 'unreadable'")
        .orderBy(*map(F.desc, _REPORT_ORDER_COLUMNS))
        .first()
    )
    if latest_report is None:
        raise DeploymentBlockedError("there is no readable gate report")
    if latest_report.decision != "deploy":
        raise DeploymentBlockedError(
            f"the last gate report, {latest_report.report_id}, did not pass"
        )
    return latest_report.report_id
