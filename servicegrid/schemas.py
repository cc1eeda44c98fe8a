"""Declared schemas of the landed logs, stored tables and request batches.

Every read passes one of these; nothing is inferred. Column order here is the
order in which tables are written.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, TS, L = StringType(), TimestampType(), LongType()

# Change logs: one full row image per change, plus landing time and sequence.
INCIDENT_LOG = _schema(
    ("incident_id", S), ("customer_account_id", S), ("market", S), ("severity", S),
    ("status", S), ("title", S), ("description", S), ("service_type", S),
    ("opened_at", S), ("resolved_at", S), ("assigned_technician_id", S),
    ("ops_notes", S), ("updated_at", TS), ("landed_at", TS), ("_seq", L),
)
ACCOUNT_LOG = _schema(
    ("account_id", S), ("account_name", S), ("market", S), ("tier", S),
    ("updated_at", TS), ("landed_at", TS), ("_seq", L),
)
ORDER_LOG = _schema(
    ("order_id", S), ("customer_account_id", S), ("service_type", S), ("status", S),
    ("market", S), ("promised_date", S), ("updated_at", TS), ("landed_at", TS), ("_seq", L),
)
TECHNICIAN_LOG = _schema(
    ("technician_id", S), ("technician_name", S), ("market", S), ("status", S),
    ("skill_level", S), ("updated_at", TS), ("landed_at", TS), ("_seq", L),
)

# Stored tables kept beside the logs.
ASSIGNMENTS = _schema(
    ("incident_id", S), ("technician_id", S), ("assignment_status", S),
    ("assigned_at", TS), ("assigned_by", S),
)
WRITEBACK = _schema(
    ("incident_id", S), ("status", S), ("ops_notes", S), ("updated_at", TS), ("updated_by", S),
)
OPS_MIRROR = _schema(
    ("incident_id", S), ("status", S), ("assigned_technician_id", S), ("ops_notes", S),
    ("updated_at", TS), ("updated_by", S),
)
AUDIT_LOG = _schema(
    ("audit_id", S), ("request_id", L), ("agent_name", S), ("tool_name", S), ("user_id", S),
    ("query_text", S), ("result_summary", S), ("created_at", TS),
)

# Request batches submitted by the console and the agent.
STATUS_EDITS = _schema(
    ("request_id", L), ("incident_id", S), ("status", S), ("ops_notes", S),
    ("user_id", S), ("requested_at", TS),
)
DISPATCH_REQUESTS = _schema(
    ("request_id", L), ("incident_id", S), ("technician_id", S), ("user_id", S),
    ("ops_notes", S), ("requested_at", TS),
)
RECOMMEND_REQUESTS = _schema(
    ("request_id", L), ("market", S), ("min_skill_level", S), ("requested_at", TS),
)
TOOL_CALLS = _schema(
    ("request_id", L), ("agent_name", S), ("tool_name", S), ("user_id", S),
    ("query_text", S), ("result_summary", S), ("called_at", TS),
)
RUN_HISTORY = _schema(
    ("run_id", S), ("operation", S), ("path", S), ("latency_ms", IntegerType()),
    ("detail", S), ("created_at", TS),
)

# Named batches of entity changes; each row is a full row image of its entity.
SCENARIO_CHANGES = _schema(
    ("change_id", L), ("batch_no", L), ("scenario", S), ("entity", S), ("entity_id", S),
    ("customer_account_id", S), ("market", S), ("status", S), ("severity", S), ("service_type", S),
    ("title", S), ("description", S), ("opened_at", S), ("resolved_at", S),
    ("assigned_technician_id", S), ("ops_notes", S), ("promised_date", S), ("technician_name", S),
    ("skill_level", S), ("updated_at", TS),
)

# Current entity tables produced by the refresh.
CUSTOMER_ACCOUNT = _schema(
    ("account_id", S), ("account_name", S), ("market", S), ("tier", S), ("updated_at", TS),
)
SERVICE_INCIDENT = _schema(
    ("incident_id", S), ("customer_account_id", S), ("market", S), ("severity", S),
    ("status", S), ("title", S), ("description", S), ("service_type", S),
    ("opened_at", TS), ("resolved_at", TS), ("assigned_technician_id", S),
    ("ops_notes", S), ("updated_at", TS),
)
SERVICE_ORDER = _schema(
    ("order_id", S), ("customer_account_id", S), ("service_type", S), ("status", S),
    ("market", S), ("promised_date", DateType()), ("updated_at", TS),
)
FIELD_TECHNICIAN = _schema(
    ("technician_id", S), ("technician_name", S), ("market", S), ("status", S),
    ("skill_level", S), ("updated_at", TS),
)

DISPATCH_BOARD = _schema(
    ("incident_id", S), ("title", S), ("severity", S), ("incident_status", S), ("market", S),
    ("service_type", S), ("opened_at", TS), ("ops_notes", S), ("account_name", S),
    ("account_tier", S), ("technician_id", S), ("technician_name", S),
    ("technician_status", S), ("assignment_status", S), ("assigned_at", TS),
)

EXPECTATION_REPORT = _schema(
    ("table_name", S), ("rule_name", S), ("passed", L), ("failed", L),
)
TABLE_COUNTS = _schema(("table_name", S), ("row_count", L))

# What an incremental refresh leaves beside the tables it stores.
LANDING_MARKS = _schema(("log_name", S), ("read_until", TS))
CHANGED_ENTITIES = _schema(
    ("table_name", S), ("entity_id", S), ("change", S), ("changed_columns", ArrayType(S)),
)

# Input tables by file name.
DECLARED = {
    "incident_log": INCIDENT_LOG,
    "account_log": ACCOUNT_LOG,
    "order_log": ORDER_LOG,
    "technician_log": TECHNICIAN_LOG,
    "incident_assignments": ASSIGNMENTS,
    "ops_writeback": WRITEBACK,
    "ops_replica": OPS_MIRROR,
    "audit_log": AUDIT_LOG,
    "status_edits": STATUS_EDITS,
    "dispatch_requests": DISPATCH_REQUESTS,
    "recommend_requests": RECOMMEND_REQUESTS,
    "tool_calls": TOOL_CALLS,
    "run_history": RUN_HISTORY,
    "scenario_changes": SCENARIO_CHANGES,
    "ops_mirror": OPS_MIRROR,
}

# Entity logs by entity name, with the key of each.
ENTITY_LOGS = {
    "incident": ("incident_log", "incident_id"),
    "account": ("account_log", "account_id"),
    "order": ("order_log", "order_id"),
    "technician": ("technician_log", "technician_id"),
}


EXECUTIVE_SUMMARY = StructType(
    [
        StructField("total_open_incidents", L, True),
        StructField("open_p1_incidents", L, True),
        StructField("orders_in_provisioning", L, True),
        StructField("available_technicians", L, True),
    ]
)
