"""A small set of service data, made up for the tests.

Two markets with four accounts, five technicians and six incidents: open, resolved and
closed ones, one landed twice, one with an active and a completed link. Orders are late,
on time, undated and long active.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from servicegrid.schemas import (
    ACCOUNT_LOG,
    ASSIGNMENTS,
    DISPATCH_REQUESTS,
    INCIDENT_LOG,
    ORDER_LOG,
    RECOMMEND_REQUESTS,
    STATUS_EDITS,
    TECHNICIAN_LOG,
    WRITEBACK,
)

AS_OF = "2026-06-05 12:00:00"
UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


LANDED = ts("2026-06-05 09:00:00")

ACCOUNTS = [
    ("ACC-11", "Harbour Bakery", "HARBOR", "BUSINESS"),
    ("ACC-12", "Ida O'Shea", "HARBOR", "RESIDENTIAL"),
    ("ACC-21", "Summit School", "SUMMIT", "ENTERPRISE"),
    ("ACC-22", "Ridge Cabin", "SUMMIT", "RESIDENTIAL"),
]

TECHNICIANS = [
    ("T-1", "Noor Haddad", "HARBOR", "AVAILABLE", "L3", "2026-05-30 15:00:00"),
    ("T-2", "Sven Aalto", "HARBOR", "AVAILABLE", "L1", "2026-06-02 11:20:00"),
    ("T-3", "Lia Moss", "HARBOR", "OFF_DUTY", "L2", "2026-06-04 20:00:00"),
    ("T-4", "Omar Reyes", "SUMMIT", "AVAILABLE", "L2", "2026-05-12 09:45:00"),
    ("T-5", "Mira Lund", "SUMMIT", "DISPATCHED", "L1", "2026-06-05 08:10:00"),
]

# id, account, market, severity, status, title, service type, opened, resolved, technician, updated
INCIDENTS = [
    ("INC-31", "ACC-21", "SUMMIT", "P1", "OPEN", "School trunk 30% loss", "ENTERPRISE",
     "2026-06-05 02:00:00", None, None, "2026-06-05 02:00:00"),
    ("INC-32", "ACC-12", "HARBOR", "P2", "OPEN", "No dial tone at O'Shea's", "COPPER",
     "2026-06-03 12:00:00", None, None, "2026-06-03 12:00:00"),
    ("INC-33", "ACC-11", "HARBOR", "P3", "DISPATCHED", "Bakery router — restarts", "WIRELESS",
     "2026-06-05 06:00:00", None, "T-5", "2026-06-05 08:00:00"),
    ("INC-34", "ACC-22", "SUMMIT", "P2", "RESOLVED", "Slow evenings", "FIBER",
     "2026-06-02 12:00:00", "2026-06-02 18:00:00", "T-4", "2026-06-02 18:00:00"),
    ("INC-35", "ACC-11", "HARBOR", "P1", "CLOSED", "Card reader offline", "FIBER",
     "2026-06-01 12:00:00", "2026-06-02 00:00:00", None, "2026-06-02 01:00:00"),
    ("INC-36", "ACC-12", "HARBOR", "P4", "IN_PROGRESS", "Crackling line", "COPPER",
     "2026-06-04 12:00:00", None, None, "2026-06-04 13:00:00"),
]

ORDERS = [
    ("ORD-71", "ACC-11", "FIBER", "PROVISIONING", "HARBOR", "2026-06-04", "2026-05-21 10:30:00"),
    ("ORD-72", "ACC-21", "ENTERPRISE", "PROVISIONING", "SUMMIT", "2026-06-30", "2026-06-01 14:00:00"),
    ("ORD-73", "ACC-12", "COPPER", "ACTIVE", "HARBOR", "2026-04-01", "2026-04-02 08:00:00"),
    ("ORD-74", "ACC-22", "FIBER", "PENDING", "SUMMIT", None, "2026-06-05 10:00:00"),
]


class Seed:
    """The seed as change logs and stored tables, with helpers to add change rows."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.seq = 0
        self.accounts = [
            (a, n, m, t, ts("2026-06-01 08:00:00"), LANDED, self._next()) for a, n, m, t in ACCOUNTS
        ]
        self.technicians = [
            (i, n, m, s, k, ts(u), LANDED, self._next()) for i, n, m, s, k, u in TECHNICIANS
        ]
        self.incidents = [
            (i, a, m, sev, st, title, None, svc, o, done, tech, None, ts(u), LANDED, self._next())
            for i, a, m, sev, st, title, svc, o, done, tech, u in INCIDENTS
        ]
        self.incidents.append(self.incidents[1])  # landed twice
        self.orders = [
            (o, a, s, st, m, p, ts(u), LANDED, self._next()) for o, a, s, st, m, p, u in ORDERS
        ]
        self.links = [
            ("INC-33", "T-5", "CONFIRMED", ts("2026-06-05 08:00:00"), "desk"),
            ("INC-33", "T-3", "COMPLETED", ts("2026-06-05 06:30:00"), "desk"),
            ("INC-31", "T-4", "PROPOSED", ts("2026-06-05 03:00:00"), None),
        ]
        self.writeback: list[tuple] = []

    def _next(self) -> int:
        self.seq += 1
        return self.seq

    def add_incident(self, incident_id, account, market, severity, status, opened_at,
                     service_type="FIBER", updated_at=AS_OF, resolved_at=None, tech=None,
                     title="New alarm", description=None, notes=None):
        self.incidents.append(
            (incident_id, account, market, severity, status, title, description, service_type,
             opened_at, resolved_at, tech, notes, None if updated_at is None else ts(updated_at),
             LANDED, self._next())
        )

    def add_order(self, order_id, account, service_type, status, market, promised, updated_at=AS_OF):
        self.orders.append(
            (order_id, account, service_type, status, market, promised, ts(updated_at), LANDED,
             self._next())
        )

    def df(self, rows, schema) -> DataFrame:
        return self.spark.createDataFrame(rows, schema)

    def logs(self) -> dict[str, DataFrame]:
        return {
            "incident_log": self.df(self.incidents, INCIDENT_LOG),
            "account_log": self.df(self.accounts, ACCOUNT_LOG),
            "order_log": self.df(self.orders, ORDER_LOG),
            "technician_log": self.df(self.technicians, TECHNICIAN_LOG),
            "incident_assignments": self.df(self.links, ASSIGNMENTS),
            "ops_writeback": self.df(self.writeback, WRITEBACK),
        }

    def write(self, folder: str) -> str:
        """Store the seed as an input folder, one Parquet table per name."""
        tables = self.logs()
        tables["ops_replica"] = self.spark.createDataFrame(
            [], "incident_id string, status string, assigned_technician_id string, "
            "ops_notes string, updated_at timestamp, updated_by string"
        )
        tables["status_edits"] = self.df([], STATUS_EDITS)
        tables["dispatch_requests"] = self.df([], DISPATCH_REQUESTS)
        tables["recommend_requests"] = self.df([], RECOMMEND_REQUESTS)
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        return folder
