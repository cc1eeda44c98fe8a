"""Lazy access to one folder of landed logs, stored tables and request batches.

A `ServiceTables` reads each input under its declared schema on first use and
derives each current table once, so a job that needs, say, current incidents
in several branches shares one plan for them.

State folders hold what earlier jobs stored: the `out` of a refresh, of an
overlay edit, of an approved dispatch. The session option `servicegrid.stateDir`
names them, newest first and separated by commas. A table is read from the first
folder that has it, else built from the inputs, so later jobs see earlier writes
and reports pay for the log deduplication once per refresh. No job writes into a
folder that the session reads: every run stores its tables in a new one, which takes
effect when the option names it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from servicegrid.config import configure_session, resolve_as_of, run_dir
from servicegrid.plans import state
from servicegrid.plans.board import dispatch_board
from servicegrid.schemas import (
    ASSIGNMENTS,
    AUDIT_LOG,
    CUSTOMER_ACCOUNT,
    DISPATCH_BOARD,
    FIELD_TECHNICIAN,
    OPS_MIRROR,
    SERVICE_INCIDENT,
    SERVICE_ORDER,
    WRITEBACK,
)
from servicegrid.sources.landing import read_if_stored, read_table

STATE_DIR_OPTION = "servicegrid.stateDir"
SHOWN_ON_BOARD = {
    "service_incident": SERVICE_INCIDENT,
    "customer_account": CUSTOMER_ACCOUNT,
    "field_technician": FIELD_TECHNICIAN,
    "bridge_incident_technician": ASSIGNMENTS,
    "service_incident_ops": OPS_MIRROR,
}


def state_dirs(spark: SparkSession, folders: str | None = None) -> list[str]:
    """Folders of stored state, newest first: the argument, else the session option."""
    named = spark.conf.get(STATE_DIR_OPTION, "") if folders is None else folders
    return [folder.strip().rstrip("/") for folder in named.split(",") if folder.strip()]


def out_dir(spark: SparkSession, job: str, out: str | None = None) -> str:
    """Where a job stores its tables: `out`, else a new folder; never one that the session reads."""
    if out is None:
        return run_dir(spark, job)
    if out.rstrip("/") in state_dirs(spark):
        raise ValueError(f"{out} holds state that jobs are reading; store the next state in a new folder")
    return out


class ServiceTables:
    def __init__(
        self, spark: SparkSession, root: str, as_of: str | None = None, state_dir: str | None = None
    ):
        self.spark = configure_session(spark)
        self.root = root
        self.as_of = resolve_as_of(spark, as_of)
        self.state_dirs = state_dirs(spark, state_dir)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def _stored(self, name: str, schema: StructType) -> DataFrame | None:
        for folder in self.state_dirs:
            found = read_if_stored(self.spark, f"{folder}/{name}", schema)
            if found is not None:
                return found
        return None

    # Inputs.
    @cached_property
    def incident_log(self) -> DataFrame:
        return self.read("incident_log")

    @cached_property
    def account_log(self) -> DataFrame:
        return self.read("account_log")

    @cached_property
    def order_log(self) -> DataFrame:
        return self.read("order_log")

    @cached_property
    def technician_log(self) -> DataFrame:
        return self.read("technician_log")

    @cached_property
    def assignments(self) -> DataFrame:
        stored = self._stored("bridge_incident_technician", ASSIGNMENTS)
        return self.read("incident_assignments") if stored is None else stored

    @cached_property
    def writeback(self) -> DataFrame:
        stored = self._stored("service_incident_ops_writeback", WRITEBACK)
        return self.read("ops_writeback") if stored is None else stored

    @cached_property
    def replica(self) -> DataFrame:
        return self.read("ops_replica")

    @cached_property
    def status_edits(self) -> DataFrame:
        return self.read("status_edits")

    @cached_property
    def dispatch_requests(self) -> DataFrame:
        return self.read("dispatch_requests")

    @cached_property
    def recommend_requests(self) -> DataFrame:
        return self.read("recommend_requests")

    @cached_property
    def tool_calls(self) -> DataFrame:
        return self.read("tool_calls")

    @cached_property
    def run_history(self) -> DataFrame:
        return self.read("run_history")

    # Current state.
    @cached_property
    def stored_incidents(self) -> DataFrame | None:
        return self._stored("service_incident", SERVICE_INCIDENT)

    @cached_property
    def incidents(self) -> DataFrame:
        if self.stored_incidents is not None:
            return self.stored_incidents
        return state.current_incidents(self.incident_log, self.as_of)

    @cached_property
    def accounts(self) -> DataFrame:
        stored = self._stored("customer_account", CUSTOMER_ACCOUNT)
        return state.current_accounts(self.account_log, self.as_of) if stored is None else stored

    @cached_property
    def orders(self) -> DataFrame:
        stored = self._stored("service_order", SERVICE_ORDER)
        return state.current_orders(self.order_log, self.as_of) if stored is None else stored

    @cached_property
    def technicians(self) -> DataFrame:
        stored = self._stored("field_technician", FIELD_TECHNICIAN)
        return state.current_technicians(self.technician_log, self.as_of) if stored is None else stored

    @cached_property
    def stored_mirror(self) -> DataFrame | None:
        """The mirror with the agent's edits; None if no job has stored one, as it then equals the incidents."""
        return self._stored("service_incident_ops", OPS_MIRROR)

    @cached_property
    def mirror(self) -> DataFrame:
        return state.ops_mirror(self.incidents) if self.stored_mirror is None else self.stored_mirror

    @cached_property
    def stored_audit(self) -> DataFrame | None:
        return self._stored("agent_audit_log", AUDIT_LOG)

    @cached_property
    def stored_board(self) -> DataFrame | None:
        """The newest stored dispatch board; None if a table that it shows has been stored since."""
        for folder in self.state_dirs:
            board = read_if_stored(self.spark, f"{folder}/dispatch_board", DISPATCH_BOARD)
            if board is not None:
                return board
            if any(read_if_stored(self.spark, f"{folder}/{name}", schema) is not None for name, schema in SHOWN_ON_BOARD.items()):
                return None
        return None

    @cached_property
    def board(self) -> DataFrame:
        """The stored dispatch board, else one built from the current tables."""
        if self.stored_board is not None:
            return self.stored_board
        return dispatch_board(self.incidents, self.accounts, self.technicians, self.assignments, self.stored_mirror)

    @cached_property
    def effective(self) -> DataFrame:
        return state.effective_incidents(self.incidents, self.writeback, self.stored_mirror)
