"""Expose stored entities, the board and the KPI views by name for ad-hoc SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from servicegrid.plans import metrics

STORED = (
    "customer_account",
    "service_incident",
    "service_order",
    "field_technician",
    "service_incident_ops",
    "bridge_incident_technician",
    "service_incident_ops_writeback",
    "dispatch_board",
)


def register_views(spark: SparkSession, folder: str, as_of: str) -> list[str]:
    """Register the stored tables under `folder` and the five KPI views as temp views.

    After this, `spark.sql("SELECT * FROM metric_executive_summary")` and
    parameterised queries such as
    `spark.sql("SELECT * FROM dispatch_board WHERE market = :m", args={"m": "LAKESIDE"})`
    work as they do against the warehouse.
    """
    read = spark.read.parquet
    for name in STORED:
        read(f"{folder}/{name}").createOrReplaceTempView(name)
    inc = spark.table("service_incident")
    mirror = spark.table("service_incident_ops")
    views = {
        "metric_open_incidents_by_market": metrics.open_incidents_by_market(inc, mirror),
        "metric_incident_mttr": metrics.incident_mttr(inc, as_of),
        "metric_order_fulfillment_sla": metrics.order_fulfillment_sla(
            spark.table("service_order"), as_of
        ),
        "metric_technician_utilization": metrics.technician_utilization(
            spark.table("field_technician"), spark.table("bridge_incident_technician")
        ),
        "metric_executive_summary": metrics.executive_summary(
            inc, spark.table("service_order"), spark.table("field_technician"), mirror
        ),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return [*STORED, *views]
