"""servicegrid: field-service operations analytics on Spark.

Turns append-only change logs of accounts, incidents, service orders and field
technicians into current-state tables with data-quality counts, overlays
operator edits on that state, and computes the dispatch board, service KPIs,
incident search, technician recommendations, batch upserts with an audit trail,
replica synchronisation and streaming refresh, all as DataFrame plans.
"""
