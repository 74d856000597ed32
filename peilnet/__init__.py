"""peilnet: Spark jobs that prepare and reconcile groundwater monitoring data for registry delivery.

Measurement series become quality-coded, chunked level-addition documents; well and tube records are
nested into construction documents; documents are validated and failures quarantined; bulk corrections
are derived from sheets and stored tasks; and delivery results are reconciled with the source tables.
Every job is a DataFrame-to-DataFrame function, so Catalyst plans, prunes and pushes down the work.
"""

__all__ = ["session", "schemas"]
