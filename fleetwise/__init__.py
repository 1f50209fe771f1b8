"""Fleet maintenance records on Spark.

Initializes document-type (``DO``) maintenance events for requested
(document, asset) pairs, links each event to the effectivity rules that
apply to its asset, reports requests that cannot be resolved, and audits
the stored tables. Every job is a DataFrame plan over whole tables; the
single-pair entry points run the same plans on a one-row request table.
"""

from fleetwise.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
