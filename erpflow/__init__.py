"""Spark jobs for a wholesale distributor's two ERP systems.

Source A is one company with lower-case columns and numeric surrogate keys;
source B holds several companies with upper-case columns and numbers and
dates stored as text.  The jobs merge both into shared reporting tables
(sales, purchases, invoices, inventory positions, fulfilment timelines,
receiving allocations, vendor reports), keep them current with
replace-by-key incremental loads, and reconcile an outside inventory feed.

Subpackages:

* ``functions`` - column expressions (text cleanup, B dates and numbers,
  domain stripping, label decoding, vendor rules).
* ``operators`` - DataFrame operators (joins, reshaping, top-k, allocation,
  incremental merges).
* ``sources``   - declared input schemas, readers and writers, versioned
  tables that switch readers only after a successful write.
* ``plans``     - the datasets and refresh jobs built from the operators.
* ``streaming`` - Structured Streaming feed and change-log jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
