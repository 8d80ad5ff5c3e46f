"""Flight-delay analytics on Spark.

Two layers over the same flight records:

* the batch layer computes delay statistics per origin airport over the whole
  flight history (``tarmac.plans.batch``, ``tarmac.plans.ingest``);
* the speed layer decodes the live flight topic, averages delays per airport in
  windows of 100 consecutive messages and keeps a keyed table of the most recent
  window of every airport (``tarmac.plans.speed``, ``tarmac.streaming``);

and serving queries that rank, look up, summarise and compare the two layers
(``tarmac.plans.serving``).  Everything is expressed with DataFrame operations so
that Catalyst plans the scans, shuffles and aggregations.
"""

__version__ = "0.1.0"
