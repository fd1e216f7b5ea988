"""Composable Spark jobs for warehouse modelling and product analytics.

The package turns the classic warehouse patterns -- cumulative dimensions,
type-2 history, graph tables, activity date lists and bitmasks, array-packed
facts, growth accounting, funnels, grouping sets, rolling metrics, table
layout, event-time windows, sessions and experiment analysis -- into
DataFrame operators that Catalyst can plan and that scale with the cluster.

* ``cumulus.functions`` -- column expressions (tiers, channels, bit masks...)
* ``cumulus.sources``   -- table readers, ingestion with quarantine, sinks
* ``cumulus.operators`` -- DataFrame -> DataFrame building blocks
* ``cumulus.plans``     -- end-to-end jobs over the raw tables
* ``cumulus.streaming`` -- Structured Streaming jobs over the hit topic
"""

__version__ = "0.1.0"
