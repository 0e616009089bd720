"""viewlens: page-view and cluster-monitoring analytics as composable Spark DataFrame jobs.

Sub-packages:

* ``functions`` - column expressions (dump-line parsing, rule lists, series keys, time grids).
* ``sources``   - table schemas, readers of landed dumps and listings, and result sinks.
* ``operators`` - DataFrame -> DataFrame building blocks (filters, aggregates, rates, health).
* ``plans``     - end-to-end queries that read the landing tables from a folder.
* ``streaming`` - Structured Streaming forms of the loaders and the live aggregates.
"""

__version__ = "0.1.0"
