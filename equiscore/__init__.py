"""equiscore: harmonize education statistics into a country-year panel and score it.

The library is a set of lazy ``DataFrame -> DataFrame`` functions built on the
PySpark DataFrame API:

* ``equiscore.sources``   read landed raw files (CSV, xlsx workbooks, bulk ZIPs)
  and write panels and published tables;
* ``equiscore.operators`` reshape raw layouts into observations, resolve area
  names, score the composite equity index and derive reports from it;
* ``equiscore.functions`` column expressions shared by the operators;
* ``equiscore.plans``     named queries over a folder of tables and the batch jobs;
* ``equiscore.streaming`` continuous harmonization of files as they land.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
