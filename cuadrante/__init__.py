"""cuadrante: Spark jobs that turn landed statistical and financial publications into tidy tables.

The package has five layers:

* ``sources``   read landed inventories, text lines, workbook grids, JSON feeds and cell sets;
* ``functions`` column expressions for cleaning text, numbers, dates, periods and fingerprints;
* ``operators`` DataFrame-to-DataFrame steps: fill-down, unpivot, header binding, precedence;
* ``sinks``     idempotent appends, clustered writes, exports, JDBC and schema evolution;
* ``plans``     the feed jobs, one module per publication family;
* ``streaming`` incremental ingestion of newly landed editions.
"""

__version__ = "0.1.0"
