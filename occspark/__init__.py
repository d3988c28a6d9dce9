"""occspark: biodiversity occurrence processing on Spark.

Reads Darwin Core Archive style tables (a typed occurrence core, verbatim and
multimedia extensions, registry and catalog snapshots), quarantines malformed
rows, clips records to a region boundary, splits and packages one archive per
source dataset, analyses taxa across periods, and plans the catalog changes
that keep a downstream data catalog in step with each harvest.

Every operator is a function from DataFrames to DataFrames; I/O sits at the
edges in ``occspark.sources`` and ``occspark.sinks``; whole jobs that read a
folder of tables live in ``occspark.plans``.
"""

__version__ = "0.1.0"
