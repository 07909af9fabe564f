"""frameops: graph, text, point, route and raster analytics as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- parsers for the plain-text line layouts, readers for them as files or
  Parquet tables, and writers for text outputs
* ``functions`` -- reusable Column expressions (parsing, distances, number formatting)
* ``operators`` -- DataFrame-to-DataFrame operators per family (text, graph, spatial, routes, grid)
* ``plans``     -- complete queries over a folder of input tables, one function per query
* ``streaming`` -- Structured Streaming versions of the ingest and scoring jobs

``python -m frameops`` runs the entry jobs over text files from the command line.
"""

__version__ = "0.1.0"
