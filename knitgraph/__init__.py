"""knitgraph: triangle, degree and clustering analytics for large undirected graphs on Spark.

Every operator is a function from DataFrames to DataFrames built from Spark's own
expressions, joins and aggregations, so Catalyst plans it and the work spreads over
the cluster.  The package is organised as:

* ``knitgraph.sources``   readers and writers for edge-list text, metric text and tables
* ``knitgraph.functions`` column expressions (tokenising, validation, coefficients)
* ``knitgraph.operators`` graph operators: cleaning, degrees, wedges, triangles, clustering,
  components, cores, trusses, ranks, directed measures and estimates
* ``knitgraph.plans``     end-to-end jobs over stored tables
* ``knitgraph.streaming`` incremental jobs over the edge change stream
"""

from knitgraph.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
