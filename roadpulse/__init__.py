"""roadpulse: seasonal road-traffic analytics on Spark.

The package turns a point registry, tourist-road link tables, published monthly
traffic and point indexes, and a raw hourly detector feed into report tables:
points assigned to roads, gap-explicit monthly series, volume-weighted
year-on-year change per road and for the whole network, each road's busiest
point, and report-ready exports.  Every analysis is a lazy DataFrame plan; the
modules are

* ``sources``   -- declared schemas, typed reads, snapshots and exports
* ``functions`` -- column expressions (title case, labels, the volume index, ...)
* ``operators`` -- relational building blocks (first row per key, ties-kept top
  per group, gap grids, ordered lists, connected components, ...)
* ``plans``     -- the analyses, one function per named result
* ``streaming`` -- continuous versions of the hourly-feed jobs
"""

__version__ = "0.1.0"
