"""gambit: chess game-history analytics on Spark.

Raw monthly game archives (Bronze) are curated into one row per game from the
archive owner's side (Silver) and summarised into report tables (Gold). Every
step is a DataFrame transformation, so the same code serves one player on a
laptop or millions of players on a cluster.

Subpackages:

* ``functions`` -- column expressions (PGN parsing, outcomes, times).
* ``sources`` -- readers and writers (Bronze JSON, archive responses, book, sinks).
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans`` -- composed jobs and their table-directory entry points.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
