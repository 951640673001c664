"""Point-in-time account risk features and alert scoring on Spark.

The library turns a ledger of money transfers, a list of alerted accounts and a
list of candidate accounts into observation points, computes behavioural
features for every point, trains a class-weighted boosted-tree classifier and
flags the highest-scoring share of candidates.

Subpackages:

* ``sources``   -- readers for the three input tables and the decision writer.
* ``functions`` -- column expressions (hour parsing, 0/1 flags, guarded ratios).
* ``operators`` -- DataFrame-to-DataFrame building blocks (observation points,
  look-back joins, per-point aggregates, derived ratios, folds, top-k flags).
* ``plans``     -- end-to-end dataflows: feature matrices, the learner and the
  scoring run, plus table-level jobs that read a data folder.
* ``streaming`` -- the ledger preparation applied to files arriving as a stream.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
