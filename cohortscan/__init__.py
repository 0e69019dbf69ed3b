"""cohortscan: tag-combination analytics on Spark.

Users carry sets of integer tags and a numeric outcome.  The library counts
the users and totals the outcome of every 3- and 4-tag combination, ranks
combinations by outcome per user, and keeps the sums in a month-partitioned
result table.  Everything is expressed with DataFrame and SQL operations so
that Catalyst plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
