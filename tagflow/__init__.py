"""tagflow: in-season fish escapement estimates from PIT-tag detections, on Spark.

The package turns raw antenna reads on a river network into visits, classifies
tagged fish by release group and age, estimates each array's detection
efficiency, expands tag counts into fish, and compares run timing with earlier
seasons. Every step is a ``DataFrame -> DataFrame`` function, so the same code
runs over one season on a laptop or every season on a cluster.

Subpackages
-----------
functions   column expressions (classification rules, rounding, calendars)
sources     readers, validators and writers for reads, sheets, stores, snapshots
operators   the table operators (visits, network, efficiency, expansion, timing)
plans       whole jobs that read a folder of tables and return a result table
streaming   incremental landing of read extracts and in-season refresh
"""

__all__ = ["config"]
