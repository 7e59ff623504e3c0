"""Whole jobs: each reads a folder of input tables and returns one result table.

Every job has the signature ``job(spark, tables_dir) -> DataFrame``; ``tables_dir``
holds one Parquet file or folder per input table (``tag_reads``, ``site_antennas``,
``site_edges``, ``tag_rates``, ``hatchery_releases``, ``array_outages``).
"""
