"""Predefined pipelines over a data directory (see :mod:`footfall.sources.tables`).

Each plan is a function of ``(spark, data_dir)`` that binds an operator, report or job to the
directory's tables and to the settings in :mod:`footfall.plans.example`. Where a plan can be
expressed in SQL, the sibling ``*_sql`` module has a DuckDB reference query, and the tests compare
the two results.
"""
