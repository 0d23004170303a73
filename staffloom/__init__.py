"""Spark reports, integrity checks, bulk updates and table maintenance for staff and order data.

``functions`` and ``operators`` work on any DataFrame, ``sources`` reads and publishes tables, and
``plans`` and ``streaming`` compose them into jobs on the staff and order datasets.
"""
