"""Spark-native analytics for a digital game storefront.

The package ingests JSON purchase messages into a day-partitioned landing
table, serves last-hour sales views, profiles the game catalog, and builds
the KPI, feature, forecasting and monitoring tables that sit on top of them.
Every operator is a plain ``DataFrame -> DataFrame`` function; the ``plans``
package wires them to tables in a folder, and ``streaming`` runs the same
logic continuously with Structured Streaming.
"""

__version__ = "0.1.0"
