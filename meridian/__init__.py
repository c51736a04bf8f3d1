"""meridian: Spark-native analytics for city housing prices, device telemetry and
deployment records.

The package is a set of plain functions from DataFrame to DataFrame (usable with
``df.transform``) plus end-to-end jobs built from them:

* ``meridian.sources``     readers for CSV, JSON lines, JSON documents, file trees and tables
* ``meridian.functions``   column expressions: scaling, banding, JSON fields and edits, paths
* ``meridian.operators``   relational, distribution, regression, reconciliation and state operators
* ``meridian.plans``       the housing, telemetry, ingest, spec and deployment jobs
* ``meridian.streaming``   the telemetry jobs as restartable Structured Streaming queries

Everything runs on Spark; only model coefficients, global scalars such as a
histogram range, and bounded previews ever reach the driver.
"""

__version__ = "0.2.0"
