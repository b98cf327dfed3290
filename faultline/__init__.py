"""Spark-native anomaly detection and root-cause analysis.

The library is a set of DataFrame-in, DataFrame-out functions:

* ``faultline.sources``   read and clean raw inputs (telemetry, sensor logs, card
  payments, run boards and run files) and write run outputs and models.
* ``faultline.functions`` column expressions shared by many jobs.
* ``faultline.operators`` distributed building blocks: positions, exact
  percentiles, running totals, scaling, thresholds, metrics, root-cause
  ranking, profiling and the detectors (isolation forest, LOF, autoencoder).
* ``faultline.plans``     named end-to-end jobs and detection workflows.
* ``faultline.streaming`` continuous cleaning, alerting and upserts.
"""

__version__ = "0.1.0"
