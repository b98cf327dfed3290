"""Plain SQL statements of what the sensor-log jobs compute, for checking them against
an independent engine (DuckDB) over the same tables registered as views by name."""

SENSOR_DATASET_SUMMARY_SQL = """
SELECT rig_id, 8 AS n_features, count_if(split = 'train')::BIGINT AS n_train, count_if(split = 'test')::BIGINT AS n_test,
       count_if(split = 'test' AND anomaly = 1.0)::BIGINT AS n_anomalies,
       CASE WHEN count(changepoint) > 0 THEN count_if(split = 'test' AND changepoint = 1.0) END::BIGINT AS n_changepoints
FROM sensor_log GROUP BY rig_id
"""

INGEST_SENSOR_LOGS_SQL = """
SELECT log_id, rig_id, split,
       (row_number() OVER (PARTITION BY rig_id, split ORDER BY datetime, log_id) - 1)::BIGINT AS seq, datetime,
       accel_1_rms, accel_2_rms, current, pressure, temperature, thermocouple, voltage, flow_rate,
       anomaly::INT AS anomaly, changepoint::INT AS changepoint
FROM sensor_log
"""
