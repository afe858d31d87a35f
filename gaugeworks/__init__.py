"""Spark-native metric analytics and anomaly detection.

The package turns tall, time-stamped monitoring metrics into bucketed frames,
prepares them as features and finds anomalies with threshold rules, clustering,
isolation forests and supervised classifiers, in batch and with Structured
Streaming. Every operator is a DataFrame -> DataFrame function, so Catalyst
plans the whole job and the work runs on the executors.
"""

from gaugeworks.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
