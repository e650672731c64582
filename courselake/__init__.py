"""courselake: a Spark-native lake for learning analytics.

It keeps a Parquet lake in step with daily dumps of a learning-management
system, builds student-analytics tables (submission status, course scores,
page-view z-scores), exports access-scoped pseudonymised research extracts,
and streams request logs and clickstream events, all as DataFrame jobs.
"""

__version__ = "0.1.0"
