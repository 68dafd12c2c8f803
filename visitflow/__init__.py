"""visitflow: e-commerce clickstream session analytics on Apache Spark.

Given a raw log of user actions, a user dimension and a queue of analysis
tasks, visitflow rolls actions up into sessions, filters them by audience and
interest, reports how they spread over duration and step buckets, draws a
reproducible sample proportional to hourly traffic, ranks the leading product
categories and the most active sessions in each, and writes the results.

Every step is a DataFrame -> DataFrame function built from Spark SQL
expressions, so Catalyst sees whole plans and the work runs distributed.
"""

__version__ = "0.1.0"
