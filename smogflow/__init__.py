"""smogflow: air-quality sensor analytics on Apache Spark.

Stations publish gas (CO, O3, NO2) and PM10 readings to two keyed topics as
framed Avro messages.  This package decodes those messages, keeps running
counts, maxima and averages per place, raises PM10 alerts, joins the two
streams by station within a time interval, and publishes the results as
streams, changelogs and continuously updated tables.  Every operator is a
DataFrame transformation that works on batch history tables and on
Structured Streaming input alike.
"""

__version__ = "0.1.0"
