"""flightlens: airline on-time analytics on Apache Spark.

The package answers a fixed set of questions over airline on-time records
(busiest airports, least-delayed carriers, weekdays and routes, a Zipf fit of
airport traffic and the best two-leg trips), ingests the raw ZIP archives the
records come from, publishes keyed results for serving, and keeps the same
answers current from a message stream.

Layout:

* ``functions`` - column expressions shared by every query (weights, delays,
  clock hours, text formats).
* ``sources``   - readers and writers: flight tables, the message topic, raw
  archives and the text formats results are exchanged in.
* ``operators`` - DataFrame -> DataFrame building blocks (traffic, weighted
  delays, rankings, trip legs, result diffs, keyed serving tables).
* ``plans``     - each question written once over a flights DataFrame.
* ``streaming`` - the running forms of the questions on Structured Streaming.
* ``jobs``      - runnable jobs that take a SparkSession and a table folder.
"""

__version__ = "0.1.0"
