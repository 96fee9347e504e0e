"""railcast: passenger-rail ticketing analytics and demand forecasting on Spark.

The library turns ticket, payment and seat-occupancy reports into validated
fact tables, builds a per-train, per-class metrics mart, derives daily demand
series with calendar, price and lag features, and fits, compares and evaluates
demand forecasts for every corridor in one Spark job.

Layout:

* ``sources``   - table readers, report-sheet parsing, partitioned sinks.
* ``functions`` - column expressions (train dating, phones, calendars, prices).
* ``operators`` - DataFrame operators: mart, demand series, features,
  diagnostics, evaluation, models.
* ``streaming`` - Structured Streaming jobs over the inbox and fact streams.
* ``plans``     - composed jobs, one function per published query.
"""

__version__ = "0.1.0"
