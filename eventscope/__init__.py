"""eventscope: what happened around a business event, computed on Spark.

The library answers two families of questions for a delivery platform:

* the connectivity environment of the device an order was dispatched to
  (poll statistics in windows around the order, the nearest polls on either
  side, the last known connectivity status), and
* the conversation between customer and courier about an order.

Every job is a DataFrame-to-DataFrame function built from Spark's own
operators.  The two temporal joins Spark lacks -- the interval join and the
as-of join -- live in :mod:`eventscope.operators.temporal` and are written
as bucketed equi-joins and windowed scans, so no key (device, order, city)
ever has to fit in one task.
"""

__all__ = ["operators", "sources", "sinks", "functions", "plans"]
