"""platewise: Spark jobs for a food-delivery order and review platform.

Raw inputs (an order message topic and tables landed from the operational
database) flow through three layers:

* bronze: decoded messages and unchanged database snapshots,
* silver: order, order-line and review facts under named quality rules,
  plus clean customer, restaurant and menu dimensions,
* gold: daily sales, customer 360 and restaurant review marts.

Every transform is a plain ``DataFrame -> DataFrame`` function, so the same
code serves batch refreshes and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
