"""tillstar: a retail sales warehouse (bronze, silver, star schema, checks, reports) on PySpark."""
