"""shrinkscope: stock-take variance analytics as composable Spark DataFrame jobs.

A stock-take compares the quantity the books expect at a shop with the
quantity physically counted.  This package reads landed count sheets,
derives quantity, percentage and value variance per line, flags value
outliers with an IQR rule over the whole table, and builds the reports a
retail operations team reads: loss and surplus totals, graded loss
benchmarks, accuracy trends, repeat shortages, loss trajectories, low-stock
alerts and the statistics record behind a written management briefing.

Every report is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark SQL expressions, so Catalyst prunes columns, fuses projections and
plans partial aggregation; nothing is collected to the driver.
"""

__version__ = "0.1.0"
