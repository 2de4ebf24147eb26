"""Monthly sales, purchasing, transfer and stock monitoring on Spark.

The package builds the monitoring datasets of an apparel retailer (units sold,
net revenue, purchases, planned purchases, month-end book stock and
inter-region transfers, by SKU, sales channel and month) from raw order,
purchase, transfer and stock-count feeds, plus the cleaning operators, data
quality reports, streaming jobs and analytics built on top of them.

Everything is expressed with the DataFrame / SQL API so that Catalyst plans the
work and it runs distributed; nothing is collected to the Spark driver.
"""

DEFAULT_TODAY = "2025-10-28"
