"""tillroll: retail sales analytics on Spark.

Invoice lines arrive as spreadsheet exports, a bronze Parquet table or a web-shop feed.
They are cleaned into silver, aggregated into daily gold, checked against data-quality
rules and loaded into a small star-schema warehouse. Every step is a DataFrame or Column
function, so the whole chain runs distributed on a Spark cluster.

Subpackages:
    functions  Column expressions (line totals, invoice times, measures, keys).
    operators  DataFrame -> DataFrame steps (cleaning, metrics, quality, warehouse).
    sources    Readers and writers (Parquet layers, workbooks, JDBC).
    plans      End-to-end jobs composed from the operators.
    streaming  Structured Streaming jobs over the web-shop feed.
"""

__version__ = "0.1.0"
