"""Jobs: the operators composed over named input tables.

Every job takes a SparkSession and the folder holding the input tables
(``invoice_lines.parquet``, ``invoice_feed.parquet``, ``workbook_files.parquet`` and the
``wh_*`` warehouse tables) and returns a DataFrame.  Jobs that write place their output
under a fresh folder of the session's shared checkpoint storage.
"""
