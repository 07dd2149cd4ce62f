"""brewlake: a Spark-native data warehouse for an online tea and coffee shop.

Raw weekly feeds are cleaned and loaded incrementally into sixteen normalized
operational tables, copied into a snowflake warehouse (nine dimensions, five
facts, a calendar and a type 2 user history), and served as sales, customer
and review reports.  Every step is a DataFrame plan over Parquet.

Packages:

* ``functions``  column expressions: parsing, validation, date parts.
* ``operators``  reusable DataFrame operators: key assignment, first-batch
  admission, lookups, integrity checks, deletes, history, top-k.
* ``sources``    feed readers (Parquet and CSV), the committed table store,
  JDBC attachment.
* ``plans``      the jobs and reports built from the operators.
* ``streaming``  Structured Streaming ingestion of the weekly feeds.
"""

__version__ = "0.1.0"
