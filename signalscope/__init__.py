"""signalscope: stock-reversal signal analytics on Spark.

Signal workbooks, the news corpus they are matched to, model replies and the run
ledger are DataFrames keyed by ``snapshot_id`` (one received workbook).  Every job
works per snapshot, per article or per document, so that many workbooks are handled
in one Spark plan and the work is spread over the cluster.

Packages:

* ``sources``   - reading tables, mail, saved digests and prompt files; writing sinks.
* ``functions`` - Column-level helpers (text terms, readability, number formatting).
* ``operators`` - DataFrame-in/DataFrame-out building blocks (selection, news
  matching, analyses, markdown, metrics, ledger).
* ``plans``     - the named jobs: each reads the tables under a data folder and
  returns a DataFrame.
* ``streaming`` - Structured Streaming forms of the intake and report jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
