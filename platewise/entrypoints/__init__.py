"""Runnable jobs and reports.

Each public function takes ``(spark, base_dir)``, reads the raw tables under
``base_dir`` and returns the result as a DataFrame (jobs that must write
tables write them under the session's shared checkpoint folder and return what
they wrote).  Modules:

* ``layers``: bronze, silver and gold datasets and their building blocks,
* ``quality``: per-rule failure reports,
* ``changes``: change-feed application and relational landing,
* ``reports``: sales, customer, menu and review analyses,
* ``estimates``: sketches and sampling,
* ``models``: learned review classifiers and agreement reports,
* ``streams``: Structured Streaming jobs,
* ``refresh``: the end-to-end refresh and late-order restatement.
"""
