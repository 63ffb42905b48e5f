"""stageflow: staging loads, snapshot deltas and landing-folder checks on Spark.

The library works on a landing area described by tables:

* ``landing_files`` -- one row per file in the landing folder tree,
* ``extract_lines`` -- one row per line of an extract file,
* control tables: ``load_list``, ``column_map``, ``file_ledger``,
  ``load_history``, ``prior_hashes``, ``catalog_columns``,
* ``task_attempts`` -- task attempts of load jobs with their HTML logs.

Everything is written as DataFrame functions so Catalyst can prune,
push down and pipeline the work; see the README for the module map.
"""

__version__ = "0.1.0"
