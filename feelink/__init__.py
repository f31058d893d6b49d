"""feelink: reconcile fee payments to doctors and facilities, and report them.

The package turns batches of payment spreadsheets into disclosure reports on
Spark.  Each stage is a plain ``DataFrame -> DataFrame`` function:

* ``sources``   read sheet rows, workbooks and master tables; write tables and
                per-recipient workbooks.
* ``functions`` column expressions shared by all stages (lenient parsing,
                name keys, code padding, file names, templates).
* ``operators`` cleaning, record linkage, summaries, routing, bundling,
                table changes and diagnostics.
* ``plans``     whole jobs that chain the operators over a data folder.
* ``streaming`` the same work fed by Structured Streaming sources.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
