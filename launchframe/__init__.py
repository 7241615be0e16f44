"""launchframe: launch-record ETL and analysis as composable Spark DataFrame operators.

Sub-packages:
  functions  column expressions (time parsing, day differences, labels, CSV cell checks)
  operators  generic DataFrame operators (un-nesting, ordered sequences, metrics, quality, sketches)
  sources    readers and writers (document tables, JSON text, processed-zone CSV, snapshots, warehouse)
  plans      the launch domain: the seven normalised tables, reuse and launch analyses, reports, the daily load
  streaming  incremental ingestion of the launch feed
"""

__version__ = "0.1.0"
