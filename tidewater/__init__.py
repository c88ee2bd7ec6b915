"""tidewater: batch and streaming jobs for a landing zone of financial files.

Modules:

* ``functions`` -- column expressions (number, time, card, notice parsing)
* ``sources`` -- landing-zone tables, notifications, allow-lists
* ``operators`` -- DataFrame-to-DataFrame operators
* ``sinks`` -- replay-safe Parquet tables
* ``streaming`` -- Structured Streaming jobs
* ``plans`` -- one function per job over a landing-zone folder
"""

__version__ = "0.1.0"
