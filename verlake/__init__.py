"""verlake: change history for feeds that publish only the latest state.

Spark DataFrame jobs that land a record feed in an append-only lake, keep a
latest-wins current table and a versioned history, and report on them.
"""

__version__ = "0.1.0"
