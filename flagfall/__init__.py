"""Flagfall: a PySpark lakehouse for taxi trip records.

Monthly trip files are loaded with lineage (bronze), validated and deduplicated (silver) and
aggregated into reports (gold). The other packages monitor, analyse and model those same tables.
"""

__version__ = "0.1.0"
