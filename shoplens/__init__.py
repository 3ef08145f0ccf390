"""Spark-native analytics for a web shop's click log and its ad-click stream.

Batch reports rank categories, sessions and products over the visit log;
streaming jobs keep running ad-click totals, the top ads per area and day,
and a click-fraud blacklist.  Everything is expressed with DataFrame and
Structured Streaming operators so Catalyst plans the physical work.
"""

__version__ = "0.1.0"
