"""starforge: a Spark-native dimensional-modelling engine.

It turns dated change logs into analysis-ready warehouse tables: type 1 and
type 2 slowly changing dimensions, surrogate keys, point-in-time lookups,
fact loads, daily closing-balance snapshots, month-to-date averages and
star-join reports. Every operator is a DataFrame -> DataFrame function built
from Spark's own expressions, so Catalyst plans and distributes the work.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
