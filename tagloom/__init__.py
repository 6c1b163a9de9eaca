"""tagloom: a Spark-native engine for daily user tags, wide profiles and audiences.

A tag is defined in a small catalog: a task holding a Spark SQL SELECT that
returns ``uid`` and ``query_value``, optional rules that map raw values to
label names, and a declared value type.  The engine computes typed daily tag
tables from warehouse tables, merges the enabled tags of a day into one wide
string row per user, publishes that profile, and builds exact bitmap indexes
that count, list and combine the users behind every tag value.

Everything runs as DataFrame / Spark SQL plans.  Only the catalog (a bounded
configuration table that decides the output schema) is read to the driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
