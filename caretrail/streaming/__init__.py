"""Jobs that consume the change logs with Structured Streaming or replay them.

Late-arriving changes are never dropped, so there are no watermarks. Each job writes to time-partitioned
tables, and a micro-batch rewrites only the partitions with changed rows. The per-owner state needed by
the marts is kept in Spark's state store instead; see ``owners``.
"""
