"""Structured Streaming versions of the jobs.

Late data is never dropped, so there are no watermarks and Spark cannot evict state that grows over time. Spark's state
store therefore holds only state that is bounded by the number of stations. All other state is kept in date-partitioned
output tables, and each micro-batch reads and rewrites only the affected partitions.
"""
