"""hearthlog: appliance telemetry analytics on Spark.

Connected home appliances report through per-account feeds. This package turns
the raw captures (stream frames, answers to follow-up requests, JSON-lines
archives) into one deduplicated event table, and derives from it appliance
types, alert intervals, activity, program sessions, a throttled follow-up
request plan and feed-health figures. Every operator is a DataFrame function,
so the same code serves batch jobs and Structured Streaming micro-batches.
"""

from hearthlog.profile import DEFAULT_PROFILE, Profile

__all__ = ["DEFAULT_PROFILE", "Profile"]
