"""Structured Streaming jobs over trace tables arriving as files: hourly usage
roll-up, usage de-duplication, eviction alerts, task state, outage alerts and
the live class mix. Each restarts from its checkpoint folder."""
