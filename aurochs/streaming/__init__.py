"""Structured Streaming forms of the jobs: sources, replay-safe sinks and the
stateful queries.  Each query keeps its state in a checkpoint folder and writes
every micro-batch to a sink partition named by its batch id, so a replayed
batch overwrites its own output instead of adding to it."""
