"""Streaming jobs that read messages and pages from landing directories.

Packets can arrive days late and be replayed at any time, but must be processed exactly once. No watermark
can guarantee that, and without one, streaming state would grow unbounded. These jobs therefore keep their
state in the store's date-partitioned tables: each micro-batch reads the affected partitions and commits
its changes atomically.

Every job takes a `Run` and returns the started `StreamingQuery`. Apart from replays, deliveries
are expected to arrive in seq order. Rows within a delivery may be in any order.
"""
