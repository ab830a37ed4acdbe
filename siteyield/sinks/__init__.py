"""Output sinks: CSV reports, the message outbox and incrementally updated tables."""
