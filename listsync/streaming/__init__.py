"""Structured Streaming jobs: the incremental sync of subscriptions and the
running delivery outcome per group."""
