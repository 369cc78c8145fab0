"""Input readers and output writers. Data from earlier runs is never overwritten or deleted."""
