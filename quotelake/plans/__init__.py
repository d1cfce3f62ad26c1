"""Multi-step jobs that write tables: promotion, model builds, merges and the daily refresh."""
