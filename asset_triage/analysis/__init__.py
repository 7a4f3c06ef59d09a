"""Supporting analyses for the ranking: reliability, sensitivity and maintenance planning."""
