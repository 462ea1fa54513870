"""Multi-step jobs: report refresh, profiling report, training and scoring runs."""
