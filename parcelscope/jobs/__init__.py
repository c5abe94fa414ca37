"""Multi-step batch jobs that take DataFrames or paths and write to a given output directory."""
