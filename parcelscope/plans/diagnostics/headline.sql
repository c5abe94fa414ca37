SELECT * FROM run_diagnostics
