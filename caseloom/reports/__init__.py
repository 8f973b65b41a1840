"""Reports on intake, workload, case flow and outcomes."""
