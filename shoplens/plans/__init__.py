"""The reports and jobs, one function per question, taking DataFrames and parameters."""
