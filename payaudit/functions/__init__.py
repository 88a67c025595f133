"""Column expressions shared by the checks, audits and generators."""
