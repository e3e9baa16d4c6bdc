"""End-to-end jobs that chain the operators: monitoring cycle, traffic check and saved reports."""
