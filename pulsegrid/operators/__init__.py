"""DataFrame operators, one module per area of the monitoring system."""
