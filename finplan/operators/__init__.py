"""DataFrame -> DataFrame operators: staging, dimensions, facts, reports, controls."""
