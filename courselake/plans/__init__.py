"""Query plans: student analytics, request-log and clickstream jobs, research extracts and models."""
