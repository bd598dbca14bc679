"""Query plans: reports, audits, bulk changes, write paths, generators and models."""
