"""Jobs composed from the operators: star loads, staging, reports, audits,
maintenance, listening analyses and models."""
