"""DataFrame operators: contracts and validation, the employee join and reports, gates,
ranking, data-quality checks, approximate statistics and latest-row snapshots."""
