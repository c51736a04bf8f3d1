"""DataFrame operators: relational, distributions, regression, reconciliation
and per-key state. Each takes and returns DataFrames (or Columns) and leaves the
physical plan to Catalyst and adaptive execution."""
