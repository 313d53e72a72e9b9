"""DataFrame operators. Each takes and returns DataFrames; fitted objects are
small and keep only parameters, never data rows."""
