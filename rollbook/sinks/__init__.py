"""Output sinks: versioned tables, named report files and event targets."""
