"""Jobs that correct, migrate or archive stored rows."""
