"""DataFrame -> DataFrame operators of the session analysis."""
