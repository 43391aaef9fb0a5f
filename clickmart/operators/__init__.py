"""Bronze, silver and gold operators as ``DataFrame -> DataFrame`` functions."""
