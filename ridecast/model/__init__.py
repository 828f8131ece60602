"""Star schema table definitions and the transformations that build its facts and dimensions."""
