"""The quality gate, constraint checks, and audits and profiles of the raw feeds."""
