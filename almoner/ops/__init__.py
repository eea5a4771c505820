"""The run log and the operational reports built on it."""
