"""Models trained on the event log and the catalog."""
