"""Readers for raw deliveries and rules for parsing their JSON into typed rows."""
