"""Readers and writers for the ticker universe, vendor responses, manifests, lake tables and reports."""
