"""Readers for raw inputs: JSON-lines event logs, folders of files, nested conversation exports."""
