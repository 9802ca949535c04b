"""Readers of raw inputs and writers of outputs (files and catalog tables)."""
