"""Inputs and outputs: landing tables, delivered extract files, CSV outputs."""
