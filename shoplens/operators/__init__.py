"""Analyses of the event log, as lazy ``DataFrame -> DataFrame`` functions."""
